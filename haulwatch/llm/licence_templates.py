"""Names and notice templates for public licences, grouped by family."""

# The six Creative Commons licences, keyed by code.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Licence names and identifiers for each family.
LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0", "GNU AGPL"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache License",
    ],
    "BSD": ["BSD 3-Clause License", "BSD-2-Clause", "BSD License", "BSD-style license"],
    **{
        f"CC-{code}": [
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"Creative Commons {terms} License",
            f"Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
    "CC0": ["CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero"],
    "EPL": ["Eclipse Public License 2.0", "Eclipse Public License", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL-1.3"],
    "GPL": ["GNU General Public License", "GPL-3.0", "GPL-2.0", "GNU GPL"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "GNU LGPL"],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "Unlicense": ["Unlicense"],
}

# Licence notices, with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
    "You should have received a copy of the {} along with this program.",
    "See the {} for more details.",
]

# Sentences stating that the named licence doesn't apply.
NEGATION_TEMPLATES = [
    f"{subject} {negation} {verb} under {article}{{}}."
    for subject in ("This work is", "Text is", "")
    for article in ("", "a ", "the ", "the terms of the ")
    for negation in ("not", "no longer", "isn't", "never")
    for verb in ("licensed", "released", "distributed", "available")
]

# Sentences from the licence texts and their standard notices.
STANDARD_NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# Boilerplate that often surrounds a notice, regardless of the licence.
NOTICE_PREFIXES = [
    "Copyright 2020 The Authors.",
    "Copyright (c) 2020. All rights reserved.",
    "This work is",
    "This project is",
    "©",
    "Note:",
]
NOTICE_SUFFIXES = [
    "version 3.",
    "version 2 or later.",
    "v1.1",
    "4.0 International License.",
    "See the LICENSE file for details.",
    "either version 3 of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
    "If not, see the website. To view a copy of this license, visit it.",
]

# Negative examples: names outside the families above, and licence-like text that grants no rights.
OTHER_LICENCE_NAMES = [
    "Community License",
    "Public License",
    "Research License, Version 2.0",
    "same terms",
]
HARD_NEGATIVES = [
    "She studied at MIT before she got her driving license.",
    "The Apache helicopter and the Apache web server share a name.",
    "The general public has the right to inspect all reserved seats.",
    "The prisoner was released under the terms of the amnesty.",
    "Taxi drivers must be licensed under the city's rules.",
    "The gnu is an antelope, and the commons are open to creative people.",
    "Version 2.0 of this software is free of charge.",
    "Send it by mail with the team in cc by 4.",
    "Mozilla published a report on the eclipse.",
]


def templates() -> dict[str, list[str]]:
    """Return all known notices, keyed by licence family."""
    return {
        family: [
            template.format(name)
            for name in LICENCE_NAMES.get(family, [])
            for template in NOTICE_TEMPLATES
        ]
        + STANDARD_NOTICES.get(family, [])
        for family in sorted(LICENCE_NAMES | STANDARD_NOTICES)
    }
