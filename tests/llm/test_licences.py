import re
import textwrap
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulwatch.llm import queries
from haulwatch.llm.licence_templates import templates
from haulwatch.llm.licences import fit_licence_model, scan_licences
from haulwatch.llm.words import split_terms
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import records

# Synthetic notices, none of which matches a template verbatim.
HELD_OUT_NOTICES = {
    "# This library is distributed under the terms of the MIT license (see COPYING).": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Our code is released under the GNU Lesser General Public License v2.1": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "it under the terms of the GNU General Public License as published by": "GPL",
    "Photos by the club, licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA",
    "Maps are licensed under CC BY-SA 3.0 unless noted": "CC-BY-SA",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "(c) 2024 Example Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "Released under the Frobnitz License.": "unknown",
    "He lost his license after a night out at MIT.": "unknown",
    "The general public was not admitted.": "unknown",
}


def make_gnu_notice(variant, work_type="program"):
    name = f"GNU {variant}General Public License"
    return (
        f"This {work_type} is free software; you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation; either version 3 of the "
        f"License, or (at your option) any later version.\n\nThis {work_type} is distributed in the "
        "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        f"of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
        f"\n\nYou should have received a copy of the {name} along with this {work_type}. If not, see "
        "<https://www.gnu.org/licenses/>."
    )


def make_creative_commons_notice(family):
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "SA": "ShareAlike",
        "ND": "NoDerivatives",
    }
    name = "-".join(terms[term] for term in family.split("-")[1:])
    return f"This work is licensed under the Creative Commons {name} 4.0 International License."


# Standard notices for public licences, with a fictitious copyright holder.
STANDARD_NOTICES = {
    "GPL": make_gnu_notice(""),
    "LGPL": make_gnu_notice("Lesser ", "library"),
    "AGPL": make_gnu_notice("Affero "),
    "Apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
    "this file except in compliance with the License. You may obtain a copy of the License at\n\n"
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions "
    "and limitations under the License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    'distribute, sublicense, and/or sell copies of the Software.\n\nTHE SOFTWARE IS PROVIDED "AS '
    'IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
    "BSD": "Copyright (c) 2024 Example Ltd. All rights reserved. Redistribution and use in source "
    "and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:\n\n1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer.",
    **{
        family: make_creative_commons_notice(family)
        for family in templates()
        if family.startswith("CC-BY")
    },
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        documents(
            spark, [(i, generate_text(i, 30)) for i in range(200)] + EDGE_CASE_DOCUMENTS
        )
    )


def test_detects_held_out_notices_in_the_correct_paragraph(spark, model):
    docs = [
        (i, f"{generate_text(i, 5000)}\n\n{line}\n{generate_text(-i, 9)}")
        for i, line in enumerate(HELD_OUT_NOTICES)
    ]
    actual = scan_licences(documents(spark, docs), model).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.licence for row in actual))) == HELD_OUT_NOTICES
    )
    assert {notice.paragraph for row in actual for notice in row.notices} == {2}


def extract_bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def find_closest_family(text):
    def score_overlap(template):
        return len(extract_bigrams(text) & extract_bigrams(template)) ** 2 / len(
            extract_bigrams(template)
        )

    return max(templates().items(), key=lambda item: max(map(score_overlap, item[1])))[
        0
    ]


def test_classifies_standard_notices_regardless_of_line_wrapping(spark, model):
    def generate_layouts(notice):
        yield notice.replace("\n\n", " ")
        for width in (40, 60, 80, 10_000):
            paragraphs = (
                textwrap.wrap(paragraph, width) for paragraph in notice.split("\n\n")
            )
            yield "\n#\n".join(
                "\n".join(f"# {line}" for line in lines) for lines in paragraphs
            )

    docs = [
        (0, text, family)
        for family, notice in STANDARD_NOTICES.items()
        for text in generate_layouts(notice)
    ]
    for row in scan_licences(documents(spark, docs), model).collect():
        assert {notice.family for notice in row.notices if notice.confirmed} == {
            row.source
        }
        assert row.licence == row.source == find_closest_family(row.text)


def test_negated_or_ambiguous_licence_is_unknown(spark, model):
    texts = [
        "This file is not licensed under the MIT License",
        "The plugin is no longer released under the GNU General Public License.",
        "These photos are not available under CC BY 4.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms",
    ]
    actual = scan_licences(documents(spark, enumerate(texts)), model).collect()
    assert [row.licence for row in actual] == ["unknown"] * len(texts)
    wrapped_df = documents(
        spark, [(1, "Creative Commons Attribution\nNonCommercial 4.0")]
    )
    assert {n.family for n in scan_licences(wrapped_df, model).first().notices} <= {
        "CC-BY-NC"
    }


def test_condensing_long_paragraph_preserves_features(model):
    paragraphs = pa.array(
        [
            "",
            f"{generate_text(1, 9000)} {STANDARD_NOTICES['GPL'] * 50}",
            generate_text(2, 9),
        ]
    )
    condensed = model.features.condensed(paragraphs)
    before, after = (
        model.features.of(split_terms(texts)) for texts in (paragraphs, condensed)
    )
    assert (list(before.rows), list(before.columns)) == (
        list(after.rows),
        list(after.columns),
    )
    assert len(condensed[1].as_py()) < 2000


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs_df = documents(spark, [(1, "Lesser General, GNU Lesser, LGPL")])
    [row] = scan_licences(docs_df, model).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("LGPL", False)
    ]
    assert row.licence == "unknown"


def test_plain_prose_is_unknown_with_high_probability(model):
    assert (
        model.chances(pa.array([generate_text(-i, 40) for i in range(1, 200)] + [""]))[
            0
        ].min()
        > 0.95
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    model = fit_licence_model(
        documents(spark, []), {"House": ["For use in our house only."]}
    )
    actual = records(scan_licences(documents(spark, EDGE_CASE_DOCUMENTS), model))
    assert [row["licence"] for row in actual] == ["unknown"] * len(
        EDGE_CASE_DOCUMENTS
    ) and extra_columns_preserved(actual)
    assert scan_licences(documents(spark, []), model).count() == 0


def test_sample_corpus_licences_match_phrase_search(spark, data_dir):
    phrases = {
        "Apache License": "Apache",
        "MIT License": "MIT",
        "GNU General Public": "GPL",
        "CC BY-NC 4.0": "CC-BY-NC",
        "All rights reserved": "Proprietary",
    }
    actual = dict(
        queries.licence_scan(spark, data_dir / "sf0.01")["doc_id", "licence"].collect()
    )
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        matched_families = [
            family for phrase, family in phrases.items() if phrase in doc["text"]
        ]
        assert actual[doc["doc_id"]] in (matched_families or ["unknown"])
    assert set(actual.values()) == {*phrases.values(), "unknown"}
