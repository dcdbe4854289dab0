"""High-recall PII candidate extraction and weak supervision labelers.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Two labelers use regular expressions and
checksum validation, one uses gazetteers, and one uses the words preceding the span.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from haulwatch.llm.identifiers import Span, extract_digits, passes_luhn

LABELERS = ("shape", "checksum", "gazetteer", "context")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common English, French, German and Spanish names, and markers of other entity types.
GIVEN_NAMES = _words(
    "alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david "
    "elena elizabeth emma francisco françois hans helen isabel james jane javier jean jennifer "
    "john josé juan julia jürgen karen klaus laura linda louis lucía lukas manuel maria maría "
    "marie mark mary michael michel monika nathalie nicolas olivia patricia paul peter petra "
    "pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
SURNAMES = _words(
    "becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann "
    "johnson jones lefebvre leroy lópez martin martínez meyer miller moreau müller pérez petit "
    "rodríguez sánchez schmidt schneider schulz smith taylor wagner weber williams wilson"
)
NON_PERSON_WORDS = _words(
    "airport avenue bank bridge city college company dear dr foundation hello herr hotel inc "
    "institute license ltd mr mrs museum park road saint san santa school square street university"
)
STREET_WORDS = _words(
    "allee ave avenida avenue boulevard calle chemin court drive gasse lane place platz plaza "
    "quai rd road rue st strasse straße street weg"
)
TOP_LEVEL_DOMAINS = _words(
    "at be ca ch com de edu es eu fr gov info io it net nl org uk"
)
IBAN_COUNTRIES = _words("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+44",
    "+49",
    "001",
    "0033",
    "0034",
    "0044",
    "0049",
)
KEY_PREFIXES = ("AIza", "AKIA", "eyJ", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
NON_PERSONAL_IP_PREFIXES = ("0.0.0.0", "127.", "255.255.", "::1")


def _to_vote(condition) -> int:
    return 1 if condition else -1


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _is_ip(span: str) -> int:
    try:
        return _to_vote(not ipaddress.ip_address(span.replace("[.]", ".")).is_loopback)
    except ValueError:
        return -1


def _is_iban(span: str) -> int:
    iban = span.replace(" ", "")
    return _to_vote(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_known_name(span: str) -> int:
    """Vote on a name, abstaining on unlisted names because the gazetteers are not exhaustive."""
    first, last = span.lower().split()
    return (
        -1
        if {first, last} & NON_PERSON_WORDS
        else int(first in GIVEN_NAMES or last in SURNAMES)
    )


def _is_street(span: str) -> int:
    suffixes = ("allee", "gasse", "platz", "strasse", "straße", "weg")
    return _to_vote(
        any(
            word in STREET_WORDS or word.endswith(suffixes)
            for word in _extract_words(span)
        )
    )


def _abstain(span: str) -> int:
    return 0


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``hint`` is a cheap prefilter pattern that matches every text containing a candidate. The first
    capture group of ``candidate`` is the span. The shape labeler requires a full match of
    ``strict``. The context labeler looks for ``cues`` and ``counter_cues``, and votes
    ``without_cue`` if it finds neither.
    """

    name: str
    hint: str
    candidate: str
    cues: frozenset[str]
    counter_cues: frozenset[str]
    strict: str | None = None
    checksum: Callable[[str], int] = _abstain
    gazetteer: Callable[[str], int] = _abstain
    without_cue: int = 0

    def votes(self, span: str, preceding_words: list[str]) -> tuple[int, ...]:
        shape_vote = _to_vote(re.fullmatch(self.strict, span)) if self.strict else 0
        matched_cues = (
            word
            for word in reversed(preceding_words)
            if word in self.cues or word in self.counter_cues
        )
        context_vote = next(
            (_to_vote(word in self.cues) for word in matched_cues), self.without_cue
        )
        return shape_vote, self.checksum(span), self.gazetteer(span), context_vote


_AT = r"(?:@| @ | at | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_NON_PII_NUMBER_WORDS = _words(
    "ean id invoice isbn item order ref serial sku ticket total tracking"
)

PII_TYPES = (
    PiiType(
        "email",
        hint=r"@|[\[(](?:at|dot)[\])]| dot | at [^\s.]+\.[\pL\pN_-]",
        candidate=rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}"
        rf"[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}})",
        strict=r".*(?:@|[\[(]at[\])]| at .* dot ).*",
        gazetteer=lambda span: _to_vote(
            TOP_LEVEL_DOMAINS.intersection(_extract_words(span)[-1:])
        ),
        cues=_words("contact correo courriel email mail mailto reach write"),
        counter_cues=_words("clone install npm see ssh visit website"),
        without_cue=-1,
    ),
    PiiType(
        "ip",
        hint=r"\d\[?\.\]?\d|:[0-9a-fA-F]*:",
        candidate=r"(?<![\w.:])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"
        r"|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7})(?![\w:]|\.\d)",
        strict=r"[^:]*\d\d[^:]*|[23fF]\w{3}:.*",
        checksum=_is_ip,
        gazetteer=lambda span: -span.startswith(NON_PERSONAL_IP_PREFIXES),
        cues=_words("address adresse client host ip ipv login"),
        counter_cues=_words("build chapter firmware release section v version"),
    ),
    PiiType(
        "card",
        hint=r"\d(?:[ .-]?\d){12}",
        candidate=r"(?<![\w+.-])([0-9](?:[ .-]?[0-9]){12,18}+)(?!\w)",
        strict=r"\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
        checksum=lambda span: _to_vote(passes_luhn(extract_digits(span))),
        gazetteer=lambda span: _to_vote(span.startswith(CARD_ISSUERS)),
        cues=_words(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        counter_cues=_NON_PII_NUMBER_WORDS,
    ),
    PiiType(
        "phone",
        hint=r"\d[\d ().-]{5,}\d",
        candidate=r"(?<![\w+.-])(?<!\d )([+(]?[0-9][0-9 ().-]{5,18}[0-9])(?!\w| \d)",
        strict=r"(?:\+?1[ -])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|[+0]\d+(?:[ .-]\d{1,8}){2,5}",
        checksum=lambda span: 0 if 7 <= len(extract_digits(span)) <= 15 else -1,
        gazetteer=lambda span: int(span.startswith(CALLING_CODES)),
        cues=_words(
            "call cell dial fax handy mobile móvil phone tel telefon teléfono téléphone"
        ),
        counter_cues=_NON_PII_NUMBER_WORDS | _words("date dated since until"),
    ),
    PiiType(
        "national_id",
        hint=r"\d{3}[ -]?\d{2}[ -]?\d{4}",
        candidate=r"(?<![\w+.-])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![\w-])",
        strict=r"\d{3}-\d{2}-\d{4}",
        checksum=lambda span: -bool(
            re.match(r"000|666|9|...00|.....0000", extract_digits(span))
        ),
        cues=_words("security social ssn taxpayer"),
        counter_cues=_NON_PII_NUMBER_WORDS,
    ),
    PiiType(
        "iban",
        hint=r"[A-Z]{2}\d{2}",
        candidate=r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        checksum=_is_iban,
        gazetteer=lambda span: _to_vote(span[:2] in IBAN_COUNTRIES),
        cues=_words("account bank compte cuenta iban konto"),
        counter_cues=_NON_PII_NUMBER_WORDS,
    ),
    PiiType(
        "secret",
        hint=r"[\w+-]{9}\d|\d[\w+-]{9}",
        candidate=r"(?a)(?<![\w+-])(?=[\w+-]*?\d)(?=[\w+-]*?[A-Za-z])([\w+-]{20,})",
        strict=r"[0-9a-fA-F]{32,}|(?=.*[A-Z]).*[A-Za-z0-9]{16}.*",
        gazetteer=lambda span: int(span.startswith(KEY_PREFIXES)),
        cues=_words("apikey auth bearer credential key passwd password secret token"),
        counter_cues=_words("checksum commit digest hash md revision sha uuid"),
    ),
    PiiType(
        "name",
        hint=r"[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        candidate=r"\b(?=([A-ZÀ-Þ][a-zß-ÿ]++ [A-ZÀ-Þ][a-zß-ÿ]++)\b)",
        gazetteer=_is_known_name,
        cues=_words(
            "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
        ),
        counter_cues=_words("hotel near saint the"),
    ),
    PiiType(
        "address",
        hint=r"\d,? \pL+ |\p{Lu}\pL+ \d",
        candidate=r"(?<![\w.-])([0-9]{1,5},? (?:[a-z]+ ){0,3}[A-ZÀ-Þ]\w++(?: [A-ZÀ-Þ]\w++){0,2}"
        r"|(?:[A-ZÀ-Þ][^\W\d]++ ){1,2}[0-9]{1,3})(?!\w|\.\d)",
        gazetteer=_is_street,
        cues=_words("address adresse deliver dirección habite lives ship vive wohnt"),
        counter_cues=_words("chapter figure page section table"),
    ),
)


class Candidate(NamedTuple):
    """A candidate span with its labeler votes and classifier features."""

    span: Span
    votes: tuple[int, ...]
    features: list[str]


def find_candidates(text: str, pii_type: PiiType) -> Iterator[Candidate]:
    for match in re.finditer(pii_type.candidate, text):
        start, end = match.span(1)
        preceding_words = _extract_words(
            text[max(start - 60, 0) : start].rpartition("\n")[2]
        )[-4:]
        votes = pii_type.votes(match[1], preceding_words)
        vote_features = [
            f"{labeler}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
        ]
        span_features = [
            f"form={_span_pattern(match[1])}",
            f"length={(end - start).bit_length()}",
            *(f"before={word}" for word in preceding_words[-2:]),
            *(f"after={word}" for word in _extract_words(text[end : end + 30])[:1]),
        ]
        features = [
            *vote_features,
            *(
                f"{pii_type.name}:{feature}"
                for feature in vote_features + span_features
            ),
        ]
        yield Candidate(Span(pii_type.name, start, end), votes, features)


def _span_pattern(span: str) -> str:
    """Replace each alphanumeric run with ``9`` if it is all digits, or ``a`` otherwise."""
    return re.sub(r"[^\W_]+", lambda match: "9" if match[0].isdigit() else "a", span)
