"""Detect valid, unobfuscated email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from _find_emails(text)
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the host first to avoid a quadratic scan of long words."""
    prev_end = 0
    for host in _MAIL_HOST_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, host.start()) + 1)
        start = min_start + len(
            text[min_start : host.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < host.start():
            prev_end = host.end()
            yield Span("email", start, prev_end)
