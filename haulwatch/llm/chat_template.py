"""Chat template that delimits turns and escapes text so it cannot be mistaken for a delimiter."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

# Opening and closing control strings for each role's turns.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as ``begin`` followed by each text in its role's delimiters.

    ``marks`` maps roles to delimiters. Any other role is written by name, with ``other_marks``
    before the name, between the name and the text, and after the text. ``learned`` lists the roles
    whose text contributes to the training loss.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_DELIMITERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openers = [opener for opener, *_ in (*self.marks.values(), self.other_marks)]
        if len({self.begin, *openers}) <= len(openers):
            raise ValueError(
                "The conversation and each role must open with a mark of their own"
            )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            has_overlap = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if has_overlap or (left != right and left in right):
                raise ValueError(f"The control strings {left} and {right} overlap")

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control strings."""
        role_delimiters = [
            delimiter for pair in self.marks.values() for delimiter in pair
        ]
        return list(dict.fromkeys([self.begin, *role_delimiters, *self.other_marks]))

    @cached_property
    def _any_control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        r"""Double each backslash and insert a backslash into each control string, e.g. ``<\/s>``."""
        escaped = text.replace("\\", "\\\\")
        return self._any_control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def pieces(self, role: str, text: str) -> list[str]:
        """Return a formatted turn as a list of alternating control strings and escaped text."""
        if role in self.marks:
            opener, closer = self.marks[role]
            return [opener, self.escape(text), closer]
        opener, separator, closer = self.other_marks
        return [opener, self.escape(role), separator, self.escape(text), closer]

    def format(self, turns: list[tuple[str, str]]) -> str:
        """Format a conversation from ``(role, text)`` pairs."""
        return self.begin + "".join(
            piece for turn in turns for piece in self.pieces(*turn)
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Invert :meth:`format`. Also accepts any sequence of complete turns."""
        roles = {opener: role for role, (opener, _) in self.marks.items()}
        pieces = self._any_control.split(formatted.removeprefix(self.begin))
        turns = []
        segments = zip(pieces[1::2], map(self.unescape, pieces[2::2]))
        for opener, text in segments:
            turns.append(
                (roles[opener], text) if opener in roles else (text, next(segments)[1])
            )
            next(segments)
        return turns
