"""Chat templates: turn delimiters, and escaping that prevents delimiter injection.

In message text, the first character of a control string is replaced with a numeric character
reference, so ``[INST]`` becomes ``&#91;INST]``. ``&#`` is escaped in the same way, which makes
escaping reversible. The text is otherwise unchanged, and no control strings remain in it.
All operations are implemented as column expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAR_REFERENCE_PREFIX = "&#"


class TurnDelimiters(NamedTuple):
    """Delimiters placed before and after the text of a turn."""

    opening: str
    closing: str


class NamedTurnDelimiters(NamedTuple):
    """Delimiters placed before the role name, between the name and the text, and after the text."""

    opening: str
    middle: str
    closing: str


def _escape_java_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _strip_delimiters(turn: Column, opening: str, closing: str) -> Column:
    return F.substring(
        turn, len(opening) + 1, F.length(turn) - len(opening) - len(closing)
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A format for serializing a conversation as a single string.

    Attributes:
        controls: control strings reserved for the template.
        roles: role-specific delimiters, keyed by role name.
        other: fallback delimiters for all other roles, whose names are included in the output.
        beginning: the prefix of every conversation.
    """

    controls: tuple[str, ...]
    roles: Mapping[str, TurnDelimiters]
    other: NamedTurnDelimiters
    beginning: str = ""

    def __post_init__(self):
        if not all(self.controls) or any(
            re.search("[&#;0-9]", c[0]) for c in self.controls
        ):
            raise ValueError(
                "a control string cannot be empty or start like a character reference"
            )
        delimiters = [*self.other, *(delims.closing for delims in self.roles.values())]
        if not all(map(self._is_guarded, delimiters)):
            raise ValueError(
                "a mark that ends a text or a name must hold a control string"
            )
        if (
            sum(not self._is_guarded(delims.opening) for delims in self.roles.values())
            > 1
        ):
            raise ValueError(
                "only one role can open its turns without a control string"
            )

    def _is_guarded(self, delimiter: str) -> bool:
        return any(control in delimiter for control in self.controls)

    def _tails(self) -> dict[str, list[str]]:
        """Map each character to the suffixes that cause it to be escaped, in escaping order."""
        suffixes: dict[str, list[str]] = {}
        for control in (CHAR_REFERENCE_PREFIX, *self.controls):
            suffixes.setdefault(control[0], []).append(control[1:])
        return suffixes

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for first_char, suffixes in self._tails().items():
            pattern = f"{_escape_java_regex(first_char)}(?={'|'.join(map(_escape_java_regex, suffixes))})"
            text = F.regexp_replace(
                text, pattern, f"{CHAR_REFERENCE_PREFIX}{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for first_char in reversed(self._tails()):
            text = F.replace(
                text,
                F.lit(f"{CHAR_REFERENCE_PREFIX}{ord(first_char)};"),
                F.lit(first_char),
            )
        return text

    def opening(self, role: Column) -> Column:
        """Return the opening delimiter for a turn with the given role."""
        delimiter = F.concat(
            F.lit(self.other.opening), self.escape(role), F.lit(self.other.middle)
        )
        for name, delims in self.roles.items():
            delimiter = F.when(role == name, delims.opening).otherwise(delimiter)
        return delimiter

    def closing(self, role: Column) -> Column:
        """Return the closing delimiter for a turn with the given role."""
        delimiter = F.lit(self.other.closing)
        for name, delims in self.roles.items():
            delimiter = F.when(role == name, delims.closing).otherwise(delimiter)
        return delimiter

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
        # Match longer opening delimiters first, since one may be a prefix of another.
        formats = sorted(
            [*self.roles.items(), (None, self.other)], key=lambda f: -len(f[1].opening)
        )
        turn_pattern = "|".join(
            ".*?".join(map(_escape_java_regex, delims)) for _, delims in formats
        )
        body = _strip_delimiters(formatted, self.beginning, "")
        turns = F.regexp_extract_all(body, F.lit(rf"(?s)\G(?:{turn_pattern})"), 0)

        def parse_turn(turn: Column) -> Column:
            candidates = [
                F.when(turn.startswith(f[1].opening), self._read(turn, *f))
                for f in formats
            ]
            return F.coalesce(*candidates)

        return F.transform(turns, parse_turn)

    def _read(
        self,
        turn: Column,
        name: str | None,
        delims: TurnDelimiters | NamedTurnDelimiters,
    ) -> Column:
        role = F.lit(name)
        text = _strip_delimiters(turn, delims.opening, delims.closing)
        if name is None:
            parts = F.split(text, _escape_java_regex(delims.middle), 2)
            role, text = self.unescape(parts[0]), parts[1]
        return F.struct(role.alias("role"), self.unescape(text).alias("text"))


# Template for instruction-tuned models that wrap user prompts in [INST] and [/INST].
INST = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
    roles={
        "system": TurnDelimiters("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": TurnDelimiters("[INST] ", " [/INST]"),
        "assistant": TurnDelimiters(" ", "</s>"),
    },
    other=NamedTurnDelimiters("[ROLE]", "[/ROLE] ", "</s>"),
    beginning="<s>",
)

# Template for Chat Markup Language (ChatML), which includes the role name in every turn.
CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    roles={},
    other=NamedTurnDelimiters("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)
