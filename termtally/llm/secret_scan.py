"""Detect credentials in text using known patterns and the characters-per-token ratio.

A BPE vocabulary has long tokens for human-written text but not for random strings. Words and
identifiers average three or more characters per token, while keys average fewer than two.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame

from termtally.llm.frames import apply_text_udf, with_struct_fields
from termtally.llm.vocabularies import read_ranks

RANDOM_KIND = "random"

# Known secret formats: (pattern, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Known false positives: strings that tokenize poorly but are not secrets.
ALLOWLIST_PATTERN = re.compile(
    r"""
      (\w+[-_/])?(0x)?((?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}
                          |[0-9a-f]{96}|[0-9a-f]{128}))             # MD5 and SHA digests
    | (md5|sha(1|256|384|512))-[A-Za-z0-9+/]+=*                     # subresource integrity
    | ([a-z]*[-_/])*(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                   # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                    # content identifier
    | [0-9TZ+/_-]+                                                  # numbers, dates, times
    """,
    re.VERBOSE,
)
# One component of an identifier or path: a single-case or camel-case word, then optional digits.
NAME_PART_PATTERN = re.compile(r"([A-Z]*|[a-z]*([A-Z][a-z]{2,})*)[0-9]*")
NAME_SEPARATOR_PATTERN = re.compile(r"[-_/+=]")
DIGEST_LABEL_PATTERN = re.compile(
    r"(?i)\b(sha-?\d*|md5|checksum|digest|commit|etag|hash)(sum)?\W{1,4}\Z"
)
LABEL_LOOKBEHIND_CHARS = 24

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Secret(NamedTuple):
    """A detected secret's kind and span, in code points with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Detects secrets in a single text.

    A run of at least ``min_length`` Base64 or URL-safe characters is a ``random`` secret if it
    averages at most ``max_chars_per_token`` under the tiktoken ``vocabulary``, unless it is a
    recognized digest or identifier or lies inside a secret that matches a known pattern.
    """

    def __init__(
        self,
        vocabulary: str = "byte_bpe_50k.tiktoken",
        max_chars_per_token: float = 1.9,
        min_length: int = 20,
    ):
        self._ranks = read_ranks(vocabulary)
        self._max_chars_per_token = max_chars_per_token
        self._candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._long_word = re.compile(rf"[a-z]{{{min_length},}}|[A-Z]{{{min_length},}}")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def chars_per_token(self, string: str) -> float:
        """Return the mean characters per token, encoding in chunks as BPE merging is quadratic."""
        chunks = (string[start : start + 1024] for start in range(0, len(string), 1024))
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def scan(self, text: str) -> list[Secret]:
        """Return all secrets, sorted by start and kind. Secrets of different kinds may overlap."""
        candidates = [*_match_secret_patterns(text), *self._random_strings(text)]
        secrets, max_end = [], 0
        for secret in sorted(
            candidates, key=lambda s: (s.start, SECRET_KINDS.index(s.kind))
        ):
            if secret.kind != RANDOM_KIND or secret.end > max_end:
                secrets.append(secret)
                max_end = max(max_end, secret.end)
        return secrets

    def _random_strings(self, text: str) -> Iterator[Secret]:
        for match in self._candidate.finditer(text):
            if not (
                _is_digest(match) or self._is_name(match[0])
            ) and self._looks_random(match[0]):
                yield Secret(RANDOM_KIND, *match.span())

    def _looks_random(self, string: str) -> bool:
        return self.chars_per_token(string) <= self._max_chars_per_token

    def _is_name(self, string: str) -> bool:
        """Return whether the string is an identifier or path made of words.

        Any single-case run of letters long enough to be a key must also tokenize like a word.
        """
        has_name_format = all(
            map(NAME_PART_PATTERN.fullmatch, NAME_SEPARATOR_PATTERN.split(string))
        )
        return has_name_format and not any(
            map(self._looks_random, self._long_word.findall(string))
        )


def _match_secret_patterns(text: str) -> Iterator[Secret]:
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Secret(kind, *match.span())


def _is_digest(match: re.Match) -> bool:
    start = match.start()
    label = DIGEST_LABEL_PATTERN.search(
        match.string, max(start - LABEL_LOOKBEHIND_CHARS, 0), start
    )
    return bool(label or ALLOWLIST_PATTERN.fullmatch(match[0]))


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points, and the span of an assignment includes its key. Each row is scanned
    in full and independently, with no shuffle, so ids and duplicate rows have no effect. A null or
    empty text has no secrets.
    """
    scanner = scanner or SecretScanner()

    def scan_batch(texts: list[bytes]) -> dict:
        return {
            "secrets": [scanner.scan(text.decode(errors="replace")) for text in texts]
        }

    ddl = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_struct_fields(docs, apply_text_udf(scan_batch, ddl))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask`` and add an ``n_secrets`` column.

    Overlapping secrets share one mask. A null text becomes an empty string.
    """
    scanner = scanner or SecretScanner()

    def redact(text: str) -> tuple[str, int]:
        secrets, parts, cursor = scanner.scan(text), [], 0
        for _, start, end in secrets:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]), len(secrets)

    def redact_batch(texts: list[bytes]) -> dict:
        redacted, counts = zip(
            *(redact(text.decode(errors="replace")) for text in texts)
        )
        return {"text": redacted, "n_secrets": counts}

    return with_struct_fields(
        docs, apply_text_udf(redact_batch, "text string, n_secrets bigint")
    )
