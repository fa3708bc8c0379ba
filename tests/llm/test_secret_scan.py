"""Tests for secret detection and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import string
import uuid

import pytest

from termtally import InputError
from termtally.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, make_docs_df

ACCESS_KEY = "AKIA" + "MADEUP0FOR0TESTS"
RANDOM_KEY = "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=40)
)


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


@pytest.mark.parametrize(
    "text, expected",
    [
        ('é\U0001f600 API_key" : "abc.de"', [("assign", 3, 21)]),
        ("token=short", []),
        ("token=token:abcdefgh", []),
        (
            "to\N{KELVIN SIGN}en=abcdefgh \N{LATIN SMALL LETTER LONG S}ecret=abcdefgh",
            [],
        ),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        ("0f" * 12 + " " + "f" * 23, [("hex", 0, 24)]),
        ("secret=" + "0f" * 12, [("assign", 0, 31), ("hex", 7, 31)]),
        (f"passwd: {RANDOM_KEY}", [("assign", 0, 48)]),
        (f"Bearer {RANDOM_KEY}==.", [("random", 7, 49)]),
    ],
)
def test_scan_returns_expected_spans(scanner, text, expected):
    assert scanner.scan(text) == expected


def test_random_strings_are_detected_by_tokenization(scanner):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    alphabets = (
        alphabet,
        alphabet + "+/",
        alphabet + "-_",
        alphabet[26:],
        alphabet.lower(),
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 80)))
        for _ in range(1000)
    ]
    assert sum(scanner.scan(key) == [("random", 0, len(key))] for key in keys) >= 970


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("prefix", ["", "sk_"])
def test_single_case_random_strings_are_not_mistaken_for_identifiers(
    scanner, alphabet, prefix
):
    rng = random.Random(3)
    keys = [prefix + "".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert sum(scanner.scan(key) == [("random", 0, len(key))] for key in keys) >= 950


def find_run_end(text, start, allowed_chars):
    """Return the exclusive end offset of the run of ``allowed_chars`` beginning at ``start``."""
    while start < len(text) and text[start] in allowed_chars:
        start += 1
    return start


def assignment_at(text, start):
    """Return the end offset and value length of a credential assignment at ``start``, or None."""
    for key in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        pos = start + len(key)
        if text[start:pos].isascii() and text[start:pos].lower() == key:
            pos = find_run_end(text, pos + text.startswith(("'", '"'), pos), " ")
            if text.startswith((":", "="), pos):
                pos = find_run_end(text, pos + 1, " ")
                pos += text.startswith(("'", '"'), pos)
                end = find_run_end(
                    text, pos, string.ascii_letters + string.digits + "+/_.=-"
                )
                return (end, end - pos) if end > pos else None


def known_secrets(text):
    """Find secrets in known formats by scanning each position, without regular expressions."""

    def make_prefix_matcher(prefix, allowed_chars):
        def match(text, start):
            if text.startswith(prefix, start):
                end = find_run_end(text, start + len(prefix), allowed_chars)
                return (end, end - start) if end > start + len(prefix) else None

        return match

    rules = [
        ("assign", assignment_at, 6),
        (
            "access",
            make_prefix_matcher("AKIA", string.ascii_uppercase + string.digits),
            20,
        ),
        ("hex", make_prefix_matcher("", "0123456789abcdef"), 24),
    ]
    secrets = []
    for kind, match, min_length in rules:
        start = 0
        while start < len(text):
            end, length = match(text, start) or (start + 1, 0)
            secrets += [(kind, start, end)] * (length >= min_length)
            start = end
    return sorted(secrets, key=lambda secret: secret[1])


def test_known_formats_match_brute_force_scan(scanner):
    rng = random.Random(4)
    fragments = [
        *"'\": =é\n",
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "AKIA",
        "Z9" * 5,
        "0f" * 7,
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    expected = list(map(known_secrets, texts))
    assert {kind for secrets in expected for kind, *_ in secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [s for s in scanner.scan(text) if s.kind != "random"] for text in texts
    ] == expected


@pytest.mark.parametrize(
    "text",
    [
        "getElementsByTagNameAndNamespace",
        "XMLHttpRequestUploadListener2",
        "src/main/resources/application_settings",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-03-01T120000Z-0000-1111",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")),
        hashlib.sha256(b"").hexdigest().upper(),
        f"sha384-{RANDOM_KEY}",
        f"checksum: {RANDOM_KEY}",
        "-" * 5000,
    ],
    ids=lambda text: text[:20],
)
def test_digests_and_identifiers_are_not_flagged(scanner, text):
    assert not scanner.scan(text)


def test_scans_full_text_and_preserves_edge_case_rows(spark, scanner):
    rows = [*make_edge_case_texts(), (1, "word " * 200_000 + RANDOM_KEY)]
    actual = find_secrets(make_docs_df(spark, rows), scanner).selectExpr(
        "doc_id", "secrets.start"
    )
    assert_rows(actual, [(i, [1_000_000] if i == 1 else []) for i, _ in rows])


def test_overlapping_secrets_share_a_mask(spark, scanner):
    docs = make_docs_df(
        spark, [(1, f"é token={'0f' * 12} and {ACCESS_KEY}!"), (2, None)]
    )
    assert_rows(redact_secrets(docs, scanner, "#"), [(1, "é # and #!", 3), (2, "", 0)])


def test_missing_vocabulary_error_includes_filename():
    with pytest.raises(InputError, match="nothing.tiktoken"):
        SecretScanner("nothing.tiktoken")
