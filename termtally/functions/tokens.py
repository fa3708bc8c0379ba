"""Tokenization expressions. Text is not trimmed, case-folded or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtally.functions.vectors import let


def _empty_token_array() -> Column:
    return F.array().cast("array<string>")


def _replace_all(text: Column, separators: tuple[str, ...], replacement: str) -> Column:
    for separator in separators:
        text = F.replace(text, F.lit(separator), F.lit(replacement))
    return text


def line_tokens(text: Column) -> Column:
    """Split text into one token per line, treating LF, CR and CRLF as line endings.

    A blank line yields an empty token, a trailing newline adds no token, and null text yields an
    empty array. Line endings are normalized to LF first so Spark can split without a regex engine.
    """
    trailing_newline_bytes = (
        F.when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    body = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - trailing_newline_bytes
    ).cast("string")
    lines = F.split(_replace_all(body, ("\r\n", "\r"), "\n"), "\n")
    return F.when(text != "", lines).otherwise(_empty_token_array())


def word_tokens(text: Column) -> Column:
    """Split text into words on spaces, tabs and line breaks. Null text yields an empty array."""
    words = F.split(_replace_all(text, ("\t", "\r", "\n"), " "), " ")
    return F.coalesce(F.array_remove(words, ""), _empty_token_array())


TOKENIZERS = {"lines": line_tokens, "whitespace": word_tokens}


def tokenize(text: Column, mode: str = "lines") -> Column:
    """Tokenize text that has one token per line (``lines``) or is prose (``whitespace``)."""
    if mode not in TOKENIZERS:
        raise ValueError(f"mode must be one of {sorted(TOKENIZERS)}, not {mode!r}")
    return TOKENIZERS[mode](text)


def skip_first_token(tokens: Column) -> Column:
    """Drop the first token. An empty array is returned unchanged."""
    return F.slice(tokens, 2, F.size(tokens))


def append_document_marker(tokens: Column) -> Column:
    """Append a null sentinel that represents the document itself.

    Exploding the result preserves empty documents, and lets a single aggregation count both
    documents and terms, or sum a class's prior together with its term weights.
    """
    return F.concat(tokens, F.array(F.lit(None)))


def term_repeats(tokens: Column) -> Column:
    """Compute a document's term frequencies as ``(term, repeats)`` structs, without a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_tokens, i).eqNullSafe(F.get(sorted_tokens, i - 1))

        def build_runs(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, k: F.struct(
                    sorted_tokens[end - 1].alias("term"),
                    (end - boundaries[k]).alias("repeats"),
                ),
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_tokens)), is_boundary),
            build_runs,
        )

    return let(F.sort_array(tokens), run_length_encode)


def truncate_at_hyphen(term: Column) -> Column:
    """Return the part of a term before its first hyphen."""
    return F.substring_index(term, "-", 1)


def hash_tokens(tokens: Column, n_buckets: int) -> Column:
    """Hash each token to a bucket index from 0 to ``n_buckets`` - 1."""
    return F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), n_buckets).cast("int")
    )
