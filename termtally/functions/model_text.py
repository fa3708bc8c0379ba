"""Format and parse text model lines, which consist of a key, whitespace and a count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three files of a text model: documents per class, occurrences per class and term,
# and tokens per class.
DOC_COUNTS_FILE = "job1"
TERM_COUNTS_FILE = "job2"
TOKEN_TOTALS_FILE = "job3"
MODEL_FILES = (DOC_COUNTS_FILE, TERM_COUNTS_FILE, TOKEN_TOTALS_FILE)

# Maximum digits per count: the format's usual 32-bit limit, and the most that always fit 64 bits.
NARROW_MAX_DIGITS = 10
WIDE_MAX_DIGITS = 18


def encode_term_key(label: Column, term: Column) -> Column:
    """Build a ``label-term`` key, or just the label if the term is null. Nothing is escaped."""
    return F.concat_ws("-", label, term)


def format_model_line(key: Column, count: Column) -> Column:
    """Format a key and a count as a tab-separated line."""
    return F.concat(key, F.lit("\t"), count.cast("string"))


def label_fits(label: Column) -> Column:
    """Check whether a label round-trips through the text format unchanged."""
    return label.rlike(r"\A[^- \t\r\n]+\z")


def term_fits(term: Column) -> Column:
    """Check whether a term round-trips through the text format unchanged."""
    return term.rlike(r"\A-*+[^ \t\r\n]+\z")


def parse_line_key(line: Column, max_digits: int = NARROW_MAX_DIGITS) -> Column:
    """Return the key of a key-count line, or '' if the line is malformed."""
    return F.regexp_extract(line, rf"\A([^ \t]++)[ \t]++[0-9]{{1,{max_digits}}}\z", 1)


def parse_line_count(line: Column) -> Column:
    """Parse the number after the last space or tab, returning null if there is none."""
    last_field = F.substring_index(F.substring_index(line, "\t", -1), " ", -1)
    return last_field.try_cast("bigint")


def parse_key_label(key: Column) -> Column:
    """Return the label of a ``label-term`` key."""
    return F.substring_index(key, "-", 1)


def parse_key_term(key: Column) -> Column:
    """Return the full term of a ``label-term`` key, including any hyphens, or '' if absent."""
    return F.substr(key, F.length(parse_key_label(key)) + 2)
