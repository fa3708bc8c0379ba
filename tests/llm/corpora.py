"""Small test corpora. All texts, credentials and pages in these tests are synthetic."""

import random

from termtally.llm.tables import SCHEMAS
from termtally.operators.reuse import create_literal_table

SYLLABLES = "ba de fi go hu ja ké li mo nu pa re si to vü wa xe yo za ñe".split()
STOP_WORDS = "the of and to in is".split()


def words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words, about a third of which are stop words."""
    synthetic_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)
    )
    return [
        rng.choice(STOP_WORDS) if rng.random() < 1 / 3 else word
        for word in synthetic_words
    ]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, split into sentences."""
    all_words = words(rng, n_words)
    sentences = (
        " ".join(all_words[start : start + 11]) for start in range(0, n_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), n_edits):
        parts[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def make_docs_df(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_table(
        spark, list(rows), "doc_id bigint, text string"
    ).coalesce(n_partitions)


def table(spark, name: str, rows):
    """Create a DataFrame from ``rows`` with the schema of the named standard table."""
    return create_literal_table(spark, list(rows), SCHEMAS[name]).coalesce(3)


def make_edge_case_texts() -> list[tuple]:
    """Return null, empty, blank and huge texts; null, negative and shared IDs; duplicate rows."""
    rng = random.Random(0)
    lines = "\n".join(prose(rng, 12) for _ in range(5))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n\n\n\r\v\f"),
        (9004, "\n".join(prose(rng, 15) for _ in range(2000))),
        (9005, "x" * 70_000),
        (9006, lines),
        (9006, lines),
        (9006, lines + "\n" + prose(rng, 40)),
        (None, lines),
        (None, None),
        (
            -7,
            "\0 語語 \U0001f600 ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}İ\x85\x1c"
            * 9,
        ),
    ]
