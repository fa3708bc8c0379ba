"""Small test datasets. All text, including the malformed samples, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termtally.operators.reuse import create_literal_table
from termtally.sources.tables import SCHEMAS

# Table 13.1 of Manning, Raghavan and Schuetze, Introduction to Information Retrieval.
TEXTBOOK_DOCS = [
    (1, "china", "chinese beijing chinese"),
    (2, "china", "chinese chinese shanghai"),
    (3, "china", "chinese macao"),
    (4, "other", "tokyo japan chinese"),
    (5, None, "chinese chinese chinese tokyo japan"),
]

EDGE_CASE_TERMS = [
    *[
        "",
        "-",
        "--",
        "-5",
        "10",
        "10-year",
        "10-yr",
        "co-op",
        "new york",
        "tab\tbed",
        '"quoted"',
    ],
    *["é", "é", "\u0085", "a b", "～", "\U0001f600", "x" * 1200, "UP", "up"],
]
EDGE_CASE_LABELS = [
    "ASKEV",
    "BRUVIA",
    "askev",
    "NOR-TH",
    "01",
    "1",
    "B c+d",
    "Å=%20",
    "A!",
]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, label, text)`` rows; text is a string or a token list."""
    tokenized = [
        (i, label, text.split() if isinstance(text, str) else text)
        for i, label, text in rows
    ]
    return create_literal_table(
        spark, tokenized, "doc_id bigint, label string, tokens array<string>"
    )


def table(spark, name, rows):
    """Build a DataFrame with the schema of the named standard table."""
    return create_literal_table(spark, rows, SCHEMAS[name])


def day_to_timestamp(day: float) -> datetime:
    """Convert an offset in days from 2024-03-01 to a UTC timestamp."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(days=day)


BASE_DOCS = [
    (1, "a", "x\ny"),
    (2, "gone", "x\nz"),
    (3, "b", "y\ny"),
    (4, "b", ""),
    (5, "a", "x\nv"),
]
CHANGE_BATCHES = [
    [
        (10, 1, "put", "a", "same\ninstant", day_to_timestamp(5)),
        (11, 1, "put", "b", "x\nrelabelled", day_to_timestamp(5)),
        (12, 2, "delete", None, None, day_to_timestamp(5)),
        (13, 3, "delete", None, None, day_to_timestamp(5)),
        (14, 4, "PUT", "a", "unknown\nop", day_to_timestamp(5)),
        (15, 6, "put", "a", "first\ndraft", day_to_timestamp(5)),
    ],
    [
        (20, 1, "put", "a", "too\nlate", day_to_timestamp(4)),
        (21, 2, "put", "gone", "too\nlate", day_to_timestamp(4)),
        (22, 3, "put", "a", "back\nagain", day_to_timestamp(6)),
        (23, 5, "put", None, "x\nv", day_to_timestamp(6)),
        (24, 6, "put", "new", "x\ny", day_to_timestamp(6)),
        (25, 99, "delete", None, None, day_to_timestamp(6)),
    ],
]
EDITED_DOCS = [
    (1, "b", "x\nrelabelled"),
    (3, "a", "back\nagain"),
    (4, "b", ""),
    (5, None, "x\nv"),
    (6, "new", "x\ny"),
]


def make_story_tokens(
    rng: random.Random, label: str | None, focus: float = 0.4
) -> list[str]:
    """Generate random tokens, each of which is label-specific with probability ``focus``."""

    def random_token():
        draw = rng.random()
        if draw < focus:
            return f"{(label or 'none').replace('-', '')}{rng.randrange(6)}"
        return (
            rng.choice(EDGE_CASE_TERMS)
            if draw > 0.85
            else f"w{int(rng.paretovariate(0.6))}"
        )

    return [random_token() for _ in range(rng.choice([0, 1, 2, 5, 8, 12, 20, 33]))]


def stories(seed: int, labels, n: int, first_id: int = 0, focus: float = 0.4):
    """Generate ``n`` ``(doc_id, label, tokens)`` rows, skewed to the first label (over a third)."""
    rng = random.Random(seed)
    doc_labels = [
        labels[0] if rng.random() < 1 / 3 else rng.choice(labels) for _ in range(n)
    ]
    return [
        (first_id + i, label, make_story_tokens(rng, label, focus))
        for i, label in enumerate(doc_labels)
    ]


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files under ``root`` and return its path as a string."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_rows(path: Path, name: str, rows) -> None:
    """Write rows to a single Parquet file with the schema of the named standard table."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(folder: Path, tables: dict[str, list]) -> Path:
    """Write all standard tables, leaving any not in ``tables`` empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def _make_model_lines(rng: random.Random) -> list[tuple]:
    labels = ["ASKEV", "BRUVIA", "01"]
    terms = [*EDGE_CASE_TERMS, "w1", "w2", "ASKEV1", "BRUVIA2", "013", "10"]
    files = {
        "job1": [f"{label} {rng.randrange(1, 9)}" for label in labels * 2]
        + ["ZERO\t0", "x 1.5"],
        "job2": [
            f"{rng.choice(labels)}-{rng.choice(terms)}\t{rng.randrange(9)}"
            for _ in range(90)
        ]
        + [
            "BIG-a \t 2147483647",
            "nohyphen\t3",
            "-a\t3",
            "A-a\t12345678901",
            "A-a\t3 ",
            "",
        ],
        "job3": ["ASKEV\t70", "BRUVIA\t60", "BIG\t-2147483648", " A\t1", "A\t٣"],
        "job4": ["ASKEV\t1"],
    }
    return [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Generate small samples of all standard tables with nulls, duplicates, ties and unusual text."""
    rng = random.Random(7)

    def make_content(tokens):
        if not tokens:
            return rng.choice(["", None])
        line_ending = rng.choice(["\n", "\r", "\r\n"])
        return line_ending.join(tokens) + rng.choice([line_ending, ""])

    def make_labelled_docs(seed, labels, n, first_id):
        return [
            (i, label, make_content(text))
            for i, label, text in stories(seed, labels, n, first_id)
        ]

    train = make_labelled_docs(1, [*EDGE_CASE_LABELS, "", None], 110, 0)
    train += [
        (500 + i, "bruvia", text) for i, label, text in train if label == "BRUVIA"
    ]
    train += [(900, "SILENT", None), (901, "SILENT", ""), (902, "LONE", "only\n")]
    test = make_labelled_docs(
        2, [*EDGE_CASE_LABELS, "UNTRAINED", "SILENT", None], 70, 100
    )

    files = [
        (f"{rng.choice(['region', 'sector'])}/{label}/{i}.txt", text or "")
        for i, label, text in make_labelled_docs(
            3, [*EDGE_CASE_LABELS, "UNLISTED"], 130, 0
        )
    ]
    invalid_paths = [
        "region/ASKEV/_a",
        "region/.b/c",
        "top.txt",
        "region/d",
        "region/ASKEV/e/f",
        "r//g",
    ]
    files += [
        (path, "stray\ntext\n")
        for path in [*invalid_paths, "solo/ONE/h", "region/ASKEV/i:j[1]*"]
    ]
    classes = [
        (label, taxonomy)
        for label in EDGE_CASE_LABELS
        for taxonomy in ("region", "sector")
    ]
    classes += [
        ("ASKEV", "region"),
        ("MISSING", "region"),
        ("ONE", "solo"),
        ("SILENT", "region"),
    ]

    incoming, reviews = [], []
    for i, label, text in make_labelled_docs(4, EDGE_CASE_LABELS, 80, 0):
        received_day = rng.randrange(24) / 4
        published_at = rng.choice(
            [
                None,
                *[
                    day_to_timestamp(received_day - delay)
                    for delay in (0, 0, 1, 1.001, -1)
                ],
            ]
        )
        incoming.append(
            (
                i,
                rng.choice(["a", "unknown", None]),
                published_at,
                day_to_timestamp(received_day),
                text,
            )
        )
        for review_label in rng.sample(
            [label, label, "BRUVIA", None], rng.randrange(4)
        ):
            reviews.append(
                (
                    len(reviews),
                    i,
                    review_label,
                    day_to_timestamp(received_day + rng.choice([-1, 0, 0, 2])),
                )
            )
    reviews.append((999, 999, "ASKEV", day_to_timestamp(1)))

    changes = []
    for i, label, text in make_labelled_docs(
        5, [*EDGE_CASE_LABELS, "NEW", None], 60, 0
    ):
        op = rng.choice(["put", "put", "put", "delete", "delete", "PUT", None])
        doc_id = rng.choice([3, rng.randrange(130)])
        changes.append((i, doc_id, op, label, text, day_to_timestamp(rng.randrange(3))))
    changes.append((99, 902, "delete", None, None, day_to_timestamp(0)))

    language_docs = [
        (i, rng.choice([" ", "\t ", "\r\n"]).join(tokens) or None, label)
        for i, label, tokens in stories(6, ["en", "de", "fr", None], 60)
    ]
    return {
        "corpus_files": files,
        "class_list": classes,
        "train_docs": train,
        "test_docs": test,
        "train_changes": changes + changes[:9],
        "incoming_docs": incoming + incoming[:9] + incoming[:1] * 40,
        "doc_reviews": reviews + reviews[:9],
        "model_lines": _make_model_lines(rng),
        "batch_model_lines": [
            (i, *line) for i in range(6) for line in _make_model_lines(rng)
        ],
        "documents": language_docs,
        "labels": [
            (i, rng.choice([0, 1, 1, None]), int(i == 20)) for i in range(10, 70)
        ],
    }


def make_tables_without_training_text() -> dict[str, list]:
    """Return the edge-case tables without any training text, so no class can be predicted."""
    tables = make_edge_case_tables()
    return tables | {
        "train_docs": [(i, label, None) for i, label, _ in tables["train_docs"]],
        "corpus_files": [(path, "") for path, _ in tables["corpus_files"]],
        "documents": [(i, None, label) for i, _, label in tables["documents"]],
        "model_lines": [],
    }
