"""Test reply trees against a recursive traversal, and template round trips, on synthetic chats."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termtally.llm.chat_formatting import (
    format_chats,
    format_reply_trees,
    extract_loss_mask_texts,
)
from termtally.llm.chat_templates import (
    CHATML,
    INST,
    ChatTemplate,
    TurnDelimiters,
    NamedTurnDelimiters,
)
from termtally.llm.reply_trees import select_best_paths
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import create_literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import table

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)


def make_messages_df(spark, rows):
    return create_literal_table(spark, rows, MESSAGES_SCHEMA).coalesce(3)


def make_random_message_trees(seed):
    """Generate wide and deep trees with few distinct scores, so that many paths tie."""
    rng, rows = random.Random(seed), []
    for conv_id in [None, *range(7)]:
        lookback = rng.choice([1, 2, 30])
        for msg_id in range(rng.randint(1, 22)):
            parent_id = (
                rng.randrange(max(0, msg_id - lookback), msg_id) if msg_id else None
            )
            score = rng.choice([None, 0.5, 1.0])
            rows.append((conv_id, msg_id, parent_id, "user", f"m{msg_id}", score))
    return rows


def expected_branches(rows, n_branches, rank_by):
    """Yield the expected rows by recursively traversing each tree from its roots."""
    replies = defaultdict(list)
    for row in rows:
        replies[row[0], row[2]].append(row)

    def find_paths(row):
        subpaths = [path for reply in replies[row[:2]] for path in find_paths(reply)]
        return [[row, *path] for path in subpaths] or [[row]]

    def score(path):
        total = sum(row[5] or 0.0 for row in path)
        return round(total / len(path) if rank_by == "mean" else total, 9)

    for conv_id in {row[0] for row in rows}:
        paths = [path for root in replies[conv_id, None] for path in find_paths(root)]
        paths.sort(key=lambda path: (-score(path), -len(path), path[-1][1]))
        for branch, path in enumerate(paths[:n_branches], 1):
            for turn, row in enumerate(path):
                yield conv_id, branch, path[-1][1], score(path), turn, row[1], *row[3:5]


def parse_formatted_chats(formatted_df, template=INST):
    columns = template.parse(F.col("text")), extract_loss_mask_texts(template)
    rows = formatted_df.select("conv_id", *columns).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in rows
    }


@pytest.mark.parametrize(
    "n_branches, rank_by, budget",
    [(1, "mean", 1 << 20), (3, "sum", 0), (None, "mean", 1 << 20)],
)
def test_best_paths_match_recursive_traversal(
    spark, configure, n_branches, rank_by, budget
):
    configure({BROADCAST_SETTING: budget})
    rows = make_random_message_trees(1)
    result_df = select_best_paths(make_messages_df(spark, rows), n_branches, rank_by)
    assert_rows(result_df, expected_branches(rows, n_branches, rank_by))


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "its parent is absent", float("nan")),
        (1, 6, 5, "assistant", "said twice", 1.0),
        (1, 6, 5, "assistant", "said twice", 3.0),
        (2, 1, 2, "user", "a circle", 1.0),
        (2, 2, 1, "user", "a circle", 1.0),
        (2, 3, 2, "user", "below a circle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, None, None, None, None, None),
    ]
    expected = [
        (1, 1, 6, 1.5, 0, 5, "user", "its parent is absent"),
        (1, 1, 6, 1.5, 1, 6, "assistant", "said twice"),
        (None, 1, None, 0.0, 0, None, "", ""),
    ]
    assert_rows(select_best_paths(make_messages_df(spark, rows), None), expected)


def test_high_fan_out_message_does_not_skew_partitions(spark, configure):
    configure({BROADCAST_SETTING: 0, "spark.sql.adaptive.enabled": False})
    thread_df = spark.range(0, 8001, 1, 8).selectExpr(
        "'thread' AS conv_id",
        "string(id) AS message_id",
        "if(id = 0, NULL, '0') AS parent_id",
        "'user' AS role",
        "'text' AS text",
        "id AS score",
    )
    turns_df = select_best_paths(thread_df, None)
    partition_sizes = [
        n for _, n in turns_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 4000
    assert turns_df.filter("branch + bigint(leaf_id) != 8001").isEmpty()


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "Say [INST] \U0001f600", None),
        (1, 3, 2, "assistant", "No.", 0.1),
        (1, 4, 2, "assistant", "Done.", 0.9),
    ]
    (row,) = format_reply_trees(
        make_messages_df(spark, rows), loss_on_closing=True
    ).collect()
    prompt = (
        "<s><<SYS>>\nBe brief.\n<</SYS>>\n\n[INST] Say &#91;INST] \U0001f600 [/INST] "
    )
    assert (row.leaf_id, row.n_turns, row.text) == (4, 3, f"{prompt}Done.</s>")
    assert [tuple(span) for span in row.loss_spans] == [(len(prompt), len(row.text))]


@pytest.mark.parametrize("template", [INST, CHATML], ids=["inst", "chatml"])
def test_text_and_role_cannot_inject_control_strings(spark, template):
    rng = random.Random(2)
    fragments = [c[start:] for c in template.controls for start in (0, 1)] + [
        "&#",
        "&#38;",
        "&#60;",
    ]
    fragments += [*"<[&#; \n\r\\\x85﻿\U0001f600", "91;", ""]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def fuzz_role():
        return rng.choice(
            ["user", "assistant", "assistant", "system", "tool", fuzz_text()]
        )

    chats = {
        conv_id: [(fuzz_role(), fuzz_text()) for _ in range(4)]
        for conv_id in range(500)
    }
    rows = [
        (i, turn, *message)
        for i, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    parsed = parse_formatted_chats(
        format_chats(table(spark, "conversations", rows), template), template
    )
    assert parsed == {
        i: (t, [text for r, text in t if r == "assistant"]) for i, t in chats.items()
    }

    escaped = (
        table(spark, "conversations", rows)
        .select(template.escape(F.col("text")))
        .collect()
    )
    assert not any(
        control in text for text, in escaped for control in template.controls
    )


def test_format_chats_handles_edge_cases_column_collisions_and_empty_input(spark):
    long_text = "é[INST]\n" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", None),
        (1, 3, "user", "b"),
        (1, 3, "user", "a"),
        (1, 3, "user", "a"),
        (1, 5, None, "nobody"),
        (None, 0, "assistant", long_text),
    ]
    colliding_cols = {
        name: F.lit("theirs")
        for name in ("score", "id", "said", "message_id", "n_turns")
    }
    turns_df = table(spark, "conversations", rows).withColumns(colliding_cols)
    formatted_df = format_chats(turns_df)
    sorted_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "nobody"),
        ("assistant", ""),
    ]
    assert parse_formatted_chats(formatted_df) == {
        1: ([*sorted_turns, ("user", "last")], [""]),
        None: ([("assistant", long_text)], [long_text]),
    }
    empty_df = format_chats(turns_df.limit(0))
    assert empty_df.dtypes == formatted_df.dtypes and not empty_df.collect()


def test_rejects_unparseable_template():
    with pytest.raises(ValueError, match="must hold a control string"):
        ChatTemplate(
            ("<t>",),
            {"user": TurnDelimiters("<t>", "\n")},
            NamedTurnDelimiters("<t>", "<t>", "<t>"),
        )
