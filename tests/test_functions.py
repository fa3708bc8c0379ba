"""Tests for column expressions."""

import itertools
import math
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from termtally.functions import model_text, paths, scores, tokens
from termtally.functions.dates import utc_date
from termtally.functions.vectors import MAX_LANES, vector_sum
from termtally.operators.reuse import create_literal_table


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row[0] for row in df.coalesce(1).select(column_fn(F.col("value"))).collect()
    ]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_line_tokens_splits_only_on_lf_cr_and_crlf(spark):
    cases = {
        "x\ny\n": ["x", "y"],
        "a\r\n\r\nb": ["a", "", "b"],
        "a\n\n": ["a", ""],
        "\n": [""],
        "": [],
        None: [],
        " é b\u0085\x0b\r": [" é b\u0085\x0b"],
    }
    assert_maps(spark, tokens.line_tokens, cases)


def test_line_and_word_tokenizers_match_python_on_all_short_texts(spark):
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("é\r\n \t", repeat=n)
    ]
    expected_lines = [
        [line.decode() for line in text.encode().splitlines()] for text in texts
    ]
    assert apply(spark, tokens.line_tokens, texts) == expected_lines
    assert apply(spark, tokens.word_tokens, texts) == [text.split() for text in texts]


def test_tokenize_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        tokens.tokenize(F.lit("a"), "letters")


def test_skip_first_token(spark):
    token_lists = [[], ["a"], ["a", "b", "a"]]
    assert apply(spark, tokens.skip_first_token, token_lists, "array<string>") == [
        [],
        [],
        ["b", "a"],
    ]


def test_term_repeats(spark):
    token_lists = [[], [""], ["b", "a", "b", "", "b", "B"], ["x"] * 500]
    actual = apply(spark, tokens.term_repeats, token_lists, "array<string>")
    assert [list(map(tuple, rows)) for rows in actual] == [
        sorted(Counter(x).items()) for x in token_lists
    ]


def test_file_status(spark):
    cases = {
        "t/B c+d/x_.txt": "document",
        "t/l/_x": "hidden",
        ".t/l/x/y": "hidden",
        "t/x": "misplaced",
        "t//x": "misplaced",
        "t/l/": "misplaced",
        "t/l/x/y": "misplaced",
    }
    assert_maps(spark, paths.file_status, cases)


def test_text_format_label_and_term_validation(spark):
    assert_maps(
        spark,
        model_text.label_fits,
        {"é+": True, "en-US": False, "a b": False, "": False},
    )
    term_cases = {
        "-5": True,
        "a-b-": True,
        "--": False,
        "": False,
        "new york": False,
        "a\tb": False,
    }
    assert_maps(spark, model_text.term_fits, term_cases)


def test_scores_tie_at_six_decimals(spark):
    score_lists = [
        [-1.0000004, -1.0000001],
        [-1.000002, -1.0],
        [None, -9.0],
        [None],
        [],
    ]
    assert apply(spark, scores.best_lane, score_lists, "array<double>") == [
        0,
        1,
        1,
        None,
        None,
    ]


def test_posteriors_of_very_low_scores_are_finite(spark):
    (actual,) = apply(
        spark, scores.posteriors, [[-4e5, -4e5 + math.log(3), -9e5]], "array<double>"
    )
    assert actual == pytest.approx([0.25, 0.75, 0.0])


def test_utc_date_ignores_session_time_zone(spark):
    datetime_parts = [
        (2024, 3, 1, 23, 59, 59, 999999),
        (2024, 3, 2),
        (1969, 12, 31, 23, 59, 59, 5),
    ]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    assert apply(spark, utc_date, timestamps, "timestamp") == [
        date(*parts[:3]) for parts in datetime_parts
    ]


@pytest.mark.parametrize("width", [3, MAX_LANES + 1])
def test_vector_sum(spark, width):
    vector = [float(i) for i in range(width)]
    df = create_literal_table(spark, [(vector,)] * 4 + [(None,)], "v array<double>")
    assert df.agg(vector_sum("v", width)).first()[0] == pytest.approx(
        [4 * x for x in vector]
    )
