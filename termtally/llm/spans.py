"""Column expressions for arrays of spans, each with a ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They must be sorted, and none may contain another."""
    prev_ends = F.array_prepend(spans["end"], F.lit(None).cast("int"))
    candidate_gaps = F.arrays_zip(prev_ends.alias("start"), spans["start"].alias("end"))
    gaps = F.filter(
        candidate_gaps, lambda gap: F.coalesce(gap["start"] < gap["end"], F.lit(True))
    )
    n_merged = F.size(gaps) - 1
    adjacent_gaps = F.slice(gaps, 1, n_merged), F.slice(gaps, 2, n_merged)
    return F.zip_with(
        *adjacent_gaps, lambda left, right: span(left["end"], right["start"])
    )


def map_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(1-based position, length)`` to the gaps before, between and after the spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)
    return F.zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def projection_barrier(**columns: Column) -> Column:
    """Wrap columns so that a ``select`` evaluates them once per row, even if a lambda reads them.

    The optimizer may inline a plain projection into the lambda, but not a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
