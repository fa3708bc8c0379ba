"""Expressions for arrays with one element per class, where ``lane`` is the class index.

Aggregating these arrays with one plain ``sum`` per element keeps the work inside whole-stage code
generation and needs only one row per token. One row per token and class would be many times
slower. Wide expressions are built as SQL strings, which Spark parses in a single call.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark disables whole-stage code generation once an aggregation reaches about 100 fields.
MAX_LANES = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_vector(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from ``values``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def expand_index_template(template: str, width: int) -> list[str]:
    """Expand a SQL template once per index, with ``{lane}`` set to 0, 1, ... ``width`` - 1."""
    return [template.format(lane=index) for index in range(width)]


def array_from_template(template: str, width: int) -> Column:
    """Build an array column from the SQL expressions returned by ``expand_index_template``."""
    return F.expr(f"array({', '.join(expand_index_template(template, width))})")


def pack_vector(value: str, width: int) -> list[Column]:
    """Build aggregates that pack ``lane`` and ``value`` rows into ``first_lane`` and ``packed``.

    The array spans only the first to the last populated index, so the many terms that occur in a
    single class need just one element. ``PACKED_ELEMENT_SQL`` looks up an element by class index,
    returning null if it is absent.
    """
    first, last = F.min("lane"), F.max("lane")
    dense = array_from_template(f"max(if(lane = {{lane}}, {value}, NULL))", width)
    return [
        first.alias("first_lane"),
        F.slice(dense, first + 1, last - first + 1).alias("packed"),
    ]


PACKED_ELEMENT_SQL = "get(packed, {lane} - first_lane)"


def vector_sum(vector: str, width: int) -> Column:
    """Sum arrays of ``width`` doubles element-wise across rows, ignoring nulls."""
    if width <= MAX_LANES:
        return array_from_template(f"sum({vector}[{{lane}}])", width)
    dense = array_to_vector(F.coalesce(vector, F.array_repeat(F.lit(0.0), width)))
    return vector_to_array(Summarizer.sum(dense))


def vector_total(vector: Column) -> Column:
    """Sum the elements of a single array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)
