"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import (
    skew_safe_left_join,
    store,
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)

# A sum of Poisson draws is a Poisson draw, so a high rate is met by several draws at a low one.
MAX_RATE_PER_DRAW = 8
# At that rate, the probability of a higher count is far below the resolution of a draw.
MAX_COUNT_PER_DRAW = 48
UNIFORM_BITS = 48


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per source: its ``size``, its target ``share`` and the mean repetition ``rate`` to get there.

    Shares follow ``weights``, scaled to sum to 1 over the sources that have any text; a source
    that is not named gets none. Without weights they follow ``size ** (1 / temperature)``.
    The mix is expected to be ``epochs`` times as large as the corpus. ``size`` measures one
    document, by default in characters. Null is a source like any other.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs not negative"
        )
    size = F.length(text_or_empty()) if size is None else size
    sizes = store(docs.groupBy("source").agg(F.zeroifnull(F.sum(size)).alias("size")))
    wanted = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _get_source_weight(weights)
    )
    weight = F.when(F.col("size") > 0, wanted).otherwise(0.0)
    all_size, all_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (all_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * epochs * (all_size or 0), "size"))
    return sizes.withColumns({"share": share, "rate": rate})


def _get_source_weight(weights: Mapping[str | None, float]) -> Column:
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _poisson_cdf(rate: Column) -> Column:
    """P(X <= k) for k from 0 up, by Horner's rule on the series of the exponential."""

    def up_to(k: Column) -> Column:
        divisors = F.slice(F.sequence(k, F.lit(0)), 1, k)
        return F.exp(-rate) * F.aggregate(
            divisors, F.lit(1.0), lambda s, j: 1 + s * rate / j
        )

    return F.transform(F.sequence(F.lit(0), F.lit(MAX_COUNT_PER_DRAW - 1)), up_to)


def _sample_poisson(key: Column, n_draws: Column, cdf: Column) -> Column:
    """The sum of draws that each invert the distribution at a uniform number hashed from a key."""

    def add_draw(total: Column, draw: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, draw), 64 - UNIFORM_BITS)
            / 2**UNIFORM_BITS
        )
        return total + F.size(F.filter(cdf, lambda probability: probability <= uniform))

    return F.aggregate(F.sequence(F.lit(1), n_draws), F.lit(0), add_draw)


def resample_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Each document a Poisson number of times, with the ``rate`` of its source as the mean.

    With ``annotate`` it adds ``copy`` (from 0), ``n_copies`` and the ``shuffle_key`` that orders
    the result. Counts and order are hashed from the seed, id and text, so a retried task or
    another partitioning gives the same mix. Repeated rows draw the same count and each yield
    their copies. Null ids and texts are passed on. A source without a rate is left out.
    """
    n_draws = F.greatest(F.ceil(F.col("rate") / MAX_RATE_PER_DRAW), F.lit(1)).cast(
        "int"
    )
    draws = rates.select(
        "source",
        n_draws.alias("n_draws"),
        _poisson_cdf(F.col("rate") / n_draws).alias("cdf"),
    )
    rows = nest_input_columns(
        docs, source=F.col("source"), key=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    count = _sample_poisson(F.col("key"), F.col("n_draws"), F.col("cdf"))
    copies = (
        skew_safe_left_join(rows, draws, ["source"], by=F.col("key"))
        .select("row", "key", count.alias("n"))
        .select(
            "row",
            "key",
            F.posexplode(F.array_repeat("n", "n")).alias("copy", "n_copies"),
        )
    )
    order = F.xxhash64(F.lit("order"), "key", "copy")
    shuffled = copies.withColumn("shuffle_key", order).orderBy("shuffle_key")
    added = ("copy", "n_copies", "shuffle_key") if annotate else ()
    return restore_input_columns(shuffled, **{name: F.col(name) for name in added})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """A globally shuffled mix in which each source is expected to hold its target share of text.

    See ``repetition_rates`` for the targets, and ``replicate`` for the result and for odd rows.
    """
    return resample_documents(
        docs,
        compute_repetition_rates(docs, weights, temperature, epochs),
        seed,
        annotate,
    )
