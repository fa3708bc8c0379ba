"""Score documents against every candidate class: look up each token, then sum per document.

The vocabulary remains a distributed table (see ``packing``). Each text is tokenized once, and its
token weights are summed in the task that read it, except for terms too rare to be broadcast (see
``lookup``).
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.functions.tokens import append_document_marker
from termtally.functions.vectors import PACKED_ELEMENT_SQL, expand_index_template
from termtally.operators.formulas import Weights
from termtally.operators.joins import join_summary, explode_settings
from termtally.operators.lookup import Lookup, SumSpec
from termtally.operators.packing import PackedWeights, pack_weights
from termtally.operators.reuse import is_literal, create_literal_table, pin, summarize


def sum_per_document(
    docs: DataFrame, lookup: Lookup, sums: SumSpec, table_keys: Sequence[str] = ()
) -> DataFrame:
    """Replace ``tokens`` with ``n_tokens``, the ``sums`` over matched tokens, and ``n_copies``.

    The other columns identify a document. Those also in ``table_keys`` are used as join keys, and
    a document gets one row per value of the remaining ``table_keys``. Exact duplicates collapse
    into one row whose sums include every copy, which avoids shuffling all the text to deduplicate
    it first. Different texts with the same keys fail the job.
    """
    doc_keys = [column for column in docs.columns if column != "tokens"]
    join_keys = [*(key for key in table_keys if key in doc_keys), "term"]
    keys = list(dict.fromkeys([*doc_keys, *table_keys]))
    docs_with_stats = docs.selectExpr(
        "*", "bigint(size(tokens)) AS n_tokens", "xxhash64(tokens) AS digest"
    )
    term = F.explode(append_document_marker(F.col("tokens"))).alias("term")
    tokens = docs_with_stats.select(*doc_keys, "n_tokens", "digest", term)
    totals = lookup.total(
        tokens, join_keys, keys, {**sums, "n_markers": "int(term IS NULL)"}
    )
    doc_key_sql = f"string(struct({', '.join(f'`{key}`' for key in doc_keys)}))"
    conflict_sql = (
        f"raise_error('different texts are given for the document ' || {doc_key_sql})"
    )
    n_copies = F.expr(
        f"if(min_digest = max_digest, n_markers, {conflict_sql}) AS n_copies"
    )
    return totals.select(
        *keys, F.col("max_n_tokens").alias("n_tokens"), *sums, n_copies
    )


def _in_order(column: str, order_by: str) -> Column:
    """Aggregate a column's values into an array sorted by ``order_by``."""
    return F.expr(f"sort_array(collect_list(struct({order_by}, {column}))).{column}")


def _build_class_lookup(packed: PackedWeights) -> DataFrame:
    keys = [*packed.by, *packed.tiling.keys]
    tiled_classes = packed.candidates.withColumns(packed.tiling.place())
    arrays = [
        _in_order(name, "label_index").alias(f"{name}s") for name in ("label", "slope")
    ]
    class_lookup = tiled_classes.groupBy(*keys).agg(*arrays)
    if not is_literal(tiled_classes):
        return pin(class_lookup)
    classes_by_tile = defaultdict(list)
    for row in sorted(tiled_classes.collect(), key=lambda row: row.label_index):
        classes_by_tile[tuple(row[key] for key in keys)].append((row.label, row.slope))
    rows = [
        (*tile, *map(list, zip(*classes))) for tile, classes in classes_by_tile.items()
    ]
    return create_literal_table(tiled_classes.sparkSession, rows, class_lookup.schema)


class Scorer:
    """Scores documents with weights that are packed once and reused across batches.

    Attributes:
        packed: the packed weights, which can be saved.
        candidates: the candidate classes, with their ``bias``, ``slope`` and ``label_index``.
        legend: the class ``labels`` and ``slopes`` for each model and tile, in lane order.
    """

    def __init__(self, weights: Weights | PackedWeights):
        self.packed = pack_weights(weights) if isinstance(weights, Weights) else weights
        self.candidates = self.packed.candidates
        self._by, self._tiling = list(self.packed.by), self.packed.tiling
        self.legend = _build_class_lookup(self.packed)

    def require_single(self, operation: str) -> None:
        """Raise ``ModelError`` if this scorer holds one model per group."""
        if self._by:
            raise ModelError(
                f"{operation} needs a single model, not one per {', '.join(self._by)}"
            )

    def score(self, docs: DataFrame, count_hits: bool = False) -> DataFrame:
        """Replace ``tokens`` with ``n_tokens``, the candidates' ``labels`` and their ``scores``.

        The input ``label`` is renamed to ``actual``. Other columns pass through as grouping keys,
        so they must identify the document and should be small. A document with the ``by`` columns
        is scored by the matching model; without them it gets one row per model. A document with
        a ``tile`` is scored only against that tile's classes. ``count_hits`` adds ``hits``,
        the number of tokens that each candidate has a weight for.

        Exact duplicates collapse into one row. Different texts with the same keys fail the job.
        """
        docs = self.packed.features.view(docs).withColumnRenamed("label", "actual")
        keys = [
            key for key in dict.fromkeys(docs.columns + self._by) if key != "tokens"
        ]
        length_sql = (
            "n_known div n_copies" if self.packed.has_vocabulary else "n_tokens"
        )
        div_op = (
            "div"
            if dict(self.packed.lookup.table.dtypes)["shared"] == "bigint"
            else "/"
        )
        score_sql = (
            f"(total + coalesce(shared, 0)) {div_op} n_copies + {length_sql} * slope"
        )

        class_exprs = {"sums": PACKED_ELEMENT_SQL}
        output_exprs = {
            "labels": "labels",
            "scores": f"zip_with(sums, slopes, (total, slope) -> {score_sql})",
        }
        if count_hits:
            class_exprs["hits"] = (
                f"int(term IS NOT NULL AND {PACKED_ELEMENT_SQL} IS NOT NULL)"
            )
            output_exprs["hits"] = "transform(hits, n -> n div n_copies)"
        arrays = [
            F.expr(f"coalesce({sql}, array()) AS {name}")
            for name, sql in output_exprs.items()
        ]
        return self._add_up(docs, keys, class_exprs).select(*keys, "n_tokens", *arrays)

    def _add_up(
        self, docs: DataFrame, keys: list[str], class_exprs: dict[str, str]
    ) -> DataFrame:
        """Return one row per document, with an array of per-candidate sums for each expression."""
        tile_keys = [*self._by, *self._tiling.keys]
        sums = {
            name: expand_index_template(sql, self._tiling.width)
            for name, sql in class_exprs.items()
        }
        sums |= {"shared": "shared", "n_known": "int(shared IS NOT NULL)"}
        totals = sum_per_document(docs, self.packed.lookup, sums, tile_keys)
        trimmed_arrays = {
            name: F.expr(f"slice({name}, 1, array_size(labels))")
            for name in class_exprs
        }
        tile_sums = join_summary(totals, self.legend, tile_keys).withColumns(
            trimmed_arrays
        )
        if set(tile_keys) <= set(keys):
            return tile_sums
        array_cols = ["labels", "slopes", *class_exprs]
        return tile_sums.groupBy(*keys).agg(
            *[F.flatten(_in_order(name, "tile")).alias(name) for name in array_cols],
            F.sum("shared").alias("shared"),
            F.sum("n_known").alias("n_known"),
            F.max("n_tokens").alias("n_tokens"),
            F.max("n_copies").alias("n_copies"),
        )

    def split(self) -> tuple["Scorer", "Scorer | None"]:
        """Split into two scorers so that rows can be reduced between their ``weigh`` calls.

        The first covers only the broadcast terms and reads its input once. The second looks up
        terms without using the broadcast, and is None if the first covers every term.
        """
        lookup = self.packed.lookup
        if lookup.hot_rows is None:
            return self, None
        hot = Lookup(lookup.hot_rows, lookup.n_bytes)
        cold = replace(lookup, hot_rows=lookup.hot_rows.limit(0))
        return Scorer(replace(self.packed, lookup=hot)), Scorer(
            replace(self.packed, lookup=cold)
        )

    def weigh(self, rows: DataFrame, **classes: str) -> DataFrame:
        """For each ``name=column``, add the ``term`` weight for that column's class as ``name``."""
        join_keys = [*self._by, *self._tiling.keys, "term"]
        join_weights = partial(self.packed.lookup.join, on=join_keys, store_misses=True)
        weight = F.zeroifnull(F.expr(PACKED_ELEMENT_SQL.format(lane="lane")))
        weighted = rows if self._tiling.keys else join_weights(rows)
        for name, column in classes.items():
            labelled = weighted.withColumn("label", F.col(column))
            joined = join_summary(labelled, self.candidates, [*self._by, "label"])
            joined = joined.withColumns(self._tiling.place())
            if self._tiling.keys:
                joined = join_weights(joined)
            weighted = joined.select(*weighted.columns, weight.alias(name))
        return weighted.select(*rows.columns, *classes)


class SharedSumsScorer(Scorer):
    """A scorer for model variants in which one key, ``name``, affects only the slopes.

    The variants are packed once and each document's token weights are summed once. A class's
    ``slope`` is an array with one entry for each of the key's ``values``. If the class is not a
    candidate for a value, both that entry and the score are null.
    """

    def __init__(self, variants: Weights, name: str, values: Sequence):
        by = tuple(key for key in variants.by if key != name)
        slopes = F.array(
            [F.max(F.when(F.col(name) == value, F.col("slope"))) for value in values]
        )
        classes = summarize(
            pin(variants.classes), [*by, "label"], bias=F.max("bias"), slope=slopes
        )
        terms = variants.terms.filter(F.col(name) == values[0]).drop(name)
        super().__init__(replace(variants, classes=classes, terms=terms, by=by))
        self._name, self._values = name, list(values)

    def score(self, docs: DataFrame, count_hits: bool = False) -> DataFrame:
        """Like ``Scorer.score``, but return one row per value of the variant key."""
        return super().score(
            docs.withColumn(self._name, F.lit(self._values[0])), count_hits
        )

    def _add_up(
        self, docs: DataFrame, keys: list[str], class_exprs: dict[str, str]
    ) -> DataFrame:
        """Sum without the variant key, then replicate the sums for each value with its slopes."""
        group_keys = [key for key in keys if key != self._name]
        sums = super()._add_up(docs.drop(self._name), group_keys, class_exprs)
        value_index = F.array_position(F.lit(self._values), F.col(self._name)) - 1
        slopes = F.transform(
            "slopes", lambda class_slopes: class_slopes[F.col("_place")]
        )
        exploded = explode_settings(sums, self._name, self._values).withColumn(
            "_place", value_index
        )
        return exploded.withColumn("slopes", slopes).drop("_place")
