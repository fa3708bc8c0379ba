"""Training multinomial Naive Bayes models. A model stores counts, never probabilities."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.functions.tokens import skip_first_token, append_document_marker
from termtally.operators import counting
from termtally.operators.joins import join_classes, with_totals
from termtally.operators.reuse import materialize, pin


@dataclass(frozen=True)
class Preset:
    """Flags that distinguish the ``compat`` formula from the ``documented`` one.

    Attributes:
        drop_first: training ignores each document's first token.
        cut_hyphens: scoring truncates the model's terms at their first hyphen.
        add_docs: the denominator adds the class's document count instead of its vocabulary size.
    """

    drop_first: bool = False
    cut_hyphens: bool = False
    add_docs: bool = False

    def training_view(self, docs: DataFrame) -> DataFrame:
        """Return the documents with only the tokens used for training."""
        if not self.drop_first:
            return docs
        tokens = F.col("tokens")
        training_tokens = F.when(
            counting.is_document_start(docs), skip_first_token(tokens)
        ).otherwise(tokens)
        return docs.withColumn("tokens", training_tokens)

    def denominator(self, alpha: Column | float = 1.0) -> Column:
        """Build the smoothed likelihood's denominator from the class statistics columns."""
        return F.col("n_tokens") + alpha * F.col(
            "n_docs" if self.add_docs else "n_terms"
        )


DOCUMENTED = Preset()
COMPAT = Preset(drop_first=True, cut_hyphens=True, add_docs=True)
PRESETS = {"documented": DOCUMENTED, "compat": COMPAT}


@dataclass(frozen=True)
class Model:
    """Term counts and class statistics for a single model, or one model per ``by`` group.

    If ``n_buckets`` is set, terms are feature-hashed bucket indices instead of text.
    """

    term_counts: DataFrame
    class_stats: DataFrame
    preset: Preset = DOCUMENTED
    by: tuple[str, ...] = ()
    n_buckets: int | None = None

    @classmethod
    def from_tally(
        cls, counts: DataFrame, preset: Preset = DOCUMENTED, by: Sequence[str] = ()
    ) -> "Model":
        """Build a model from a tally, which should be materialized or cheap to recompute."""
        stats = pin(counting.aggregate_class_stats(counts, by))
        return cls(counting.extract_term_counts(counts), stats, preset, tuple(by))

    def require_single(self, operation: str) -> None:
        """Raise ``ModelError`` if this is a grouped model."""
        if self.by:
            raise ModelError(
                f"{operation} needs a single model, not one per {', '.join(self.by)}"
            )

    def require_plain(self, operation: str) -> None:
        """Raise ``ModelError`` unless this is a single model with unhashed terms."""
        self.require_single(operation)
        if self.n_buckets:
            raise ModelError(f"{operation} needs a model whose terms are not hashed")

    def to_tally(self) -> DataFrame:
        """Return the term and document counts as a single additive table."""
        doc_counts = self.class_stats.select(
            *self.by, "label", F.col("n_docs").alias("n")
        )
        return self.term_counts.unionByName(doc_counts, allowMissingColumns=True)

    def counts_with_totals(self) -> DataFrame:
        """Join the term counts with their class statistics."""
        return join_classes(self.term_counts, self.class_stats, [*self.by, "label"])

    def scoring_counts(self) -> DataFrame:
        """Return the term counts used for token lookups during scoring."""
        if not self.preset.cut_hyphens:
            return self.term_counts
        # A hyphenated term sorts after its truncated form, so only the few hyphenated terms need
        # string comparison. A flag then gives the selected one precedence over the plain term.
        keys = [*self.by, "label", "term"]
        has_hyphen = F.col("term").contains("-")
        truncated = counting.collapse_hyphen_terms(
            self.term_counts.filter(has_hyphen), self.by
        )
        unhyphenated = self.term_counts.filter(~has_hyphen).select(
            *keys, "n", F.lit(False).alias("cut")
        )
        candidates = unhyphenated.union(truncated.select(*keys, "n", F.lit(True)))
        return candidates.groupBy(*keys).agg(F.max_by("n", "cut").alias("n"))


def train(
    docs: DataFrame, preset: Preset = DOCUMENTED, by: Sequence[str] = ()
) -> Model:
    """Train a model on the labelled documents in one pass and one shuffle."""
    counts = materialize(counting.count_docs_and_terms(preset.training_view(docs), by))
    return Model.from_tally(counts, preset, by)


def train_variants(
    docs: DataFrame,
    name: str,
    variants: Mapping[object, Column],
    term_totals: bool = False,
) -> Model:
    """Train one model per variant, each on the tokens that satisfy its condition.

    All variants share one aggregation, so overlapping training sets cost one pass and one
    shuffled row per class and term. A condition may use the document's columns, ``term`` and
    ``position`` (zero-based); where ``term`` is null it decides whether the document is counted.

    ``term_totals`` adds an array column of that name to the term counts, holding the term's
    total count across classes for each variant, in variant order.
    """
    occurrences = counting.filter_labelled(docs).select(
        "*",
        F.posexplode(append_document_marker(F.col("tokens"))).alias("position", "term"),
    )
    count_cols = {variant: f"_n{i}" for i, variant in enumerate(variants)}
    count_aggs = [
        F.count_if(variants[variant]).alias(column)
        for variant, column in count_cols.items()
    ]
    wide_counts = materialize(occurrences.groupBy("label", "term").agg(*count_aggs))
    if term_totals:
        totals = [
            F.sum(column).over(Window.partitionBy("term"))
            for column in count_cols.values()
        ]
        wide_counts = wide_counts.withColumn("term_totals", F.array(totals))
    id_cols = wide_counts.drop(*count_cols.values()).columns
    variant_structs = [
        F.struct(F.lit(variant).alias(name), F.col(column).alias("n"))
        for variant, column in count_cols.items()
    ]
    counts = wide_counts.select(*id_cols, F.inline(F.array(variant_structs))).filter(
        F.col("n") > 0
    )
    return Model.from_tally(counts, by=[name])


def class_priors(doc_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total_docs`` and each class's unsmoothed ``prior`` and ``log_prior``."""
    prior = F.try_divide("n_docs", "total_docs")
    with_total = with_totals(doc_counts, by, total_docs=F.sum("n_docs"))
    return with_total.withColumns({"prior": prior, "log_prior": F.log(prior)})


def compute_term_likelihoods(model: Model) -> DataFrame:
    """Compute per-class add-one smoothed likelihoods for each term and for an unseen term."""
    denominator = model.preset.denominator()
    keys = [*model.by, "label"]
    return join_classes(model.scoring_counts(), model.class_stats, keys).select(
        *keys,
        "term",
        ((F.col("n") + 1) / denominator).alias("likelihood"),
        (1 / denominator).alias("unseen_likelihood"),
    )
