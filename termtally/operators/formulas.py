"""Naive Bayes scoring formulas, expressed as sparse weights so they can share one scorer.

    score(document, class) = bias + length * slope + sum of the document's token weights

``slope`` is the score of a token unseen in the class, and a weight is the offset from that
baseline. Only (class, term) pairs that occurred in training need a row.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.tokens import hash_tokens
from termtally.operators.corpus import with_distinct_tokens
from termtally.operators.joins import join_summary, join_classes, with_totals
from termtally.operators.model import Model, class_priors, train
from termtally.operators.reuse import materialize


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for converting a document's tokens into lookup terms.

    Attributes:
        distinct: whether to count each term only once per document.
        n_buckets: if set, hash tokens into this many buckets and use the bucket IDs as terms.
    """

    distinct: bool = False
    n_buckets: int | None = None

    def view(self, docs: DataFrame) -> DataFrame:
        """Apply the configured feature hashing and deduplication to ``tokens``."""
        if self.n_buckets:
            docs = docs.withColumn(
                "tokens", hash_tokens(F.col("tokens"), self.n_buckets)
            )
        return with_distinct_tokens(docs) if self.distinct else docs


@dataclass(frozen=True)
class Weights:
    """A linear classifier over tokens, or one for each value of ``by``.

    Attributes:
        classes: ``label``, ``bias`` and ``slope`` of each candidate class.
        terms: ``label``, ``term``, ``weight`` and ``heat``, the pair's frequency in training.
        vocabulary: ``term`` and a ``weight`` shared by all classes. If given, out-of-vocabulary
            tokens are ignored and do not count toward a document's length.
        features: settings for converting a document's tokens into lookup terms.
    """

    classes: DataFrame
    terms: DataFrame
    by: tuple[str, ...] = ()
    vocabulary: DataFrame | None = None
    features: FeatureConfig = FeatureConfig()

    def needed_for(self, docs: DataFrame) -> "Weights":
        """Prune terms that do not occur in ``docs``, leaving those documents' scores unchanged.

        This costs a pass over the documents and is worthwhile when scoring many model variants.
        """
        keys = [key for key in self.by if key in docs.columns]
        term = F.explode_outer("tokens").alias("term")
        doc_terms = self.features.view(docs).select(*keys, term).distinct()
        return replace(
            self, terms=self.terms.join(doc_terms, [*keys, "term"], "left_semi")
        )

    def tagged(self, **tags: object) -> "Weights":
        """Return a copy with constant key columns added, for use with ``side_by_side``."""
        tag_cols = {name: F.lit(value) for name, value in tags.items()}
        classes = self.classes.withColumns(tag_cols)
        terms = self.terms.withColumns(tag_cols)
        return replace(self, classes=classes, terms=terms, by=(*self.by, *tags))


def side_by_side(variants: list[Weights]) -> Weights:
    """Union tagged classifiers into one set of weights so they can be scored in a single pass."""
    classes = reduce(DataFrame.unionByName, [variant.classes for variant in variants])
    terms = reduce(DataFrame.unionByName, [variant.terms for variant in variants])
    return replace(variants[0], classes=classes, terms=terms)


def _select_class_weights(
    stats: DataFrame, bias: Column, slope: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    return stats.select(*by, "label", bias.alias("bias"), slope.alias("slope"))


def _select_term_weights(
    counts: DataFrame, weight: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    return counts.select(
        *by, "label", "term", weight.alias("weight"), F.col("n").alias("heat")
    )


def multinomial(model: Model, alpha: Column | float = 1.0) -> Weights:
    """Build multinomial Naive Bayes weights with additive smoothing.

    The score is ``ln(prior)`` plus ``ln((n + alpha) / denominator)`` for each token, seen or
    unseen. The model's preset defines the denominator. Classes with no documents or a zero
    denominator are excluded from the candidates.
    """
    denominator = model.preset.denominator(alpha)
    candidates = class_priors(model.class_stats, model.by).filter(
        (F.col("n_docs") > 0) & (denominator > 0)
    )
    return Weights(
        _select_class_weights(
            candidates, F.col("log_prior"), -F.log(denominator / alpha), model.by
        ),
        _select_term_weights(
            model.scoring_counts(), F.log1p(F.col("n") / alpha), model.by
        ),
        model.by,
        features=FeatureConfig(n_buckets=model.n_buckets),
    )


def with_term_totals(term_counts: DataFrame) -> DataFrame:
    """Add ``n_all``, the term's count over all classes. A term has at most one row per class."""
    return term_counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("term")))


def get_pooled_vocabulary(model: Model) -> DataFrame:
    """Return each distinct term with ``n_all``, its count over all classes."""
    model.require_plain("a pooled vocabulary")
    return model.term_counts.groupBy("term").agg(F.sum("n").alias("n_all"))


def get_pooled_class_stats(model: Model, vocabulary: DataFrame) -> DataFrame:
    """Return the classes that have tokens, with their priors, ``all_tokens`` and ``all_terms``."""
    stats = with_totals(class_priors(model.class_stats), all_tokens=F.sum("n_tokens"))
    vocabulary_size = vocabulary.agg(F.count("*").alias("all_terms"))
    return join_summary(stats.filter(F.col("n_tokens") > 0), vocabulary_size)


def build_shared_vocabulary_weights(model: Model) -> Weights:
    """Build Laplace-smoothed weights over the pooled vocabulary, ignoring tokens outside it."""
    vocabulary = materialize(
        get_pooled_vocabulary(model).select("term", F.lit(0.0).alias("weight"))
    )
    slope = -F.log(F.col("n_tokens") + F.col("all_terms"))
    return Weights(
        _select_class_weights(
            get_pooled_class_stats(model, vocabulary), F.col("log_prior"), slope
        ),
        _select_term_weights(model.term_counts, F.log1p("n")),
        vocabulary=vocabulary,
    )


def complement(model: Model) -> Weights:
    """Build complement Naive Bayes weights (Rennie et al., 2003).

    A class scores higher the worse a document fits all other classes combined. A term's
    complement count equals its overall count unless it occurs in the class, so the overall
    count gives a shared weight and each class stores only its corrections.
    """
    shared_weight = -F.log1p("n_all")
    vocabulary = materialize(
        get_pooled_vocabulary(model).select("term", shared_weight.alias("weight"))
    )
    slope = F.log(F.col("all_tokens") - F.col("n_tokens") + F.col("all_terms"))
    correction = -F.log1p(F.col("n_all") - F.col("n")) - shared_weight
    return Weights(
        _select_class_weights(
            get_pooled_class_stats(model, vocabulary), F.lit(0.0), slope
        ),
        _select_term_weights(with_term_totals(model.term_counts), correction),
        vocabulary=vocabulary,
    )


def bernoulli(docs: DataFrame, min_docs: int = 5) -> Weights:
    """Build Bernoulli Naive Bayes weights for term presence and absence (McCallum and Nigam, 1998).

    The model is trained here because it needs document frequencies, while the other formulas use
    term frequencies. The vocabulary is the terms found in at least ``min_docs`` documents. The
    bias is the score of a document with none of them, so scoring never looks up an absent term.
    """
    model = train(with_distinct_tokens(docs))
    is_frequent = F.col("n_all") >= min_docs
    counts = materialize(with_term_totals(model.term_counts).filter(is_frequent))
    vocabulary = counts.select("term", F.lit(0.0).alias("weight")).distinct()

    smoothed_n_docs = F.col("n_docs") + 1
    absence_weight = F.log1p(-F.col("n") / smoothed_n_docs)
    terms = join_classes(counts, model.class_stats)
    absence_totals = terms.groupBy("label").agg(F.sum(absence_weight).alias("absences"))
    classes = get_pooled_class_stats(model, vocabulary).join(
        absence_totals, "label", "left"
    )
    all_absent_score = F.zeroifnull("absences") - F.col("all_terms") * F.log1p(
        1 / smoothed_n_docs
    )
    return Weights(
        _select_class_weights(
            classes, F.col("log_prior") + all_absent_score, -F.log(smoothed_n_docs)
        ),
        _select_term_weights(terms, F.log1p("n") - absence_weight),
        vocabulary=vocabulary,
        features=FeatureConfig(distinct=True),
    )
