"""Per-class feature selection and vocabulary similarity between classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import micros
from termtally.functions.vectors import (
    PACKED_ELEMENT_SQL,
    pack_vector,
    array_from_template,
)
from termtally.operators.corpus import with_distinct_tokens
from termtally.operators.formulas import (
    get_pooled_class_stats,
    get_pooled_vocabulary,
    with_term_totals,
)
from termtally.operators.joins import join_classes, join_null_safe
from termtally.operators.model import Model, class_priors, train
from termtally.operators.ranking import index_labels, get_top_k_per_group

CLASSES_PER_TILE = 32


def _get_top_terms(terms: DataFrame, score_col: str, k: int) -> DataFrame:
    top_terms = get_top_k_per_group(
        terms, ["label"], [micros(F.col(score_col)).desc(), F.col("term")], k
    )
    return top_terms.select("label", "place", *terms.drop("label").columns)


def select_terms_chi_square(docs: DataFrame, k: int = 100) -> DataFrame:
    """Return each class's top ``k`` positively associated terms by chi-square on term presence."""
    presence_model = train(with_distinct_tokens(docs))
    class_terms = join_classes(
        with_term_totals(presence_model.term_counts),
        class_priors(presence_model.class_stats),
    )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18, 0)")

    # Determinant of the 2 x 2 class-term contingency table. Its products can overflow 64 bits.
    determinant = to_decimal("n") * to_decimal("total_docs") - to_decimal(
        "n_all"
    ) * to_decimal("n_docs")
    total_docs = F.col("total_docs").cast("double")
    n_with_term = F.col("n_all")
    n_in_class = F.col("n_docs")
    marginal_product = (
        n_with_term
        * (total_docs - n_with_term)
        * n_in_class
        * (total_docs - n_in_class)
    )
    associated_terms = class_terms.withColumn(
        "excess", determinant.cast("double")
    ).filter(F.col("excess") > 0)
    chi2 = (total_docs * F.pow("excess", 2) / marginal_product).alias("chi2")
    return _get_top_terms(
        associated_terms.select("label", "term", F.col("n").alias("n_docs"), chi2),
        "chi2",
        k,
    )


def find_distinctive_terms(model: Model, k: int = 20) -> DataFrame:
    """Return each class's top ``k`` terms by one-vs-rest log-likelihood ratio."""
    class_stats = get_pooled_class_stats(model, get_pooled_vocabulary(model))
    n = F.col("n")
    n_tokens = F.col("n_tokens")
    vocab_size = F.col("all_terms")
    class_likelihood = (n + 1) / (n_tokens + vocab_size)
    rest_likelihood = (F.col("n_all") - n + 1) / (
        F.col("all_tokens") - n_tokens + vocab_size
    )
    ratios = join_classes(with_term_totals(model.term_counts), class_stats).select(
        "label",
        "term",
        "n",
        (F.log(class_likelihood) - F.log(rest_likelihood)).alias("log_ratio"),
    )
    return _get_top_terms(ratios, "log_ratio", k)


def compute_class_similarity(model: Model) -> DataFrame:
    """Compute the shared term count (``n_shared``) and ``overlap`` for each pair of classes.

    Overlap sums the smaller of each term's two relative frequencies, from 0 (disjoint) to 1.
    To avoid intermediate rows per class pair, each term's frequencies are packed into tiles of
    classes, and each class is aggregated against a whole tile at a time. Every class has a
    null-term sentinel row, so the null-safe join also matches tiles with no terms in common.
    """
    by = list(model.by)
    nonempty_classes = model.class_stats.filter(F.col("n_tokens") > 0)
    classes = index_labels(nonempty_classes.select(*by, "label", "n_tokens"), by)
    index = F.col("label_index")
    frequencies = join_classes(model.to_tally(), classes, [*by, "label"]).select(
        *by,
        "term",
        "label_index",
        F.floor(index / CLASSES_PER_TILE).alias("tile"),
        (index % CLASSES_PER_TILE).cast("int").alias("lane"),
        F.when(F.col("term").isNotNull(), F.col("n") / F.col("n_tokens")).alias(
            "share"
        ),
    )
    tiles = (
        frequencies.repartition("term")
        .groupBy(*by, "term", F.col("tile").alias("other_tile"))
        .agg(*pack_vector("share", CLASSES_PER_TILE))
    )
    tile_totals = (
        join_null_safe(frequencies, tiles, [*by, "term"], "inner")
        .filter(F.col("tile") <= F.col("other_tile"))
        .groupBy(*by, "label_index", "other_tile")
        .agg(
            array_from_template(f"count({PACKED_ELEMENT_SQL})", CLASSES_PER_TILE).alias(
                "n_shared"
            ),
            array_from_template(
                f"sum(least(share, coalesce({PACKED_ELEMENT_SQL}, 0)))",
                CLASSES_PER_TILE,
            ).alias("overlap"),
        )
    )
    tile_elements = F.posexplode(F.arrays_zip("n_shared", "overlap")).alias(
        "lane", "cell"
    )
    other_index = F.col("other_tile") * CLASSES_PER_TILE + F.col("lane")
    class_pairs = tile_totals.select("*", tile_elements).select(
        *by, index.alias("a"), other_index.alias("b"), "cell.*"
    )

    def get_label_lookup(side: str) -> DataFrame:
        return classes.select(
            *by, index.alias(side), F.col("label").alias(f"label_{side}")
        )

    return (
        class_pairs.filter(F.col("a") < F.col("b"))
        .join(get_label_lookup("a"), [*by, "a"])
        .join(get_label_lookup("b"), [*by, "b"])
        .select(*by, "label_a", "label_b", "n_shared", "overlap")
    )
