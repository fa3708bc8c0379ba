"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its 43,000 weights are then
serialized with the tasks, which score every text in full without a shuffle.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.byte_cnn import ByteCNN, fit
from termtally.llm.frames import (
    document_key_columns,
    apply_text_udf,
    select_as,
    text_or_empty,
    with_struct_fields,
    nest_input_columns,
)
from termtally.operators.reuse import create_literal_table

N_FOLDS = 5
THRESHOLD = 0.3


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% test split. Null ids are never held out."""
    return (F.crc32(F.col(doc_id).cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> ByteCNN:
    """Train a binary classifier on the documents labelled 0 or 1 in ``labels``.

    Whole texts are sampled in seeded hash order, up to ``max_rows`` rows or ``max_bytes`` of text.
    A text larger than ``max_bytes`` is excluded from training but can still be scored. Null labels
    and ids are ignored, multiple labels for a document are averaged, and duplicate rows count
    once. If there is no training data, the model scores every text as 0.5.
    """
    targets = labels.groupBy("doc_id").agg(F.avg(label).alias("target")).dropna()
    text = text_or_empty().cast("binary")
    texts = select_as(
        docs,
        doc_id=F.col("doc_id"),
        version=document_key_columns()["version"],
        text=text,
    )
    keys = ["doc_id", "version"]
    sizes = texts.select(*keys, F.octet_length("text").alias("size"))
    labelled = (
        sizes.filter(F.col("size") <= max_bytes).distinct().join(targets, "doc_id")
    )
    candidates = (
        labelled.orderBy(F.xxhash64(F.lit(seed), *keys)).limit(max_rows).collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    sample = {
        row[:2]: row.target
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    }

    sample_keys = create_literal_table(
        docs.sparkSession, list(sample), sizes.select(*keys).schema
    )
    sample_rows = (
        texts.join(F.broadcast(sample_keys), keys, "left_semi").distinct().collect()
    )
    text_by_key = {row[:2]: row.text for row in sample_rows}
    return fit([text_by_key[key] for key in sample], list(sample.values()), seed=seed)


def score_quality(
    docs: DataFrame, model: ByteCNN, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, so identical texts get the same score regardless of other
    columns. Null text is scored as an empty string.
    """
    score = apply_text_udf(
        lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return with_struct_fields(docs, score).withColumn("predicted", predicted)


def filter_by_quality(
    docs: DataFrame, model: ByteCNN, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(
        nest_input_columns(docs, text=F.col("text")), model, threshold
    )
    return scored.filter("predicted = 1").select("row.*")
