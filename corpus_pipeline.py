"""Convert raw documents into a shuffled, compressed token stream for language model training.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <tables> <output>

The tables directory contains ``documents``, ``labels`` and ``benchmark``. Each stage is
materialized as Parquet and read by the next, so executor loss never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termtally.llm.decontamination import decontaminate
from termtally.llm.frames import working_tables
from termtally.llm.mixing import mix_sources
from termtally.llm.near_dedup import drop_near_duplicates
from termtally.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    is_held_out,
)
from termtally.llm.tables import read_table
from termtally.llm.token_files import read_token_files, write_token_files
from termtally.session import build_session, configure_arrow_batch_size
from termtally.sources.outputs import VersionedOutput
from termtally.sources.storage import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Texts are scored without truncation, null text is treated as empty, and duplicate rows get the
    same score. All columns are preserved, and empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Near duplicates share 80 percent of their five-word shingles, computed over the full text.
    Rows with null text or no words are kept. All columns are preserved, and empty input produces
    empty output.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item anywhere in their text.

    Rows with null or empty text are kept, and duplicate rows are treated identically. All columns
    are preserved, and empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle rows to balance the sources, without changing their values.

    Null counts as its own source. Texts are weighted by their full length, and duplicate rows get
    the same repeat count. All columns are preserved, and empty input produces empty output.
    """
    return mix_sources(docs, annotate=False)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's tokens in the shuffled order and return a listing of the written documents.

    Null or empty text produces only the end-of-document id. Long texts are not truncated, and
    duplicate rows are all written. Other columns are ignored, and empty input produces files with
    no documents.
    """
    configure_arrow_batch_size(spark)
    output = output or new_temp_path(spark, "tokens")
    write_token_files(docs, output, sort_by_id=False)
    return read_token_files(spark, output, with_ids=False)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return one row per document in the token stream.

    Token files are written to ``output``, or to the shared directory by default.
    """
    *preprocessing_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    spark = build_session()
    VersionedOutput(spark, args.output).require_unused()
    written_docs = run(spark, args.tables, args.output)
    written_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
