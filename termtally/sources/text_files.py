"""Text model I/O for ``job1``, ``job2`` and ``job3``, each a file or a directory of part files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.functions.model_text import (
    DOC_COUNTS_FILE,
    MODEL_FILES,
    NARROW_MAX_DIGITS,
    WIDE_MAX_DIGITS,
    format_model_line,
)
from termtally.operators.ranking import add_row_numbers_by_chunk
from termtally.operators.text_models import build_model_files
from termtally.session import run_concurrently
from termtally.sources import storage

SPLIT_KEY = ["_path", "_offset"]
# Marks a model whose counts may exceed ten digits. Part file readers skip names starting with "_".
WIDE_MARKER = "_WIDE_COUNTS"


def model_paths(location: str) -> dict[str, str]:
    """Return the paths of the three model files in a directory."""
    return {name: f"{location}/{name}" for name in MODEL_FILES}


def get_max_count_digits(spark: SparkSession, location: str) -> int:
    """Return the maximum digits per count: ten, unless the model has the wide-count marker."""
    is_wide = storage.exists(spark, f"{location}/{DOC_COUNTS_FILE}/{WIDE_MARKER}")
    return WIDE_MAX_DIGITS if is_wide else NARROW_MAX_DIGITS


def list_wide_count_models(spark: SparkSession, root: str) -> list[str]:
    """List the subdirectories of ``root`` whose models may have counts of more than ten digits."""
    markers = storage.glob_paths(spark, f"{root}/*/{DOC_COUNTS_FILE}/{WIDE_MARKER}")
    return [path.split("/")[-3] for path in markers]


def _scan(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the lines under each path, with their source file and split offset."""
    scans = [
        spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        .text(path)
        .select(
            F.lit(name).alias("file_name"),
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_offset"),
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def scan_model_lines(
    spark: SparkSession, location: str | Mapping[str, str]
) -> DataFrame:
    """Read a model's ``file_name`` and ``line`` rows from its directory or its three paths."""
    paths = model_paths(location) if isinstance(location, str) else location
    for path in paths.values():
        if not storage.exists(spark, path):
            raise ModelError(f"cannot read the model file {path}")
        if storage.exists(spark, f"{path}/_temporary"):
            raise ModelError(f"the model file {path} was never finished")
    return _scan(spark, paths)


def read_ordered_model_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read model lines with a sort key as ``line_no``, avoiding a Spark job to number them."""
    sort_key = F.struct(*SPLIT_KEY, F.monotonically_increasing_id()).alias("line_no")
    return scan_model_lines(spark, location).select("file_name", sort_key, "line")


def read_model_lines(
    spark: SparkSession, location: str | Mapping[str, str]
) -> DataFrame:
    """Read model lines with a 1-based ``line_no`` that runs across part files in name order."""
    lines = scan_model_lines(spark, location)
    numbered = add_row_numbers_by_chunk(
        lines, SPLIT_KEY, "line_no", ["file_name"], start=1
    )
    return numbered.select("file_name", "line_no", "line")


def read_model_collection(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all models under ``root``, using each subdirectory name as ``model_id``.

    A model may have missing files; detecting them is left to the audit.
    """
    patterns = model_paths(f"{root}/[^_.]*")
    matched = {
        name: path
        for name, path in patterns.items()
        if storage.glob_exists(spark, path)
    }
    if not matched:
        raise ModelError(f"there are no text models under {root}")
    depth = len([part for part in storage.absolute_uri(spark, root).split("/") if part])
    model_dir = F.array_remove(F.split("_path", "/"), "")[depth]
    # A plus sign is literal in a URI path, so escape it before decoding.
    model_id = F.url_decode(F.replace(model_dir, F.lit("+"), F.lit("%2B")))
    lines = _scan(spark, matched).withColumn("model_id", model_id)
    numbered = add_row_numbers_by_chunk(
        lines, SPLIT_KEY, "line_no", ["model_id", "file_name"], start=1
    )
    return numbered.select("model_id", "file_name", "line_no", "line")


def write_text_model(counts: DataFrame, location: str | Mapping[str, str]) -> None:
    """Write materialized counts as a text model, one file at a time.

    Each model file is a directory of part files, range-partitioned by key, so it is globally
    sorted without going through a single task. Rows must pass ``fits_text_format``. Counts are
    written untruncated, and the wide-count marker ensures they are read back untruncated.
    """
    paths = model_paths(location) if isinstance(location, str) else location
    for name, df in build_model_files(counts).items():
        df.select(format_model_line(F.col("key"), F.col("n"))).write.text(paths[name])
        if name == DOC_COUNTS_FILE:
            storage.create_file(counts.sparkSession, f"{paths[name]}/{WIDE_MARKER}")


def export_model_lines(lines: DataFrame, location: str) -> None:
    """Export a DataFrame of model lines to the three model files, preserving content and order."""

    def export(name: str, path: str) -> None:
        lines.filter(F.col("file_name") == name).orderBy("line_no").select(
            "line"
        ).write.text(path)

    files = model_paths(location).items()
    run_concurrently(
        lines.sparkSession, *[partial(export, name, path) for name, path in files]
    )
