"""Jobs that import, audit and merge externally trained text models.

Each job accepts a table of model lines, a single model folder, or a folder of model folders.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.model_text import (
    DOC_COUNTS_FILE,
    NARROW_MAX_DIGITS,
    TERM_COUNTS_FILE,
    TOKEN_TOTALS_FILE,
    WIDE_MAX_DIGITS,
    parse_line_count,
    parse_line_key,
)
from termtally.operators import text_models
from termtally.operators.reuse import materialize
from termtally.sources import storage, text_files
from termtally.sources.corpus import Source, open_table
from termtally.sources.models import load_model
from termtally.sources.outputs import VersionedOutput, resolve_version_path
from termtally.sources.tables import write_table, write_tables

log = logging.getLogger(__name__)


def _read_parsed_lines(
    spark: SparkSession, source: Source, strict: bool, max_digits: int | None
) -> DataFrame:
    """Read and parse model lines. ``max_digits`` defaults to each model's recorded digit limit."""
    lines = open_table(spark, source)
    default_digits = NARROW_MAX_DIGITS
    wide_model_ids = []
    if lines is None:
        location = resolve_version_path(spark, source)
        paths = text_files.model_paths(location)
        existing_paths = {
            name: path for name, path in paths.items() if storage.exists(spark, path)
        }
        if existing_paths:
            lines = text_files.read_model_lines(spark, existing_paths)
            default_digits = text_files.get_max_count_digits(spark, location)
        else:
            lines = text_files.read_model_collection(spark, location)
            wide_model_ids = text_files.list_wide_count_models(spark, location)
    if "model_id" not in lines.columns:
        lines = lines.select(F.lit(0).cast("bigint").alias("model_id"), "*")
    parsed = text_models.parse_model_lines(lines, max_digits or default_digits)
    if wide_model_ids and not max_digits:
        is_wide = F.col("model_id").isin(wide_model_ids)
        parsed_wide = text_models.parse_model_lines(
            lines.filter(is_wide), WIDE_MAX_DIGITS
        )
        parsed = parsed.filter(~is_wide).union(parsed_wide)
    if strict:
        text_models.require_well_formed(parsed)
    return parsed


def import_text_models(
    spark: SparkSession,
    source: Source,
    output: str,
    strict: bool = False,
    max_digits: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write typed ``doc_counts``, ``term_counts`` and ``token_totals`` tables, plus ``quarantine``.

    Each line is written to one table with its position; terms are not truncated and duplicate
    keys are kept. Returns the union of all four, distinguished by ``file_name`` and ``ok``.
    """
    parsed = _read_parsed_lines(spark, source, strict, max_digits)
    position_columns = ["model_id", "file_name", "line_no"]

    def select_valid_lines(file_name: str, *key_columns: str) -> DataFrame:
        lines = parsed.filter(F.col("ok") & (F.col("file_name") == file_name))
        return lines.select(*position_columns, *key_columns, "n")

    with VersionedOutput(spark, output).publish(overwrite) as version:
        tables = write_tables(
            version,
            term_counts=select_valid_lines(TERM_COUNTS_FILE, "label", "term"),
            doc_counts=select_valid_lines(DOC_COUNTS_FILE, "label"),
            token_totals=select_valid_lines(TOKEN_TOTALS_FILE, "label"),
            quarantine=text_models.get_malformed_lines(parsed),
        )
    lines, *other_tables = tables.values()
    for table in other_tables:
        lines = lines.unionByName(table, allowMissingColumns=True)
    return lines.select(
        *position_columns, F.col("n").isNotNull().alias("ok"), "label", "term", "n"
    )


def audit_text_models(
    spark: SparkSession,
    source: Source,
    output: str,
    max_digits: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Audit each model and class, then write and return the results as the ``classes`` table.

    Also writes ``malformed``, which holds the total and malformed line counts per model.
    """
    parsed = _read_parsed_lines(spark, source, False, max_digits)
    with VersionedOutput(spark, output).publish(overwrite) as version:
        tables = write_tables(
            version,
            classes=text_models.audit_models(parsed),
            malformed=text_models.count_malformed_lines(parsed),
        )
    malformed_models = tables["malformed"].filter(F.col("n_malformed") > 0)
    n_models, n_lines = malformed_models.agg(F.count("*"), F.sum("n_malformed")).first()
    if n_models:
        log.warning(
            "%d malformed lines in %d models, see %s/malformed",
            n_lines,
            n_models,
            version,
        )
    return tables["classes"]


def merge_text_models(
    spark: SparkSession,
    source: Source,
    output: str,
    strict: bool = False,
    max_digits: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Merge text models by summing counts, and return ``file_name``, ``model_key`` and ``n``.

    Sums longer than ten digits are written and read back without truncation.
    """
    parsed = _read_parsed_lines(spark, source, strict, max_digits)
    with VersionedOutput(spark, output).publish(overwrite) as version:
        write_table(text_models.get_malformed_lines(parsed), f"{version}/quarantine")
        text_files.write_text_model(
            materialize(text_models.merge_models(parsed)), version
        )
    line = F.col("line")
    return text_files.scan_model_lines(spark, version).select(
        "file_name",
        parse_line_key(line, WIDE_MAX_DIGITS).alias("model_key"),
        parse_line_count(line).alias("n"),
    )


def export_text_model(
    spark: SparkSession, model_folder: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Export a model saved as tables to the text format and return its lines.

    Rows the format cannot represent are written to ``quarantine``. The format does not store
    the scoring formula, so the exported model is scored as ``compat`` when loaded.
    """
    model = load_model(spark, model_folder)
    model.require_plain("the text format")
    counts = model.to_tally()
    with VersionedOutput(spark, output).publish(overwrite) as version:
        write_table(text_models.get_rejected_counts(counts), f"{version}/quarantine")
        text_files.write_text_model(
            counts.filter(text_models.fits_text_format()), version
        )
    return text_files.read_model_lines(spark, version)
