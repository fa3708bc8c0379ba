"""Queries that write, read, validate and merge models in the text format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions import model_text
from termtally.jobs import text_models as jobs
from termtally.operators import text_models
from termtally.operators.counting import count_terms_per_class
from termtally.plans.data_folder import DataFolder
from termtally.sources.models import save_model
from termtally.sources.text_files import read_model_lines, write_text_model


def read_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each batch model line as a typed count, flagging malformed lines."""
    data = DataFolder(spark, data_dir)
    return jobs.import_text_models(
        spark, data.table("batch_model_lines"), data.output("import")
    )


def audit_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per-class consistency across the three files of each batch model."""
    data = DataFolder(spark, data_dir)
    return jobs.audit_text_models(
        spark, data.table("batch_model_lines"), data.output("audit")
    )


def merge_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all batch models into one text model and read it back from its files."""
    data = DataFolder(spark, data_dir)
    return jobs.merge_text_models(
        spark, data.table("batch_model_lines"), data.output("merged")
    )


def parse_model_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw batch model line with its parsed fields, without writing any output."""
    return text_models.parse_model_lines(
        DataFolder(spark, data_dir).table("batch_model_lines")
    )


def encode_term_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trained (class, term) pair as a text key and flag whether it round-trips."""
    counts = count_terms_per_class(DataFolder(spark, data_dir).training())
    key = model_text.encode_term_key(F.col("label"), F.col("term")).alias("key")
    return counts.select(
        "label", "term", key, text_models.fits_text_format().alias("fits")
    )


def sort_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the term counts by ``label-term`` key in byte order, as in a text model."""
    return text_models.sort_by_key(
        count_terms_per_class(DataFolder(spark, data_dir).training())
    )


def write_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ``documented`` model as tables, export it as text and return the lines."""
    data = DataFolder(spark, data_dir)
    model_dir = data.output("model")
    save_model(data.model(), model_dir)
    return jobs.export_text_model(spark, model_dir, data.output("text-model"))


def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the ``documented`` model through the text format, dropping unsupported entries."""
    data = DataFolder(spark, data_dir)
    model_dir = data.output("text-model")
    write_text_model(
        data.model().to_tally().filter(text_models.fits_text_format()), model_dir
    )
    lines = read_model_lines(spark, model_dir)
    parsed = text_models.parse_model_lines(lines, model_text.WIDE_MAX_DIGITS)
    return text_models.model_from_lines(parsed).counts_with_totals()
