"""Save and load models as three Parquet tables and a ``model.json`` manifest.

Parquet can store arbitrary labels and terms. The manifest records the scoring formula and the
table paths, relative to the model directory. It is written as part of a version of that
directory, so a model is published atomically.
"""

from collections.abc import Mapping
from dataclasses import asdict
from posixpath import relpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtally.errors import ModelError
from termtally.operators import counting
from termtally.operators.model import PRESETS, Model, Preset
from termtally.operators.reuse import pin
from termtally.sources import storage
from termtally.sources.outputs import VersionedOutput
from termtally.sources.tables import write_tables

DOC_COUNTS = "doc_counts"
TERM_COUNTS = "term_counts"
CLASS_TOTALS = "class_totals"
# The portion of a model's counts that came from reviewed stories.
REVIEWED = "reviewed"
MANIFEST = "model.json"


def write_manifest(
    version_path: str,
    tables: Mapping[str, tuple[str, DataFrame]],
    preset: Preset,
    by: tuple[str, ...] = (),
    n_buckets: int | None = None,
) -> None:
    """Write a model's manifest. Paths in ``tables`` are relative to the model directory."""
    manifest = {
        "formula": next(
            (name for name, builtin in PRESETS.items() if builtin == preset), "custom"
        ),
        "preset": asdict(preset),
        "by": by,
        "n_buckets": n_buckets,
        "tables": {
            name: {"path": path, "schema": df.schema.toNullable().toDDL()}
            for name, (path, df) in tables.items()
        },
    }
    _, term_counts = tables[TERM_COUNTS]
    storage.write_json(term_counts.sparkSession, f"{version_path}/{MANIFEST}", manifest)


def save_model(
    model: Model,
    folder: str,
    overwrite: bool = False,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish a model and any extra tables as a new version."""
    keys = [*model.by, "label"]
    stats = model.class_stats.hint("rebalance")
    tables = {
        DOC_COUNTS: stats.select(*keys, "n_docs"),
        TERM_COUNTS: model.term_counts.select(*keys, "term", "n"),
        CLASS_TOTALS: stats.select(*keys, "n_tokens", "n_terms"),
        **(extra_tables or {}),
    }
    with VersionedOutput(stats.sparkSession, folder).publish(overwrite) as version_path:
        written = write_tables(version_path, **tables)
        write_manifest(
            version_path,
            _with_table_paths(version_path, written),
            model.preset,
            model.by,
            model.n_buckets,
        )


def train_into(
    docs: DataFrame,
    folder: str,
    preset: Preset,
    by: tuple[str, ...] = (),
    overwrite: bool = False,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Train and publish a model. Counts are written once and read back to compute class totals."""
    tables = {
        DOC_COUNTS: counting.count_docs_per_class(docs, by),
        TERM_COUNTS: counting.count_terms_per_class(preset.training_view(docs), by),
        **(extra_tables or {}),
    }
    with VersionedOutput(docs.sparkSession, folder).publish(overwrite) as version_path:
        written = write_tables(version_path, **tables)
        totals = counting.class_totals(written[TERM_COUNTS], by)
        written |= write_tables(version_path, **{CLASS_TOTALS: totals})
        write_manifest(
            version_path, _with_table_paths(version_path, written), preset, by
        )


def _with_table_paths(
    version_path: str, tables: Mapping[str, DataFrame]
) -> dict[str, tuple[str, DataFrame]]:
    prefix = version_path.rpartition("/")[2]
    return {name: (f"{prefix}/{name}", df) for name, df in tables.items()}


def has_saved_model(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a committed model saved as tables."""
    return VersionedOutput(spark, folder).latest_with(MANIFEST) is not None


class SavedModel:
    """A snapshot of a model's latest committed version, unaffected by later versions."""

    def __init__(self, spark: SparkSession, folder: str):
        version_path = VersionedOutput(spark, folder).latest_with(MANIFEST)
        if version_path is None:
            raise ModelError(f"{folder} holds no finished model")
        self._spark = spark
        self._folder = folder
        self.version = version_path.rpartition("/")[2]
        self.manifest = storage.read_json(spark, f"{version_path}/{MANIFEST}")

    def table(self, name: str) -> DataFrame | None:
        """Read a table by name, or return None if it is not in the manifest."""
        entry = self.manifest["tables"].get(name)
        if entry is None:
            return None
        reader = self._spark.read.schema(StructType.fromDDL(entry["schema"]))
        return reader.parquet(f"{self._folder}/{entry['path']}")

    def extra_tables(self) -> dict[str, DataFrame]:
        """Return the tables saved with the model, excluding its count tables."""
        names = self.manifest["tables"].keys() - {DOC_COUNTS, TERM_COUNTS, CLASS_TOTALS}
        return {name: self.table(name) for name in names}

    def load(self) -> Model:
        """Load the model for scoring."""
        preset = Preset(**self.manifest["preset"])
        by = tuple(self.manifest["by"])
        stats = counting.class_stats(
            self.table(DOC_COUNTS), self.table(CLASS_TOTALS), by
        )
        return Model(
            self.table(TERM_COUNTS), pin(stats), preset, by, self.manifest["n_buckets"]
        )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest committed model in a directory, ignoring uncommitted versions."""
    return SavedModel(spark, folder).load()


def adopt_model(spark: SparkSession, folder: str, nested_folder: str) -> None:
    """Promote a nested model to the latest version of ``folder`` without copying its tables."""
    manifest = SavedModel(spark, nested_folder).manifest
    prefix = relpath(nested_folder, folder)
    for entry in manifest["tables"].values():
        entry["path"] = f"{prefix}/{entry['path']}"
    with VersionedOutput(spark, folder).publish(overwrite=True) as version_path:
        storage.write_json(spark, f"{version_path}/{MANIFEST}", manifest)
