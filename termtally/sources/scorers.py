"""Save and load packed models for inference-only batch and streaming jobs.

A packed model consists of ``candidates``, packed ``weights`` bucketed by term, and ``scorer.json``.
The model needs no aggregation or shuffle, either at load time or on later use.
"""

from dataclasses import asdict

from pyspark.sql import SparkSession

from termtally.errors import ModelError
from termtally.operators.formulas import FeatureConfig
from termtally.operators.lookup import Lookup
from termtally.operators.packing import PackedWeights, Tiling
from termtally.operators.reuse import coalesce_if_literal, pin
from termtally.operators.scoring import Scorer
from termtally.session import run_concurrently
from termtally.sources import storage
from termtally.sources.outputs import VersionedOutput
from termtally.sources.tables import write_table

MANIFEST = "scorer.json"


def save_scorer(scorer: Scorer, folder: str, overwrite: bool = False) -> None:
    """Publish a scorer as a new version in ``folder``. Supports any scoring formula."""
    packed = scorer.packed
    spark = scorer.candidates.sparkSession
    manifest = {
        "candidates": packed.candidates.schema.toNullable().toDDL(),
        "tiling": asdict(packed.tiling),
        "by": packed.by,
        "features": asdict(packed.features),
        "has_vocabulary": packed.has_vocabulary,
    }
    with VersionedOutput(spark, folder).publish(overwrite) as version_path:
        run_concurrently(
            spark,
            lambda: packed.lookup.save(f"{version_path}/weights"),
            lambda: write_table(
                coalesce_if_literal(packed.candidates), f"{version_path}/candidates"
            ),
        )
        storage.write_json(spark, f"{version_path}/{MANIFEST}", manifest)


def has_packed_model(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds a finished packed model."""
    return VersionedOutput(spark, folder).latest_with(MANIFEST) is not None


def load_scorer(spark: SparkSession, folder: str) -> Scorer:
    """The newest finished packed model in a folder. Later versions do not affect it."""
    version_path = VersionedOutput(spark, folder).latest_with(MANIFEST)
    if version_path is None:
        raise ModelError(f"{folder} holds no finished packed model")
    manifest = storage.read_json(spark, f"{version_path}/{MANIFEST}")
    candidates = spark.read.schema(manifest["candidates"]).parquet(
        f"{version_path}/candidates"
    )
    packed = PackedWeights(
        pin(candidates),
        Lookup.load(spark, f"{version_path}/weights"),
        Tiling(**manifest["tiling"]),
        tuple(manifest["by"]),
        FeatureConfig(**manifest["features"]),
        manifest["has_vocabulary"],
    )
    return Scorer(packed)
