"""Versioned output directories with atomic, non-destructive updates.

Each run writes a new numbered version, such as ``<output>/v000001``, and commits it with an empty
marker file. Readers use the highest committed version, so they never see partial output from an
interrupted run. Overwriting supersedes the previous version without deleting it.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from termtally.errors import OutputError
from termtally.sources import storage

FINISHED_MARKER = "_FINISHED"
CURRENT = "current"
VERSION_NAME = re.compile(r"v(\d{6})")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a commit marker, meaning it is fully written."""
    return storage.exists(spark, f"{folder}/{FINISHED_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the commit marker that makes a directory visible to readers."""
    storage.create_file(spark, f"{folder}/{FINISHED_MARKER}")


@dataclass(frozen=True)
class VersionedOutput:
    """An output directory containing numbered versions."""

    spark: SparkSession
    path: str

    def _numbers(self) -> Iterator[int]:
        """Iterate over existing version numbers in descending order."""
        matches = map(
            VERSION_NAME.fullmatch, storage.names_from_last(self.spark, self.path)
        )
        return (int(match[1]) for match in matches if match)

    def _version(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def latest(self) -> str | None:
        """Return the latest committed version's path, or None if there is none."""
        version_paths = map(self._version, self._numbers())
        return next(
            (folder for folder in version_paths if is_finished(self.spark, folder)),
            None,
        )

    def latest_with(self, name: str) -> str | None:
        """Return the latest committed version's path if it contains ``name``, otherwise None."""
        folder = self.latest()
        return (
            folder
            if folder and storage.exists(self.spark, f"{folder}/{name}")
            else None
        )

    def current(self) -> str:
        """Return the latest committed version's path, raising ``OutputError`` if there is none."""
        folder = self.latest()
        if folder is None:
            raise OutputError(f"{self.path} holds no finished output")
        return folder

    def require_unused(self) -> None:
        """Raise ``OutputError`` if the path holds anything other than uncommitted versions."""
        names = storage.names_from_last(self.spark, self.path)
        has_only_versions = all(map(VERSION_NAME.fullmatch, names))
        if (
            storage.is_file(self.spark, self.path)
            or not has_only_versions
            or self.latest()
        ):
            raise OutputError(f"{self.path} already exists; ask to overwrite it")

    @contextmanager
    def publish(self, overwrite: bool = False) -> Iterator[str]:
        """Yield a new version directory, and commit it if the block exits without an error."""
        if not overwrite:
            self.require_unused()
        folder = self._version(next(self._numbers(), 0) + 1)
        storage.make_folder(self.spark, folder)
        yield folder
        mark_finished(self.spark, folder)

    def ensure(self, write_func: Callable[[str], object]) -> str:
        """Return the latest committed version, creating one with ``write_func(folder)`` if needed."""
        if self.latest() is None:
            with self.publish(overwrite=True) as folder:
                write_func(folder)
        return self.current()


def resolve_version_path(spark: SparkSession, path: str) -> str:
    """Resolve ``<output>/current`` in a path to that output's latest committed version."""
    output_path, separator, subpath = f"{path}/".partition(f"/{CURRENT}/")
    if not separator or storage.exists(spark, f"{output_path}/{CURRENT}"):
        return path
    return f"{VersionedOutput(spark, output_path).current()}/{subpath}".rstrip("/")


def read_run_settings(spark: SparkSession, folder: str) -> dict:
    """Read the settings that the resumable run in ``folder`` was started with."""
    version_path = VersionedOutput(spark, f"{folder}/settings").current()
    return storage.read_json(spark, f"{version_path}/settings.json")


def require_same_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save a resumable run's settings, and raise ``OutputError`` if they differ on resume."""
    if not storage.exists(spark, f"{folder}/settings"):
        VersionedOutput(spark, folder).require_unused()
    VersionedOutput(spark, f"{folder}/settings").ensure(
        lambda version_path: storage.write_json(
            spark, f"{version_path}/settings.json", settings
        )
    )
    saved = read_run_settings(spark, folder)
    if changed_keys := sorted(
        k for k in saved | settings if saved.get(k) != settings.get(k)
    ):
        raise OutputError(
            f"{folder} was started with different {', '.join(changed_keys)}: {saved}"
        )
