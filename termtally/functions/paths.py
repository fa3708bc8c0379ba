"""Derive a file's status and class from its path relative to the corpus root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files and directories whose names start with an underscore or a dot are not part of the data.
HIDDEN_SEGMENT_PATTERN = r"(?:\A|/)[_.]"


def file_status(path: Column, depth: int = 3) -> Column:
    """Return ``hidden``, ``document`` (exactly ``depth`` non-empty segments) or ``misplaced``."""
    has_expected_depth = path.rlike(rf"\A[^/]+(?:/[^/]+){{{depth - 1}}}\z")
    return (
        F.when(path.rlike(HIDDEN_SEGMENT_PATTERN), "hidden")
        .when(has_expected_depth, "document")
        .otherwise("misplaced")
    )


def taxonomy_from_path(path: Column) -> Column:
    """Return the top-level directory name."""
    return F.substring_index(path, "/", 1)


def label_from_path(path: Column) -> Column:
    """Return the parent directory name, or null if the path has no parent."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def document_key(path: Column) -> Column:
    """Return the ``label/name`` key that identifies a document within its taxonomy."""
    return F.substring_index(path, "/", -2)


def strip_prefix(path: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of a path, if present."""
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
