"""File utilities built on the same Hadoop FileSystem API that Spark's readers use."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from termtally.errors import OutputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``OutputError`` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise OutputError(f"{path} already exists")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def names_from_last(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it is missing."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*")
    sorted_statuses = fs.globStatus(pattern) or []
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def iter_folder_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each directory entry, using the client's paginated listing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.isDirectory(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path in the form Spark's readers accept."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a machine-independent URI for an existing path, with mount points resolved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OutputError(f"cannot move {source} to {target}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Create a small JSON file. Fails if the file exists."""
    create_file(spark, path, json.dumps(value, indent=2, sort_keys=True) + "\n")


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    return json.loads(read_first_bytes(spark, path, get_size_bytes(spark, path)))


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide directory for intermediate data, which survives executor loss.

    This is the session's ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise OutputError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="termtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    folder = new_temp_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
