"""In-process fake stores that emulate the S3 and HDFS listing APIs."""

import os
import sys
from bisect import bisect_right
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.accumulators import AddingAccumulatorParam

from termtally.sources.stores import S3Store
from termtally.sources.trees import Tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = "my corpus"
WRITTEN_AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


class FakeBucket:
    """In-memory S3 bucket. ``requests`` accumulates the task ID and key count of each listing."""

    def __init__(self, objects: dict[str, bytes], page_size: int, requests):
        self._objects = objects
        self._keys = sorted(objects)
        self._page_size = page_size
        self.requests = requests

    def list_objects_v2(self, **request):
        prefix = request["Prefix"]
        start_after = request.get("ContinuationToken") or request["StartAfter"]
        page = {"Contents": [], "CommonPrefixes": [], "IsTruncated": False}
        n_keys = 0
        index = bisect_right(self._keys, start_after)
        while index < len(self._keys) and self._keys[index].startswith(prefix):
            if n_keys == self._page_size:
                page |= {"IsTruncated": True, "NextContinuationToken": start_after}
                break
            start_after = key = self._keys[index]
            name, delimiter, _ = key.removeprefix(prefix).partition(
                request["Delimiter"]
            )
            if delimiter:
                page["CommonPrefixes"].append({"Prefix": prefix + name + delimiter})
                start_after = prefix + name + delimiter + chr(sys.maxunicode)
            else:
                size = len(self._objects[key])
                page["Contents"].append(
                    {"Key": key, "Size": size, "LastModified": WRITTEN_AT}
                )
            index = bisect_right(self._keys, start_after)
            n_keys = n_keys + 1
        task = TaskContext.get()
        self.requests.add([(task and task.taskAttemptId(), n_keys)])
        return page

    def open_input_file(self, path):
        return pa.BufferReader(self._objects[path])


@dataclass(frozen=True)
class FakeStore(S3Store):
    """S3 store whose file system can only open files, so any unpaginated listing fails."""

    bucket: FakeBucket = field(default=None)

    def connect(self):
        return self.bucket, self.uri.removeprefix("s3://bucket/").replace("%20", " ")


class ListAccumulatorParam(AddingAccumulatorParam):
    def zero(self, value):
        return []


def make_fake_tree(spark, files: dict[str, bytes], page_size: int = 10) -> Tree:
    """Build a tree of ``files`` in a fake bucket that also holds unrelated objects."""
    objects = {f"{ROOT}/{path}": content for path, content in files.items()}
    objects |= {f"{ROOT}-other/t/a/1": b"x", f"{ROOT}0": b"x", f"{ROOT}/": b""}
    bucket = FakeBucket(
        objects, page_size, spark.sparkContext.accumulator([], ListAccumulatorParam([]))
    )
    return Tree(spark, FakeStore("s3://bucket/my%20corpus", lambda: bucket, bucket))


def fake_name_node(url: str, page_size: int = 3) -> dict:
    """Serve a WebHDFS ``LISTSTATUS_BATCH`` request from the local file system."""
    parsed_url = urlsplit(url)
    params = dict(parse_qsl(parsed_url.query, keep_blank_values=True))
    assert (params["op"], params["user.name"]) == ("LISTSTATUS_BATCH", "tester")
    directory = unquote(parsed_url.path).removeprefix("/webhdfs/v1")
    if not os.path.exists(directory):
        raise HTTPError(url, 404, "Not Found", None, None)
    names = sorted(
        name for name in os.listdir(directory) if name > params["startAfter"]
    )
    statuses = [
        {
            "pathSuffix": name,
            "type": "DIRECTORY" if os.path.isdir(f"{directory}/{name}") else "FILE",
            "length": os.path.getsize(f"{directory}/{name}"),
            "modificationTime": 0,
        }
        for name in names[:page_size]
    ]
    batch = {"FileStatuses": {"FileStatus": statuses}}
    n_remaining = len(names) - len(statuses)
    return {
        "DirectoryListing": {"partialListing": batch, "remainingEntries": n_remaining}
    }
