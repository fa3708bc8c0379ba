"""Storage backends that give executors access to directory trees.

Files are opened through Arrow's file systems (local, HDFS, S3, GCS and Azure). Arrow cannot
paginate directory listings, so each backend has its own pagination mechanism.
"""

import json
import os
import re
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from http import HTTPStatus
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlencode, urlsplit
from urllib.request import urlopen

import pyarrow.fs as arrow_fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S3_SCHEME = re.compile(r"\As3[an]?:")
REQUEST_SECONDS = 120


class Entry(NamedTuple):
    """A file or directory entry, with optional size and modification time (in nanoseconds)."""

    name: str
    is_folder: bool
    n_bytes: int | None = None
    modified: int | None = None


@dataclass(frozen=True)
class Store:
    """A generic store. Executors can open its files, but paginated listing needs the Hadoop client."""

    uri: str

    def connect(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the store's root path within it."""
        return arrow_fs.FileSystem.from_uri(S3_SCHEME.sub("s3:", self.uri))

    def below(self, folder: str) -> "Store":
        """Return a store rooted at the given subdirectory."""
        return replace(self, uri=f"{self.uri.rstrip('/')}/{quote(folder)}")


@dataclass(frozen=True)
class MountedStore(Store):
    """A store on a file system that is mounted on every node."""

    def entries(self, folder: str) -> Iterator[Entry]:
        """Yield unordered entries without size or mtime, or nothing if the directory is missing."""
        local_path = unquote(urlsplit(self.below(folder).uri).path)
        if os.path.isdir(local_path):
            with os.scandir(local_path) as dir_entries:
                yield from (Entry(entry.name, entry.is_dir()) for entry in dir_entries)


@dataclass(frozen=True)
class OrderedStore(Store, ABC):
    """A store that can start a listing at any key, so tasks can list one directory in parallel."""

    def key(self, entry: Entry) -> str:
        """Return the entry's sort key within its directory."""
        return entry.name

    @abstractmethod
    def entries(self, folder: str, after: str = "") -> Iterator[Entry]:
        """Yield entries with keys greater than ``after`` in byte order, fetching page by page."""


def _s3_client():
    return import_module("boto3").client("s3")


@dataclass(frozen=True)
class S3Store(OrderedStore):
    """A store in an S3-compatible bucket. ``new_client`` is the client factory."""

    new_client: Callable[[], object] = _s3_client

    @cached_property
    def _client(self):
        return self.new_client()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_client"}

    def key(self, entry: Entry) -> str:
        """Return the entry's sort key. S3 directories are key prefixes ending in a slash."""
        return f"{entry.name}/" if entry.is_folder else entry.name

    def entries(self, folder: str, after: str = "") -> Iterator[Entry]:
        """Yield entries with keys greater than ``after`` in byte order, fetching page by page."""
        parsed_uri = urlsplit(self.below(folder).uri)
        prefix = f"{unquote(parsed_uri.path).rstrip('/')}/".removeprefix("/")
        request = {"Bucket": parsed_uri.netloc, "Prefix": prefix, "Delimiter": "/"}
        cursor = {"StartAfter": prefix + after}
        while cursor:
            page = self._client.list_objects_v2(**request, **cursor)
            page_entries = [
                Entry(item["Prefix"][len(prefix) : -1], True, 0)
                for item in page.get("CommonPrefixes", [])
            ]
            for item in page.get("Contents", []):
                mtime_ns = round(item["LastModified"].timestamp() * 1000) * 10**6
                page_entries.append(
                    Entry(item["Key"][len(prefix) :], False, item["Size"], mtime_ns)
                )
            # A listing that starts at a directory's key returns that directory again, so skip it.
            new_entries = (
                entry
                for entry in page_entries
                if entry.name and self.key(entry) > after
            )
            yield from sorted(new_entries, key=self.key)
            cursor = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


def _get_json(url: str) -> dict:
    with urlopen(url, timeout=REQUEST_SECONDS) as response:
        return json.load(response)


@dataclass(frozen=True)
class WebHdfsStore(OrderedStore):
    """An HDFS store, listed through the NameNode's WebHDFS endpoint at ``address``.

    The address may include query parameters, as in ``http://namenode:9870?user.name=etl``. Pass a
    custom ``get_json`` for clusters that require additional authentication.
    """

    address: str
    get_json: Callable[[str], dict] = _get_json

    def entries(self, folder: str, after: str = "") -> Iterator[Entry]:
        """Yield entries with names greater than ``after`` in byte order, fetching page by page."""
        endpoint = urlsplit(self.address)
        path = urlsplit(self.below(folder).uri).path
        while True:
            params = urlencode(
                {"op": "LISTSTATUS_BATCH", "startAfter": after}, quote_via=quote
            )
            query = "&".join(filter(None, [params, endpoint.query]))
            url = endpoint._replace(
                path=f"{endpoint.path.rstrip('/')}/webhdfs/v1{path}", query=query
            )
            try:
                page = self.get_json(url.geturl())["DirectoryListing"]
            except HTTPError as error:
                if error.code == HTTPStatus.NOT_FOUND:
                    return
                raise
            for status in page["partialListing"]["FileStatuses"]["FileStatus"]:
                # Listing a file returns the file itself with an empty pathSuffix.
                if after := status["pathSuffix"]:
                    mtime_ns = status["modificationTime"] * 10**6
                    yield Entry(
                        after, status["type"] == "DIRECTORY", status["length"], mtime_ns
                    )
            if not page["remainingEntries"]:
                return


def create_store(uri: str, web_hdfs_address: str | None = None) -> Store:
    """Create the store that matches the URI's scheme.

    Executors list S3 directly if boto3 is installed, and HDFS if a WebHDFS address is given.
    """
    if uri.startswith("file:"):
        return MountedStore(uri)
    if uri.startswith("hdfs:") and web_hdfs_address:
        return WebHdfsStore(uri, web_hdfs_address)
    return S3Store(uri) if S3_SCHEME.match(uri) and find_spec("boto3") else Store(uri)
