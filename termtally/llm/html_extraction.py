"""Extract the main text of web pages by diffing them against neighbouring pages.

Pages that are adjacent in a site's URL order use the same template, so the lines they share are
template lines. Each page is aligned with the previous and next page using a longest common
subsequence, and the shared lines are removed.

Diffing alone would keep boilerplate that varies between pages, such as adverts and comments, and
would remove an article that is published twice. Markup resolves both cases where possible: lines
marked as boilerplate are removed, and the paragraphs of a marked article are kept.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.llm.alignment import longest_common_subsequence
from termtally.llm.frames import (
    arrow_schema,
    apply_text_udf,
    select_as,
    store,
    restore_input_columns,
    working_tables,
)
from termtally.llm.html_lines import FURNITURE, LOOSE, PROSE, parse_lines
from termtally.operators.joins import broadcast_if_small, join_skewed

# Capture groups: (1) host and port, (2) path and query string.
URL_PARTS_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
SIDES = ("before", "after")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the main content blocks, separated by blank lines.

    Also adds ``n_chars`` and ``n_template_lines``, the number of lines removed by diffing alone.
    Null or empty HTML produces empty text. A page is classified by markup only if its ``url`` is
    null or has no host, or if it is the only page on its host. Rows with the same host and path,
    including duplicates, are versions of one page and are not compared with each other. The
    version whose line hashes sort last is used as the neighbour, regardless of row order.

    All rows and their other columns are preserved. Pairing shuffles line hashes rather than text.
    Alignment uses linear memory, but its time is quadratic in the number of lines that two pages
    share in different orders.
    """
    parsed_df = store(_parse_pages(pages))
    with working_tables(pages.sparkSession) as store_temp:
        page_hashes = parsed_df.filter("host != ''").select(
            "number", "host", "path", "keys", "roles"
        )
        urls = page_hashes.groupBy("host", "path").agg(F.max("keys").alias("keys"))
        partitioned_urls = urls.repartitionByRange("host", "path")
        neighbours = _find_neighbour_keys(
            store_temp(partitioned_urls.withColumn("range", F.spark_partition_id()))
        )
        pairs = join_skewed(
            page_hashes, neighbours, ["host", "path"], by=F.col("number")
        )
        deletions = broadcast_if_small(store(_find_deleted_lines(pairs)))
    deleted_mask = F.coalesce("deleted", F.array())
    content_lines = F.filter(
        "texts", lambda _, i: ~F.get(deleted_mask, i).eqNullSafe(True)
    )
    extracted_df = parsed_df.join(deletions, "number", "left").withColumn(
        "text", F.array_join(content_lines, "\n\n")
    )
    return restore_input_columns(
        extracted_df,
        text=F.col("text"),
        n_chars=F.length("text").cast("bigint"),
        n_template_lines=F.size(F.array_remove(deleted_mask, False)).cast("bigint"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its host, path, per-line hashes and roles, and non-boilerplate text."""

    def parse_batch(documents: list[bytes]) -> dict:
        parsed = [parse_lines(html.decode(errors="replace")) for html in documents]
        return {
            "keys": [
                np.uint32([line.key for line in lines]).tobytes() for lines in parsed
            ],
            "roles": [bytes(line.role for line in lines) for lines in parsed],
            "texts": [
                [line.text for line in lines if line.role != FURNITURE]
                for lines in parsed
            ],
        }

    parsed_df = select_as(
        pages,
        row=F.struct("*").dropFields("html"),
        host=F.lower(F.regexp_extract("url", URL_PARTS_PATTERN, 1)),
        path=F.regexp_extract("url", URL_PARTS_PATTERN, 2),
        lines=apply_text_udf(
            parse_batch, "keys binary, roles binary, texts array<string>", "html"
        ),
    )
    row_id = F.monotonically_increasing_id().alias("number")
    return parsed_df.select("row", row_id, "host", "path", "lines.*")


def _find_neighbour_keys(urls: DataFrame) -> DataFrame:
    """Return the line hashes of the previous and next URL on the same host, for each URL.

    A large host spans many range partitions. Neighbours are found within each partition first,
    and then among the partitions' first and last URLs, so no single task sorts an entire host.
    """
    range_window = Window.partitionBy("range", "host").orderBy("path")
    host_window = Window.partitionBy("host").orderBy("path")
    neighbour_exprs = dict(zip(SIDES, (F.lag("keys"), F.lead("keys"))))
    paired_df = urls.withColumns(
        {side: expr.over(range_window) for side, expr in neighbour_exprs.items()}
    )
    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    boundary_df = paired_df.filter(is_boundary).withColumns(
        {
            side: F.coalesce(side, expr.over(host_window))
            for side, expr in neighbour_exprs.items()
        }
    )
    return (
        paired_df.filter(~is_boundary).union(boundary_df).select("host", "path", *SIDES)
    )


def _find_deleted_lines(pairs: DataFrame) -> DataFrame:
    """Return a ``deleted`` mask over the non-boilerplate lines of each page with template lines."""
    ddl = "number bigint, deleted array<boolean>"
    schema = arrow_schema(ddl)

    def diff_page(page: dict) -> dict:
        key_buffers = [page["keys"], *filter(None, (page[side] for side in SIDES))]
        keys, *neighbour_keys = (
            np.frombuffer(buffer, np.uint32).tolist() for buffer in key_buffers
        )
        return {
            "number": page["number"],
            "deleted": flag_template_lines(keys, page["roles"], neighbour_keys),
        }

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                page
                for page in map(diff_page, batch.to_pylist())
                if any(page["deleted"])
            ]
            yield pa.RecordBatch.from_pylist(pages, schema)

    return pairs.select("number", "keys", "roles", *SIDES).mapInArrow(diff_batches, ddl)


def flag_template_lines(
    keys: Sequence[int], roles: Sequence[int], neighbour_keys: Sequence[Sequence[int]]
) -> list[bool]:
    """Return whether each non-boilerplate line is a template line, based on neighbouring pages.

    A ``LOOSE`` line is flagged if any neighbour shares it, and a ``PROSE`` line only if all do.
    A neighbour that shares every candidate line is a duplicate of the page and is ignored.
    """
    candidates = [i for i, role in enumerate(roles) if role != FURNITURE]
    alignments = [
        set(longest_common_subsequence(keys, other)) for other in neighbour_keys
    ]
    valid_alignments = [
        shared for shared in alignments if not shared.issuperset(candidates)
    ]
    min_matches = {LOOSE: 1, PROSE: max(len(valid_alignments), 1)}
    return [
        roles[i] in min_matches
        and sum(i in shared for shared in valid_alignments) >= min_matches[roles[i]]
        for i in candidates
    ]
