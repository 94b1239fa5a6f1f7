"""Paged reads from a tracker that serves a search a page at a time.

A tracker API answers "rows ``offset`` to ``offset + limit`` of this search".
This source turns one search into one Spark scan: each page is an input
partition, so executors fetch pages in parallel and no page passes through
the driver. The caller supplies the fetch function ``fetch(offset, limit)``,
which returns rows in the order of the schema. A retried task fetches its
page again, so the search must be ordered (by key, say) for a page to hold
the same rows each time.

The scan covers ``rows`` rows at most: the request cap of the search. Pages
past the end of the search come back short or empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fixtrack.sources.tables import RAW_ISSUE_SCHEMA

# The columns a tracker search returns: the raw issue columns without the
# source name and fetch time, which the caller adds.
PAGE_SCHEMA = T.StructType([f for f in RAW_ISSUE_SCHEMA.fields if f.name not in ("source", "fetched_at")])

Fetch = Callable[[int, int], Iterable[tuple]]


def page_bounds(rows: int, page_size: int) -> list[tuple[int, int]]:
    """(offset, limit) of every page of the first ``rows`` rows of a search."""
    if rows < 0 or page_size < 1:
        raise ValueError("rows must be >= 0 and page_size >= 1")
    return [(offset, min(page_size, rows - offset)) for offset in range(0, rows, page_size)]


def paged_source(fetch: Fetch, name: str, schema: T.StructType = PAGE_SCHEMA) -> type[DataSource]:
    """A data source class named ``name`` that reads pages through ``fetch``.

    Options: ``rows`` (the number expected, required) and ``page_size``
    (default 1000).
    """

    class PageReader(DataSourceReader):
        def __init__(self, options):
            self.rows = int(options["rows"])
            self.page_size = int(options.get("page_size", 1000))

        def partitions(self):
            pages = [InputPartition((*bounds, False)) for bounds in page_bounds(self.rows, self.page_size)]
            return [*pages, InputPartition((self.rows, self.page_size, True))]

        def read(self, partition):
            offset, limit, to_the_end = partition.value
            while True:
                page = [tuple(row) for row in fetch(offset, limit)]
                if len(page) > limit:
                    raise ValueError(f"a page of {limit} rows at {offset} came with {len(page)}")
                yield from page
                if not to_the_end or not page:
                    break
                offset += len(page)

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return PageReader(self.options)

    return PagedSource


def read_pages(
    spark: SparkSession,
    fetch: Fetch,
    rows: int,
    page_size: int = 1000,
    name: str = "tracker_pages",
    schema: T.StructType = PAGE_SCHEMA,
) -> DataFrame:
    """Read a whole paged search as one DataFrame.

    ``rows`` is the number of rows expected. Their pages are read side by
    side; one more partition reads whatever follows them, to the end.
    """
    spark.dataSource.register(paged_source(fetch, name, schema))
    return spark.read.format(name).option("rows", rows).option("page_size", page_size).load()
