"""Follow the searches of a tracker as a stream, page by page.

The caller supplies a client that serves each source's results in the order in
which the tracker came to know them, so whatever is new, or arrives late, stands at
the end. The reading position is the number of results read per source; Spark keeps it
in the stream's checkpoint. The executors ask for the pages themselves: few pages are dealt out one by
one, many in runs, so that the work of starting a task is spread over a run. A
page that fails is asked for again: first here, then by Spark's retry of the task, then by the
restarted stream, which starts where the last finished batch ended.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from fixtrack.operators.ordering import group_row_number
from fixtrack.sources.extracts import UNION_COLUMNS, union_sources
from fixtrack.sources.pages import page_bounds
from fixtrack.sources.storage import new_run_folder
from fixtrack.sources.tables import RAW_ISSUE_SCHEMA

FEED_SCHEMA = T.StructType([RAW_ISSUE_SCHEMA[c] for c in UNION_COLUMNS])


class SearchClient(Protocol):
    """How to ask a tracker; sent to the executors, so it must be picklable."""

    def total(self, source: str) -> int:
        """How many results the source's search has by now."""

    def page(self, source: str, offset: int, limit: int) -> Iterable[tuple] | pa.RecordBatch:
        """Results from ``offset`` on, ``limit`` at most, with the columns of ``FEED_SCHEMA``.

        A client gives either rows or record batches, always the same.
        """


def read_page(
    client: SearchClient, source: str, offset: int, limit: int, attempts: int, wait_seconds: float
) -> Iterator[tuple | pa.RecordBatch]:
    """All ``limit`` results from ``offset`` on, however many the tracker gives at a time.

    A request that fails is repeated, ``attempts`` times in all.
    """
    end = offset + limit
    failures = 0
    while offset < end:
        try:
            page = client.page(source, offset, end - offset)
            rows = page if isinstance(page, pa.RecordBatch) else [tuple(row) for row in page]
            if not 0 < len(rows) <= end - offset:
                raise ValueError(f"{source} gave {len(rows)} of {end - offset} results at {offset}")
        except Exception:
            failures += 1
            if failures >= attempts:
                raise
            time.sleep(wait_seconds * failures)
            continue
        yield from [rows] if isinstance(rows, pa.RecordBatch) else rows
        offset, failures = offset + len(rows), 0


_LONGEST_RUN = 40
_TASKS_PER_CORE = 4


def page_runs(news: dict[str, tuple[int, int]], page_size: int, cores: int) -> list[tuple[str, int, int]]:
    """(source, offset, rows) of each run of pages, for each source's offset and number of new results."""
    pages = sum(-(-rows // page_size) for _, rows in news.values())
    length = min(max(pages // (_TASKS_PER_CORE * cores), 1), _LONGEST_RUN)
    return [
        (source, first + offset, limit)
        for source, (first, rows) in news.items()
        for offset, limit in page_bounds(rows, page_size * length)
    ]


def read_feed(
    spark: SparkSession,
    client: SearchClient,
    sources: Sequence[str],
    page_size: int = 1000,
    attempts: int = 3,
    wait_seconds: float = 0.5,
    name: str = "tracker_feed",
) -> DataFrame:
    """A stream of all results of the searches of ``sources``."""
    cores = spark.sparkContext.defaultParallelism

    class FeedReader(DataSourceStreamReader):
        def initialOffset(self):
            return dict.fromkeys(sources, 0)

        def latestOffset(self):
            return {source: client.total(source) for source in sources}

        def partitions(self, start, end):
            read = {source: start.get(source, 0) for source in end}
            news = {source: (read[source], max(total - read[source], 0)) for source, total in end.items()}
            return [InputPartition(run) for run in page_runs(news, page_size, cores)]

        def read(self, partition):
            source, first, rows = partition.value
            for offset, limit in page_bounds(rows, page_size):
                yield from read_page(client, source, first + offset, limit, attempts, wait_seconds)

    class Feed(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return FEED_SCHEMA

        def streamReader(self, schema):
            return FeedReader()

    spark.dataSource.register(Feed)
    return spark.readStream.format(name).load()


_BLOCK_ROWS = 20_000


def _folder_name(source: str) -> str:
    return hashlib.md5(source.encode()).hexdigest()


@dataclass
class ExportedSearches:
    """A client that answers from files of numbered results, as :func:`serve_export` writes them."""

    root: str
    totals: dict[str, int]
    _last: tuple[str, pa.RecordBatch] | None = None  # the block read last, from which the next page mostly comes too

    def total(self, source: str) -> int:
        return self.totals.get(source, 0)

    def page(self, source: str, offset: int, limit: int) -> pa.RecordBatch:
        block, at = divmod(offset, _BLOCK_ROWS)
        # A page ends with its block at the latest; the reader then asks for the rest.
        return self._block(f"search={_folder_name(source)}/block={block}").slice(at, limit)

    def _block(self, name: str) -> pa.RecordBatch:
        if self._last is None or self._last[0] != name:
            files, root = FileSystem.from_uri(self.root)
            data = ds.dataset(f"{root}/{name}", filesystem=files, format="parquet")
            rows = data.to_table(columns=[*FEED_SCHEMA.fieldNames(), "number"])
            self._last = name, rows.sort_by("number").drop_columns("number").combine_chunks().to_batches()[0]
        return self._last[1]


def serve_export(raw: DataFrame, sources: DataFrame) -> ExportedSearches:
    """A client for the tracker exports: each source's delivered rows, numbered by the time of their fetch.

    Rows that are fetched later get later numbers, so a client for a grown export goes on where one for
    the smaller export ended.
    """
    order = [F.col(c).asc_nulls_first() for c in ("fetched_at", *[c for c in UNION_COLUMNS if c not in ("source", "fetched_at")])]
    numbered = group_row_number(union_sources(raw, sources), ["source"], order, "number")
    block = F.floor((F.col("number") - 1) / _BLOCK_ROWS)
    root = new_run_folder(raw.sparkSession, "searches")
    rows = numbered.withColumns({"search": F.md5("source"), "block": block})
    rows.repartition("search", "block").sortWithinPartitions("search", "block", "number").write.partitionBy("search", "block").parquet(root)
    # One number per configured source.
    written = raw.sparkSession.read.schema("source string, number long").parquet(root)
    return ExportedSearches(root, dict(written.groupBy("source").agg(F.max("number")).collect()))
