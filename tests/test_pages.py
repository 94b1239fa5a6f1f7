"""A paged search read as one scan gives back the search's rows exactly once."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fixtrack.sources.pages import PAGE_SCHEMA, page_bounds, read_pages


def test_page_bounds_cover_the_cap_once():
    assert page_bounds(0, 10) == []
    assert page_bounds(25, 10) == [(0, 10), (10, 10), (20, 5)]
    assert page_bounds(20, 10) == [(0, 10), (10, 10)]
    with pytest.raises(ValueError):
        page_bounds(5, 0)


def _search(path):
    """A tracker search served from an export file, ordered by key then id."""
    columns = [f.name for f in PAGE_SCHEMA.fields]

    def fetch(offset, limit):
        table = pq.read_table(path, columns=columns)
        order = pc.sort_indices(
            table, sort_keys=[(c, "ascending") for c in ["key", "id", "project", "updated", "assignee"]],
            null_placement="at_end",
        )
        page = table.take(order).slice(offset, limit)
        return [tuple(r[c] for c in columns) for r in page.to_pylist()]

    return fetch


@pytest.mark.parametrize("page_size", [7, 1000])
def test_pages_give_back_every_row_of_the_export(spark, data_root, page_size):
    path = f"{data_root}/odd/tracker_issues.parquet"
    total = pq.read_metadata(path).num_rows
    fetch = _search(path)
    got = read_pages(spark, fetch, rows=total + 5, page_size=page_size)
    assert got.rdd.getNumPartitions() == len(page_bounds(total + 5, page_size)) + 1
    want = spark.read.parquet(path).select(*[f.name for f in PAGE_SCHEMA.fields])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_a_search_longer_than_expected_is_read_to_its_end(spark, data_root):
    path = f"{data_root}/odd/tracker_issues.parquet"
    total = pq.read_metadata(path).num_rows
    got = read_pages(spark, _search(path), rows=10, page_size=400)
    assert got.count() == total


def test_a_page_with_surplus_rows_fails(spark):
    blank = (None,) * len(PAGE_SCHEMA.fields)
    with pytest.raises(Exception, match="came with 5"):
        read_pages(spark, lambda offset, limit: [blank] * 5, rows=4, page_size=4).count()
