"""Look up users in a live directory service, from the executors.

The caller supplies ``connect()``, which returns a client: a function from a
username to its (full name, email), or to None where the service does not know
the name. Each task makes one client and asks for its share of the names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Client = Callable[[str], tuple[str | None, str | None] | None]

_PROFILES = pa.schema(
    [("name", pa.string()), ("found", pa.bool_()), ("fullname", pa.string()), ("email", pa.string())]
)


def look_up_live(names: DataFrame, connect: Callable[[], Client], clients: int = 8) -> DataFrame:
    """``name``, ``found``, ``fullname`` and ``email`` for each distinct ``name`` of ``names``.

    ``clients`` tasks ask at the same time at most, whatever the number of
    names. A call that raises fails its task, which Spark tries again. Store
    the result before using it twice, or the service is asked twice. The found
    rows can take the place of the directory table.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            client = client or connect()
            rows = []
            for name in batch.column(0).to_pylist():
                profile = client(name)
                rows.append((name, profile is not None, *(profile or (None, None))))
            columns = zip(*rows) if rows else [[]] * len(_PROFILES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PROFILES)], schema=_PROFILES
            )

    wanted = names.where(F.col("name").isNotNull()).select("name").distinct()
    return wanted.repartition(clients).mapInArrow(ask, "name string, found boolean, fullname string, email string")


_OUTCOMES = "name string, outcome string, fullname string, email string, error string"


def fetch_profiles(
    names: DataFrame, connect: Callable[[], Client], connections: int = 8, attempts: int = 3, wait_seconds: float = 0.5
) -> DataFrame:
    """Asks the service for each distinct ``name``; one user's error never stops the others.

    Returns ``name``; ``outcome``, which is ``found``, ``unknown`` (the service does not
    know the name) or ``failed`` (every one of the ``attempts`` raised); ``fullname``,
    ``email``; and the last ``error`` of a failed one. After an error the next attempt
    waits, twice as long each time, and uses a new connection. At most ``connections`` are open at a
    time. A client with a ``close`` method is closed when its task ends, however it ends.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None

        def close() -> None:
            nonlocal client
            old, client = client, None
            with suppress(Exception):
                getattr(old, "close", lambda: None)()

        def look_up(name: str) -> tuple:
            nonlocal client
            for attempt in range(attempts):
                try:
                    client = client or connect()
                    profile = client(name)
                    if profile is None:
                        return name, "unknown", None, None, None
                    full_name, email = profile
                    return name, "found", full_name, email, None
                except Exception as error:
                    close()
                    message = f"{type(error).__name__}: {error}"
                    if attempt + 1 < attempts:
                        time.sleep(wait_seconds * 2**attempt)
            return name, "failed", None, None, message

        try:
            for batch in batches:
                rows = [look_up(name) for name in batch.column(0).to_pylist()]
                columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(5)]
                yield pa.RecordBatch.from_arrays(columns, ["name", "outcome", "fullname", "email", "error"])
        finally:
            close()

    wanted = names.where(F.col("name").isNotNull()).select("name").distinct()
    return wanted.repartition(connections).mapInArrow(ask, _OUTCOMES)
