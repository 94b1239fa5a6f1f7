"""Stored tables on a shared file system: versions, upserts and markers.

Parquet has no UPDATE and a dataset cannot be overwritten while it is read,
so a stored table is a folder of numbered versions. Writing a version is an
ordinary Spark write; Spark's commit protocol leaves ``_SUCCESS`` in the
folder only when every task has committed, which makes the version visible.
Readers always take the newest committed version.

Paths go through the Hadoop file system of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, since there the driver and executors share one machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fixtrack-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/fixtrack/{job}-{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is missing)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps reread the files instead of computing the
    rows again, and they survive the loss of any executor.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished."""
    return exists(spark, f"{folder}/{_SUCCESS}")


class VersionedTable:
    """A stored table whose every change writes a new numbered version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folder(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self) -> list[int]:
        found = []
        for name in children(self.spark, self.root):
            if name.startswith("v=") and committed(self.spark, f"{self.root}/{name}"):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def latest_folder(self) -> str | None:
        latest = self.latest()
        return None if latest is None else self._folder(latest)

    def next_folder(self) -> str:
        """Where the next version goes, for writers of other formats than Parquet."""
        return self._folder((self.latest() or 0) + 1)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one) and return it."""
        if version is None:
            latest = self.latest()
            version = 1 if latest is None else latest + 1
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(self._folder(version))
        return version


def merge_latest(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") == 1).drop("_keep")


def append(spark: SparkSession, df: DataFrame, folder: str) -> None:
    """Plain append: one Spark job and one commit."""
    df.write.mode("append").parquet(folder)


@dataclass
class Manifest:
    """What makes up a keyed table: a folder per bucket, and changes since, in order."""

    buckets: int
    rows: int = 0
    folders: dict[int, str] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)  # folder to its number of rows
    last: tuple[str, str] | None = None  # the last named change and its folder

    def text(self) -> str:
        lines = [f"buckets {self.buckets}", f"rows {self.rows}"]
        lines += [f"bucket {b} {folder}" for b, folder in sorted(self.folders.items())]
        lines += [f"changes {folder} {n}" for folder, n in self.changes.items()]
        return "\n".join([*lines, *([" ".join(["last", *self.last])] if self.last else []), "complete"])

    @classmethod
    def parse(cls, text: str) -> Manifest:
        found = cls(0)
        for kind, *values in (line.split(" ") for line in text.split("\n")[:-1]):
            if kind in ("buckets", "rows"):
                setattr(found, kind, int(values[0]))
            elif kind == "bucket":
                found.folders[int(values[0])] = values[1]
            elif kind == "changes":
                found.changes[values[0]] = int(values[1])
            else:
                found.last = (values[0], values[1])
        return found


class BucketedTable:
    """A keyed Parquet table that takes small changes without being rewritten.

    The rows lie in hash buckets of their key. A change reads only the buckets
    its keys fall into and writes only the rows that differ, into a folder
    beside the buckets; readers put the two together. Once the changes exceed
    ``merge_share`` of the table they are merged into the buckets, so a row is
    rewritten only a few times however many loads there are.

    A small manifest names the folders that count. Until a new one is complete
    readers keep using the one before, so a change stopped at any point leaves
    the table as it was and can simply be run again. The manifest also keeps the
    number of buckets, which a table holds on to for good. A key may hold nulls.

    The buckets can go by some of the keys only (``bucket_keys``). All rows that share
    those are then found together, so :meth:`matching` can be asked by them alone.
    """

    BUCKET = "bucket"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Sequence[str],
        buckets: int = 64,
        merge_share: float = 0.1,
        bucket_keys: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.bucket_keys = list(bucket_keys or keys)
        self.merge_share = merge_share
        self._new_buckets = buckets
        self._stored = T.StructType([*schema.fields, T.StructField(self.BUCKET, T.IntegerType())])
        self._changed = T.StructType([
            *self._stored.fields,
            T.StructField("removed", T.BooleanType()),
            T.StructField("before", schema),
            T.StructField("change", T.LongType()),
        ])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def manifest(self) -> Manifest:
        """The latest complete manifest."""
        for name in reversed(children(self.spark, f"{self.root}/_manifests")):
            text = read_marker(self.spark, f"{self.root}/_manifests/{name}") or ""
            if text.endswith("complete"):
                return Manifest.parse(text)
        return Manifest(self._new_buckets)

    def version(self) -> int:
        """A number that grows with every change; 0 for a new table."""
        return self._next_number() - 1

    def _next_number(self) -> int:
        taken = children(self.spark, f"{self.root}/_manifests")
        return int(taken[-1]) + 1 if taken else 1

    def _switch(self, manifest: Manifest) -> None:
        write_marker(self.spark, f"{self.root}/_manifests/{self._next_number():08d}", manifest.text())

    def _with_bucket(self, rows: DataFrame, manifest: Manifest) -> DataFrame:
        number = F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_keys]), F.lit(manifest.buckets)).cast("int")
        return rows.withColumn(self.BUCKET, number)

    def _same_key(self, a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, (a[k].eqNullSafe(b[k]) for k in self.keys if k in b.columns))

    def _read(self, manifest: Manifest, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows with their bucket; only the files of ``buckets``, if given, are read."""
        wanted = manifest.folders if buckets is None else set(buckets)
        paths = [f"{self.root}/{folder}/{self.BUCKET}={b}" for b, folder in manifest.folders.items() if b in wanted]
        rows = self.spark.createDataFrame([], self._stored)
        if paths:
            rows = self.spark.read.schema(self._stored).option("basePath", self.root).parquet(*paths)
            rows = rows.select(*self._stored.fieldNames())
        if not manifest.changes:
            return rows
        changes = self._read_changes(*manifest.changes)
        if buckets is not None:
            changes = changes.where(F.col(self.BUCKET).isin([*buckets]))
        latest = merge_latest(changes, self.keys, [F.col("change").desc()])
        kept = rows.join(latest.select(*self.keys), self._same_key(rows, latest), "left_anti")
        return kept.unionByName(latest.where(~F.col("removed")).select(*self._stored.fieldNames()))

    def read(self) -> DataFrame:
        return self._read(self.manifest()).select(*self.columns)

    def matching(self, keys: DataFrame) -> DataFrame:
        """The current rows whose key is in ``keys``, which hold all keys or those of the buckets; only their buckets are read."""
        return self._matching(keys, self.manifest()).select(*self.columns)

    def _matching(self, keys: DataFrame, manifest: Manifest) -> DataFrame:
        wanted = self._with_bucket(keys.select(*[k for k in self.keys if k in keys.columns]), manifest)
        # At most one small integer per bucket.
        rows = self._read(manifest, [b for (b,) in wanted.select(self.BUCKET).distinct().collect()])
        return rows.join(wanted, self._same_key(rows, wanted), "left_semi")

    def _read_changes(self, *folders: str) -> DataFrame:
        rows = self.spark.read.schema(self._changed).parquet(*[f"{self.root}/{folder}" for folder in folders])
        # Files of the buckets, which hold a table's first change, lack the columns of changes.
        return rows.select(*self._stored.fieldNames(), F.coalesce("removed", F.lit(False)).alias("removed"), "before", "change")

    def applied(self, name: str) -> DataFrame | None:
        """What the change ``name`` did, if it was the last one; else None."""
        last = self.manifest().last
        return self._read_changes(last[1]) if last and last[0] == name else None

    def upsert(self, new_rows: DataFrame, order: Sequence[Column], name: str | None = None) -> DataFrame:
        """Merges ``new_rows`` on the keys; of each key the first row in ``order`` survives.

        Rows that do not win over the stored ones change nothing. Returns the rows
        that changed: the table's columns as they are now, ``removed``, and ``before``,
        the row as it was, null for a new one. A ``name`` makes the change safe to
        repeat: if it was the last one made, it is not made again.
        """
        if name and (done := self.applied(name)) is not None:
            return done
        manifest = self.manifest()
        new = self._with_bucket(new_rows.select(*self.columns), manifest).withColumn("_old", F.lit(False))
        old = self._matching(new_rows, manifest).withColumn("_old", F.lit(True))
        every = Window.partitionBy(*self.keys)
        before = F.max(F.when(F.col("_old"), F.struct(*self.columns))).over(every)
        rows = old.unionByName(new).withColumn("before", before).withColumn("removed", F.lit(False))
        winners = merge_latest(rows, self.keys, [*order, F.col("_old").desc()]).where(~F.col("_old"))
        return self._apply(winners, manifest, name)

    def put(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Replaces what is stored under the keys of ``rows``, one row per key; returns the changes as :meth:`upsert` does.

        Where ``rows`` has a column ``removed`` that is true, the stored row is deleted. Rows
        that are stored as they are change nothing.
        """
        if name and (done := self.applied(name)) is not None:
            return done
        manifest = self.manifest()
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", F.lit(False))
        new = self._with_bucket(rows.select(*self.columns, "removed"), manifest)
        old = self._matching(rows, manifest)
        was = old.select(*self.keys, F.struct(*self.columns).alias("before"))
        changed = new.join(was, self._same_key(new, was), "left").select(new["*"], "before")
        same = F.when(F.col("removed"), F.col("before").isNull()).otherwise(F.struct(*self.columns).eqNullSafe(F.col("before")))
        return self._apply(changed.where(~same), manifest, name)

    def _apply(self, changed: DataFrame, manifest: Manifest, name: str | None) -> DataFrame:
        if not manifest.folders and not manifest.changes:
            return self._start(changed.where(~F.col("removed")), manifest, name)
        folder = f"_changes/c{uuid.uuid4().hex}"
        numbered = changed.withColumn("change", F.lit(self._next_number()).cast("long"))
        numbered.select(*self._changed.fieldNames()).write.parquet(f"{self.root}/{folder}")
        changes = self._read_changes(folder)
        n = changes.count()
        last = (name, folder) if name else manifest.last
        if not n and last == manifest.last:
            return changes
        manifest = replace(manifest, changes=manifest.changes | ({folder: n} if n else {}), last=last)
        if sum(manifest.changes.values()) > self.merge_share * manifest.rows:
            manifest = self._merged(manifest)
        self._switch(manifest)
        return changes

    def _start(self, rows: DataFrame, manifest: Manifest, name: str | None) -> DataFrame:
        """Writes the first rows of the table, which are its first change too, straight into the buckets."""
        folder, filled = self._write_buckets(rows)
        if filled:
            first = replace(manifest, folders=dict.fromkeys(filled, folder), last=(name, folder) if name else None)
            self._switch(replace(first, rows=self._read(first).count()))
            return self._read_changes(folder)
        return self.spark.createDataFrame([], self._changed)

    def _write_buckets(self, rows: DataFrame) -> tuple[str, list[int]]:
        """Writes ``rows`` by bucket into a new folder; returns it and the buckets it holds."""
        folder = f"write=w{uuid.uuid4().hex}"
        # Rebalancing keeps each bucket's rows together in few files, while
        # adaptive execution splits a bucket too large for one task.
        rows = rows.select(*self._stored.fieldNames()).hint("rebalance", self.BUCKET)
        rows.write.partitionBy(self.BUCKET).parquet(f"{self.root}/{folder}")
        names = children(self.spark, f"{self.root}/{folder}")
        return folder, [int(name.split("=")[1]) for name in names if name.startswith(f"{self.BUCKET}=")]

    def _merged(self, manifest: Manifest) -> Manifest:
        """Writes the buckets that have changes anew, and names them instead of the changes."""
        touched = [b for (b,) in self._read_changes(*manifest.changes).select(self.BUCKET).distinct().collect()]
        folder, filled = self._write_buckets(self._read(manifest, touched))
        folders = {b: f for b, f in manifest.folders.items() if b not in touched} | dict.fromkeys(filled, folder)
        merged = replace(manifest, folders=folders, changes={})
        return replace(merged, rows=self._read(merged).count())

    def merge(self) -> Manifest:
        """Merges all changes into the buckets now, so that the table is plain files; returns the manifest."""
        manifest = self.manifest()
        if manifest.changes:
            manifest = self._merged(manifest)
            self._switch(manifest)
        return manifest
