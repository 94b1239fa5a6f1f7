"""Structured Streaming jobs over tracker fetches and staged files.

Each stream reads files as they land, and a ``foreachBatch`` function folds
every micro-batch into stored tables. Progress lives in the stream's
checkpoint folder; every batch function is safe to run twice for the same
batch id (Spark replays the last batch after a restart), because it either
overwrites the partition of that batch or performs a deterministic upsert.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.functions.columns import DEFAULT_SINCE
from fixtrack.operators import audits, contributors, history, issues, reports
from fixtrack.operators.issues import FACT_COLUMNS
from fixtrack.plans.storage_jobs import (
    Store,
    issue_version_order,
    issue_versions,
    open_store,
    read_staged_issues,
    stage_extract,
)
from fixtrack.sources import extracts, feed, staging
from fixtrack.sources.storage import BucketedTable, exists, is_folder, merge_latest, stored
from fixtrack.sources.tables import CONTRIBUTOR_SCHEMA, ISSUE_KEYS, RAW_ISSUE_SCHEMA, STORED_ISSUE_SCHEMA, Tables

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("issues", T.LongType()),
        T.StructField("total_issues", T.LongType()),
        T.StructField("unique_contributors", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

ASSIGNEE_SCHEMA = T.StructType([f for f in COUNTS_SCHEMA.fields if f.name != "project"])

LATENESS_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("key", T.StringType()),
        T.StructField("on_time_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)

# An issue's latest fixed version, if it has one, and when it was last seen unfixed.
STANDING_SCHEMA = T.StructType(
    [
        *[f for f in STORED_ISSUE_SCHEMA.fields if f.name not in ("created", "updated")],
        T.StructField("unfixed", T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("updated", "fetched_at")])),
    ]
)

TOP_SCHEMA = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in ("project", "full_name", "organization")],
        T.StructField("fixed_issues", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

STAGED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def read_fetch_stream(spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw tracker rows from the Parquet files landing in ``path``."""
    reader = spark.readStream.schema(RAW_ISSUE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _fetch_stream_of(spark: SparkSession, folder: str, landing: str | None, files_per_batch: int | None) -> DataFrame:
    """Fetches from ``landing`` (default: the tracker export of ``folder``)."""
    export = f"{folder}/tracker_issues.parquet"
    if landing is None and is_folder(spark, export):
        return read_fetch_stream(spark, export, None, files_per_batch)
    if landing is None:
        return read_fetch_stream(spark, folder, "tracker_issues.parquet", files_per_batch)
    return read_fetch_stream(spark, landing, None, files_per_batch)


def _upsert_batch(s: Store, batch: DataFrame, sources: DataFrame, since, batch_id: int) -> DataFrame:
    """Fold one batch of fetches into the stored fixed-issue table.

    Returns the issues that changed, as :meth:`BucketedTable.upsert` does. The
    stream's progress lies in the same store, so a batch number names its change.
    """
    q = issues.qualifying_rows(batch, sources, since)
    staged = stage_extract(q, s.path(f"_batches/extract/batch={batch_id}"))
    staged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
        s.path(f"rejected_issues/batch={batch_id}")
    )
    versions = issue_versions(staged.where(F.col("reject_reason").isNull()))
    return s.fixed_issues.upsert(versions, issue_version_order(), f"batch-{batch_id}")


def stream_issue_upserts(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    landing: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the fixed-issue table current from a stream of tracker fetches.

    No row is dropped for arriving late: every batch is upserted with the
    same version order as the batch load, so the final table does not
    depend on arrival order or on where a restart happened.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-upserts")
    sources = t.issue_sources

    def handle(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(s, batch, sources, since, batch_id)

    _run(_fetch_stream_of(spark, folder, landing, files_per_batch), handle, s.path("_checkpoints/issue_upserts"))
    return s.fixed_issues.read().select(*FACT_COLUMNS)


def _count_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """By how much the issues per ``keys`` have changed, where they have."""
    now = changes.where(~F.col("removed")).select(*keys, F.lit(1).alias("n"))
    was = changes.where(F.col("before").isNotNull()).select(*[f"before.{k}" for k in keys], F.lit(-1).alias("n"))
    return now.unionByName(was).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def _add_counts(table: BucketedTable, delta: DataFrame, values: list[str], kept: str, name: str) -> DataFrame:
    """Adds ``delta`` to the stored ``values`` per key; a row whose ``kept`` falls to 0 leaves. Returns the changes."""
    if (done := table.applied(name)) is not None:
        return done
    rows = table.matching(delta).unionByName(delta.select(*table.columns))
    sums = rows.groupBy(*table.keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])
    return table.put(sums.withColumn("removed", F.col(kept) == 0), name)


def stream_project_totals(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    landing: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-project totals kept current while fetches stream in.

    Each batch's upsert says which issues changed and what they were before. That
    moves the stored counts per (project, assignee), and their changes move the
    totals per project, so a batch reads and writes only what it concerns. Every
    step is named by its batch: a replayed batch repeats none of them.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-totals")
    sources = t.issue_sources
    counts = BucketedTable(spark, s.path("project_assignee_counts"), COUNTS_SCHEMA, ["project", "assignee"])
    totals = BucketedTable(spark, s.path("project_totals"), TOTALS_SCHEMA, ["project"], buckets=8)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if s.done(name, "totals"):
            return
        changes = _upsert_batch(s, batch, sources, since, batch_id)
        moved = _add_counts(counts, _count_changes(changes, ["project", "assignee"]), ["n"], "n", name)
        now = F.when(F.col("removed"), 0).otherwise(F.col("n"))
        was = F.coalesce(F.col("before.n"), F.lit(0))
        person = F.col("assignee").isNotNull()
        delta = moved.groupBy("project").agg(
            F.sum(now - was).alias("issues"),
            F.sum(F.when(person, now - was).otherwise(0)).alias("total_issues"),
            F.sum(F.when(person, F.signum(now) - F.signum(was)).otherwise(0)).cast("long").alias("unique_contributors"),
        )
        _add_counts(totals, delta, ["issues", "total_issues", "unique_contributors"], "issues", name)
        s.mark(name, "totals")

    _run(_fetch_stream_of(spark, folder, landing, files_per_batch), handle, s.path("_checkpoints/project_totals"))
    return totals.read().drop("issues")


def _standing_changes(table: BucketedTable, batch: DataFrame, sources: DataFrame, since, name: str) -> DataFrame:
    """Folds a batch into what is known of each issue; returns the issues that have begun or ceased to stand as fixed, or changed hands."""
    if (changes := table.applied(name)) is None:
        fixed = issue_versions(issues.accepted_rows(issues.qualifying_rows(batch, sources, since)))
        unfixed = history.unfixed_since(batch, sources).select(*ISSUE_KEYS, "unfixed")
        new = fixed.unionByName(unfixed, allowMissingColumns=True).select(*table.columns)
        rows = table.matching(new).unionByName(new)
        last = F.max("unfixed").over(Window.partitionBy(*ISSUE_KEYS))
        changes = table.put(merge_latest(rows.withColumn("unfixed", last), ISSUE_KEYS, issue_version_order()), name)

    def holder(row: str) -> Column:
        field = lambda c: F.col(f"{row}{c}")
        reopened = F.coalesce(field("unfixed") > F.struct(field("updated_at").alias("updated"), field("fetched_at")), F.lit(False))
        return F.when(field("updated_at").isNotNull() & ~reopened, F.struct(field("project"), field("assignee")))

    moved = changes.select(holder("").alias("now"), holder("before.").alias("was"))
    return moved.where(~F.col("now").eqNullSafe(F.col("was")))


def stream_top_contributors(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    landing: str | None = None,
    n: int = 5,
    since: datetime.date = DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Each project's top contributors, kept current as fixes arrive, change hands and are reopened.

    An issue counts while its latest fixed version has no later one that is not fixed. A batch moves the
    counts per (project, assignee) of the issues it changes, and only projects whose counts moved are ranked again,
    from their counts, which lie together. Names and organizations are those of the directory and the rules at that time.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-top")
    sources, directory, rules = t.issue_sources, t.directory_users, t.org_rules
    standing = BucketedTable(spark, s.path("standing_issues"), STANDING_SCHEMA, ISSUE_KEYS)
    person = ["project", "assignee"]
    counts = BucketedTable(spark, s.path("standing_counts"), COUNTS_SCHEMA, person, bucket_keys=["project"])
    top = BucketedTable(
        spark, s.path("top_contributors"), TOP_SCHEMA, ["project", "full_name", "organization"], 8, bucket_keys=["project"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        changes = _standing_changes(standing, batch, sources, since, name)
        gained = changes.where("now.assignee IS NOT NULL").select("now.*", F.lit(1).alias("n"))
        lost = changes.where("was.assignee IS NOT NULL").select("was.*", F.lit(-1).alias("n"))
        delta = gained.unionByName(lost).groupBy(*person).agg(F.sum("n").alias("n")).where("n <> 0")
        projects = _add_counts(counts, delta, ["n"], "n", name).select("project").distinct()
        held = stored(counts.matching(projects), "counts-of-projects")
        people = contributors.build_contributors(held, directory, rules)
        named = held.join(people, F.col("assignee") == F.col("username"))
        groups = named.groupBy("project", "full_name", "organization").agg(F.sum("n").alias("fixed_issues"))
        best = stored(reports.top_contributors(groups, n).withColumn("removed", F.lit(False)), "top")
        before = top.matching(projects)
        same = [before[c].eqNullSafe(best[c]) for c in top.keys]
        fallen = before.join(best, same, "left_anti").withColumn("removed", F.lit(True))
        top.put(best.unionByName(fallen))

    _run(_fetch_stream_of(spark, folder, landing, files_per_batch), handle, s.path("_checkpoints/top_contributors"))
    return top.read()


def stream_tracker_search(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    client: feed.SearchClient | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Everything the searches of the configured sources have delivered so far, fetched page by page.

    Each run asks for what is new since the last run with the same store. ``client`` asks the tracker (see
    ``fixtrack.sources.feed``); without one the exports answer.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-search")
    # The configured sources: a small configuration table.
    names = [name for (name,) in t.issue_sources.select("name").distinct().collect()]
    client = client or feed.serve_export(t.tracker_issues, t.issue_sources)
    received = s.path("received_issues")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces what it had written.
        batch.write.mode("overwrite").parquet(f"{received}/batch={batch_id}")

    _run(feed.read_feed(spark, client, names, page_size), handle, s.path("_checkpoints/tracker_search"))
    if not exists(spark, received):
        return spark.createDataFrame([], feed.FEED_SCHEMA)
    return spark.read.schema(feed.FEED_SCHEMA).parquet(received).select(*feed.FEED_SCHEMA.fieldNames())


def stream_daily_fixes(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    landing: str | None = None,
    lateness_days: int = 30,
    since: datetime.date = DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily fixed-issue counts with lateness, kept current from a stream of fetches.

    A watermark would drop rows by the greatest event time seen so far,
    which depends on arrival order; here a row is late by its own fetch and
    update times. Each batch writes its on-time and late row counts per
    (project, day, key) into its own partition (a replayed batch overwrites
    it), and the daily counts fold all partitions. Days with late rows only are
    stored beside them as ``late_only_days``. After every row has
    arrived the result equals the batch job, whatever the order or batching.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-daily")
    sources = t.issue_sources
    per_key_path = s.path("lateness_by_key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        union = extracts.union_sources(batch, sources)
        audits.lateness_by_key(union, lateness_days, since).write.mode("overwrite").parquet(
            f"{per_key_path}/batch={batch_id}"
        )

    _run(_fetch_stream_of(spark, folder, landing, files_per_batch), handle, s.path("_checkpoints/daily_fixes"))
    if not exists(spark, per_key_path):
        return audits.daily_fixes_from_lateness(spark.createDataFrame([], LATENESS_SCHEMA))
    per_key = spark.read.schema(LATENESS_SCHEMA).parquet(per_key_path)
    audits.late_only_days(per_key).write.mode("overwrite").parquet(s.path("late_only_days"))
    return audits.daily_fixes_from_lateness(per_key)


def stream_contributor_lookup(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    landing: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Look up each new assignee once as fixed issues stream in.

    Every username ever looked up is stored with whether the directory knew
    it, so no name is looked up twice, also across restarts. The contributor
    table is the found profiles of the current assignees of the stored
    fixed issues, with organizations from the rules. Whose issues a batch changes
    is kept as a count per assignee, so no batch reads the issues of others.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "stream-lookup")
    sources, directory, rules = t.issue_sources, t.directory_users, t.org_rules
    lookups = BucketedTable(spark, s.path("lookups"), LOOKUP_SCHEMA, ["name"])
    counts = BucketedTable(spark, s.path("assignee_counts"), ASSIGNEE_SCHEMA, ["assignee"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        changes = _upsert_batch(s, batch, sources, since, batch_id)
        delta = _count_changes(changes.where("assignee IS NOT NULL OR before.assignee IS NOT NULL"), ["assignee"])
        moved = _add_counts(counts, delta.where("assignee IS NOT NULL"), ["n"], "n", name)
        # Everyone the batch names, also those it takes issues from within the same batch.
        wanted = moved.where(~F.col("removed")).select(F.col("assignee").alias("name"))
        new_names = wanted.join(lookups.matching(wanted).select("name"), "name", "left_anti")
        found = directory.select("name", "fullname", "email").withColumn("found", F.lit(True))
        profiles = new_names.join(found, "name", "left").withColumn("found", F.coalesce("found", F.lit(False)))
        lookups.put(profiles.select(*lookups.columns), name)

    _run(_fetch_stream_of(spark, folder, landing, files_per_batch), handle, s.path("_checkpoints/lookup"))
    current = counts.read().select(F.col("assignee").alias("name"))
    known = lookups.read().where("found").join(current, "name", "left_semi").select("name", "fullname", "email")
    people = contributors.attribute_organizations(contributors.normalize_users(known), rules)
    s.contributors.write(people.select(*CONTRIBUTOR_SCHEMA.fieldNames()))
    return s.contributors.read()


def unknown_usernames(spark: SparkSession, store: str) -> DataFrame:
    """Usernames the stream looked up and the directory did not know."""
    lookups = BucketedTable(spark, f"{store.rstrip('/')}/lookups", LOOKUP_SCHEMA, ["name"])
    return lookups.read().where(~F.col("found")).select("name")


def stream_staged_files(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load staged files as they land; each line of a file is loaded once.

    ``landing`` holds one folder ``file_name=<name>`` per staged file with
    the columns ``line_id`` and ``line``. Good rows and quarantined lines of
    each batch go to that batch's partition. A file may land in several parts;
    lines loaded by an earlier batch are skipped and repeated ones of a batch load
    once, so a file landing again under the same name adds nothing.
    """
    s = open_store(spark, store, "stream-staged")
    loaded_path = s.path("loaded_lines")
    line_key = ["file_name", "line_id"]

    def loaded_before(batch_id: int) -> DataFrame:
        schema = "file_name string, line_id long, batch long"
        if not exists(spark, loaded_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(loaded_path).where(F.col("batch") != batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(line_key)
        fresh = once.join(loaded_before(batch_id).select(*line_key), line_key, "left_anti")
        parsed_path = s.path(f"_batches/parsed/batch={batch_id}")
        staging.parse_staged_lines(fresh).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        fresh.select(*line_key).write.mode("overwrite").parquet(f"{loaded_path}/batch={batch_id}")
        staging.quarantined_lines(parsed).write.mode("overwrite").parquet(
            s.path(f"quarantined_lines/batch={batch_id}")
        )
        staging.good_staged_rows(parsed).write.mode("overwrite").parquet(
            s.path(f"staged_issues/load={batch_id}")
        )

    reader = spark.readStream.schema(STAGED_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    _run(reader.parquet(landing), handle, s.path("_checkpoints/staged_files"))
    return read_staged_issues(spark, s.path("staged_issues"))

