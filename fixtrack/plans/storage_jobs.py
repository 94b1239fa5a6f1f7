"""Jobs that store tables: loads, upserts, staging files, snapshots and reports.

Stored tables live in a *store* folder on the shared file system. Every job
takes the store as an argument; without one it makes a fresh folder for the
run inside the cluster's shared checkpoint folder. Writes go through Spark's
commit protocol, and every step can be run again after a failure without
loading anything twice.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtrack.functions.columns import DEFAULT_SINCE, day_of, parse_id
from fixtrack.operators import contribution_log, contributors, issues, reports
from fixtrack.operators.issues import FACT_COLUMNS
from fixtrack.plans.inputs import fixed, tables, with_inputs
from fixtrack.plans.issue_jobs import STAGED_LINE_SQL
from fixtrack.sources import staging
from fixtrack.sources.catalog import ORGANIZATION_REPORT_STATEMENT, create_tables
from fixtrack.sources.storage import (
    BucketedTable,
    VersionedTable,
    children,
    exists,
    new_run_folder,
    read_marker,
    write_marker,
)
from fixtrack.sources.tables import (
    CONTRIBUTOR_SCHEMA,
    FACT_SCHEMA,
    ISSUE_KEYS,
    RAW_ISSUE_SCHEMA,
    STORED_ISSUE_SCHEMA,
    Tables,
)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("source", T.StringType())] + FACT_SCHEMA.fields
)

# A staged extract: the raw columns and the reject reason, with ``source``
# (the partition column) last.
STAGED_EXTRACT_SCHEMA = T.StructType(
    [f for f in RAW_ISSUE_SCHEMA.fields if f.name != "source"]
    + [T.StructField("reject_reason", T.StringType()), T.StructField("source", T.StringType())]
)


def issue_version_order() -> list[Column]:
    """The surviving version of an issue sorts first."""
    return [
        F.col("updated_at").desc(),
        F.col("fetched_at").desc(),
        F.col("assignee").asc_nulls_last(),
        F.col("reporter").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]


class Store:
    """The folder layout of the stored tables."""

    def __init__(self, spark: SparkSession, root: str, issue_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.issue_buckets = issue_buckets

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def scratch(self, name: str) -> str:
        """A new folder for intermediate rows of one step."""
        return f"{self.root}/_scratch/{name}-{uuid.uuid4().hex}"

    @property
    def fixed_issues(self) -> BucketedTable:
        return BucketedTable(
            self.spark, self.path("fixed_issues"), STORED_ISSUE_SCHEMA, ISSUE_KEYS, self.issue_buckets
        )

    @property
    def contributors(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("contributors"), CONTRIBUTOR_SCHEMA)

    def marker(self, run: str, step: str) -> str:
        return self.path(f"_progress/{run}/{step}")

    def done(self, run: str, step: str) -> bool:
        return read_marker(self.spark, self.marker(run, step)) is not None

    def mark(self, run: str, step: str, text: str = "done") -> None:
        write_marker(self.spark, self.marker(run, step), text)


def open_store(spark: SparkSession, store: str | None, job: str) -> Store:
    return Store(spark, store or new_run_folder(spark, job))


def issue_versions(accepted: DataFrame) -> DataFrame:
    """Accepted raw rows as stored issue versions (facts plus timestamps)."""
    return accepted.select(
        "project",
        parse_id("id").alias("id"),
        "key",
        "assignee",
        "reporter",
        day_of("created").alias("created"),
        day_of("updated").alias("updated"),
        F.col("updated").alias("updated_at"),
        "fetched_at",
    )


def stage_extract(raw: DataFrame, folder: str) -> DataFrame:
    """Write raw rows with their reject reason, by source; read them back.

    Writing once cuts the lineage: later steps read these files, not the
    exports, so a retried task never sees a different extract.
    """
    rejects = issues.split_rejects(raw).hint("rebalance", "source")
    rejects.write.mode("overwrite").partitionBy("source").parquet(folder)
    return raw.sparkSession.read.schema(STAGED_EXTRACT_SCHEMA).parquet(folder)


def _audit(staged: DataFrame, sources: DataFrame) -> DataFrame:
    ok = F.col("reject_reason").isNull()
    return reports.per_source_counts(
        staged,
        sources,
        [F.count(F.lit(1)).alias("fetched"), F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")],
        ["fetched", "accepted", "rejected"],
    ).select("source", "fetched", "accepted", "rejected")


def _write_outcome(store: Store, run: str, staged: DataFrame, sources: DataFrame) -> None:
    """Rejected rows with their reason and the per-source counts of one run."""
    staged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
        store.path(f"rejected_issues/run={run}")
    )
    _audit(staged, sources).write.mode("overwrite").parquet(store.path(f"load_audit/run={run}"))


def load_fixed_issues(t: Tables, s: Store, since: datetime.date = DEFAULT_SINCE, run: str = "ingest") -> DataFrame:
    """Extract, clean and upsert the fixed issues; returns what changed, as :meth:`BucketedTable.upsert` does."""
    staged = stage_extract(issues.qualifying_rows(t.tracker_issues, t.issue_sources, since), s.scratch("extract"))
    _write_outcome(s, run, staged, t.issue_sources)
    accepted = staged.where(F.col("reject_reason").isNull())
    return s.fixed_issues.upsert(issue_versions(accepted), issue_version_order())


def ingest_fixed_issues(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
    run: str = "ingest",
) -> DataFrame:
    """Extract, clean and upsert the fixed issues; return the stored table.

    Rejected rows and per-source counts are stored next to the table. A
    rerun over the same input leaves the table unchanged.
    """
    s = open_store(spark, store, "ingest")
    load_fixed_issues(Tables(spark, folder), s, since, run)
    return s.fixed_issues.read().select(*FACT_COLUMNS)


INGEST_FIXED_ISSUES_SQL = with_inputs("SELECT * FROM fixed")


def append_issue_load(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
    run: str | None = None,
) -> DataFrame:
    """Load every accepted row by plain append, one commit per source.

    Each source's rows go to the partition (load, source) of the table, so
    resuming a stopped run rewrites that source's partition instead of
    appending it twice. Every call appends, unless it names a ``run`` to resume.
    """
    run = run or f"append-{uuid.uuid4().hex}"
    t = Tables(spark, folder)
    s = open_store(spark, store, "append")
    staged = stage_extract(issues.qualifying_rows(t.tracker_issues, t.issue_sources, since), s.scratch("extract"))
    _write_outcome(s, run, staged, t.issue_sources)
    table = s.path("fixed_issues_appended")
    # The configured sources: a small configuration table.
    for (name,) in t.issue_sources.select("name").orderBy("name").collect():
        if s.done(run, f"append/{name}"):
            continue
        rows = staged.where((F.col("source") == name) & F.col("reject_reason").isNull())
        (
            issues.to_facts(rows)
            .withColumn("load", F.lit(run))
            .withColumn("source", F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load", "source")
            .parquet(table)
        )
        s.mark(run, f"append/{name}")
    schema = T.StructType(
        FACT_SCHEMA.fields + [T.StructField("load", T.StringType()), T.StructField("source", T.StringType())]
    )
    if not exists(spark, table):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(schema).parquet(table).select(*FACT_COLUMNS)


APPEND_ISSUE_LOAD_SQL = with_inputs(
    "SELECT project, id_value AS id, key, assignee, reporter, CAST(created AS DATE) AS created, "
    "CAST(updated AS DATE) AS updated FROM accepted"
)


def store_contributors(
    spark: SparkSession, facts: DataFrame, directory: DataFrame, rules: DataFrame, s: Store, run: str
) -> DataFrame:
    """Store the contributors of ``facts`` as the next version; list unknown assignees.

    The table is rebuilt, not merged, so people without issues leave it.
    """
    s.contributors.write(contributors.build_contributors(facts, directory, rules))
    contributors.unknown_assignees(facts, directory).write.mode("overwrite").parquet(
        s.path(f"unknown_assignees/run={run}")
    )
    return s.contributors.read()


def build_contributors(
    spark: SparkSession, folder: str, store: str | None = None, run: str = "contributors"
) -> DataFrame:
    """Look up the fixed issues' assignees, attribute organizations, store the table."""
    t = tables(spark, folder)
    s = open_store(spark, store, "contributors")
    return store_contributors(spark, fixed(t), t.directory_users, t.org_rules, s, run)


BUILD_CONTRIBUTORS_SQL = with_inputs(
    "SELECT username, full_name, email, email_domain, organization FROM contributors"
)


def load_contributors(
    spark: SparkSession, folder: str, store: str | None = None, run: str = "contributors"
) -> DataFrame:
    """Store one row per resolved assignee with the organization left empty."""
    t = tables(spark, folder)
    s = open_store(spark, store, "load-contributors")
    facts = fixed(t)
    s.contributors.write(contributors.load_contributor_rows(facts, t.directory_users))
    contributors.lookup_misses(facts, t.directory_users).write.mode("overwrite").parquet(
        s.path(f"unresolved_assignees/run={run}")
    )
    return s.contributors.read()


LOAD_CONTRIBUTORS_SQL = with_inputs(
    "SELECT username, full_name, email, email_domain, CAST(NULL AS VARCHAR) AS organization FROM contributors"
)


def add_column(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    column: str = "organization",
    data_type: str = "STRING",
) -> DataFrame:
    """Add a nullable column to a stored contributor table in the catalog.

    The table is registered over its files; ``ALTER TABLE ... ADD COLUMNS``
    changes only the schema, so no row is rewritten. Adding a column that
    exists raises and leaves the table as it was.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "add-column")
    rows = contributors.load_contributor_rows(fixed(t), t.directory_users).drop("organization")
    name = f"contributors_{uuid.uuid4().hex[:12]}"
    rows.write.option("path", s.path("contributors_table")).saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({column} {data_type})")
    return spark.table(name)


ADD_COLUMN_SQL = LOAD_CONTRIBUTORS_SQL


def reattribute_organizations(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Recompute the organization of every stored contributor from the rules.

    Writes the next version of the contributor table with only the
    organization replaced, and stores how many rows changed.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "reattribute")
    if s.contributors.latest() is None:
        s.contributors.write(contributors.load_contributor_rows(fixed(t), t.directory_users))
    before_version = s.contributors.latest()
    before = s.contributors.read(before_version)
    after = contributors.attribute_organizations(before, t.org_rules).select(*CONTRIBUTOR_SCHEMA.fieldNames())
    after_version = s.contributors.write(after)
    old = s.contributors.read(before_version).select("username", F.col("organization").alias("_old"))
    new = s.contributors.read(after_version)
    changed = new.join(old, "username").where(~F.col("organization").eqNullSafe(F.col("_old")))
    changed.agg(F.count(F.lit(1)).alias("changed_rows")).write.mode("overwrite").parquet(
        s.path(f"reattribution/version={after_version}")
    )
    return new


REATTRIBUTE_ORGANIZATIONS_SQL = BUILD_CONTRIBUTORS_SQL


def load_contribution_log(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the contribution log as its own table, every row kept."""
    s = open_store(spark, store, "contribution-log")
    rows = contribution_log.load_contribution_log(tables(spark, folder).fix_log)
    rows.write.mode("overwrite").parquet(s.path("contribution_log"))
    return spark.read.schema(rows.schema).parquet(s.path("contribution_log"))


LOAD_CONTRIBUTION_LOG_SQL = "SELECT key, full_name, fixed_on, nullif(organization, '') AS organization FROM fix_log"


def dated_source_snapshots(
    spark: SparkSession, folder: str, store: str | None = None, since: datetime.date = DEFAULT_SINCE
) -> DataFrame:
    """Store one extract per (fetch day, source); rewriting a day replaces only it."""
    t = tables(spark, folder)
    s = open_store(spark, store, "snapshots")
    rows = issues.accepted_rows(issues.qualifying_rows(t.tracker_issues, t.issue_sources, since))
    extracts = rows.select(
        F.to_date("fetched_at").alias("run_date"),
        "source",
        "project",
        parse_id("id").alias("id"),
        "key",
        "assignee",
        "reporter",
        day_of("created").alias("created"),
        day_of("updated").alias("updated"),
    ).distinct()
    path = s.path("snapshots")
    if exists(spark, path):
        extracts = extracts.unionByName(emptied_snapshots(t.tracker_issues, extracts, path), allowMissingColumns=True)
    write_snapshots(extracts, path)
    return read_snapshots(spark, s.path("snapshots"))


def emptied_snapshots(raw: DataFrame, extracts: DataFrame, path: str) -> DataFrame:
    """Stored (run_date, source) extracts that were fetched again and now hold no row.

    Written as one row without an issue, which readers skip, they replace the
    earlier extract.
    """
    keys = ["run_date", "source"]
    fetched = raw.select(F.to_date("fetched_at").alias("run_date"), "source")
    stored = read_snapshots(raw.sparkSession, path).select(*keys).distinct()
    return stored.join(fetched, keys, "left_semi").join(extracts, keys, "left_anti")


def write_snapshots(extracts: DataFrame, path: str) -> None:
    """Replace the stored extract of every (run_date, source) present in ``extracts``.

    A source may deliver most rows of a day; the rebalance hint lets adaptive
    execution split such a partition over several tasks and files.
    """
    (
        extracts.hint("rebalance", "run_date", "source")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "source")
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_SCHEMA.fieldNames())
    return rows.where(F.col("key").isNotNull())


DATED_SOURCE_SNAPSHOTS_SQL = with_inputs(
    "SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, source, project, id_value AS id, key, assignee, "
    "reporter, CAST(created AS DATE) AS created, CAST(updated AS DATE) AS updated FROM accepted"
)


def _latest_fetch_day(raw: DataFrame) -> datetime.date:
    return raw.agg(F.max(F.to_date("fetched_at"))).first()[0] or datetime.date.today()


def write_staging(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    run_date: datetime.date | None = None,
    since: datetime.date = DEFAULT_SINCE,
) -> DataFrame:
    """Write each source's accepted rows as one staging file per run day and source.

    Without ``run_date`` the run day is the latest fetch day in the exports.
    Returns the lines as written, read back from the files.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "staging")
    rows = issues.accepted_rows(issues.qualifying_rows(t.tracker_issues, t.issue_sources, since))
    run_date = run_date or _latest_fetch_day(t.tracker_issues)
    facts = rows.select(
        "source",
        "project",
        parse_id("id").alias("id"),
        "key",
        "assignee",
        "reporter",
        day_of("created").alias("created"),
        day_of("updated").alias("updated"),
    )
    # A day written again gets a new version, which holds no file for a source without rows.
    day = VersionedTable(spark, s.path(f"staging/{run_date:%Y%m%d}"), staging.STAGED_TEXT_SCHEMA)
    target = day.next_folder()
    staging.write_staging(facts, target, run_date)
    return staging.read_staging_files(spark, target)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines parsed back into the seven typed fact columns by position."""
    return staging.read_staging(tables(spark, folder).staged_lines)


def load_staged_batches(
    spark: SparkSession, folder: str, store: str | None = None, run: str | None = None
) -> DataFrame:
    """Parse staged lines, quarantine bad ones, append the good rows.

    Each load writes its own partition ``load=<run>`` of the staged-issue,
    quarantine and count tables, and of the appended fixed issues. Every call
    loads anew; naming the ``run`` of a stopped load replaces its partition.
    """
    run = run or f"staged-{uuid.uuid4().hex}"
    s = open_store(spark, store, "staged")
    parsed_path = s.scratch("parsed")
    staging.parse_staged_lines(tables(spark, folder).staged_lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    staging.quarantined_lines(parsed).write.mode("overwrite").parquet(s.path(f"quarantined_lines/load={run}"))
    staging.staged_counts(parsed).write.mode("overwrite").parquet(s.path(f"staged_counts/load={run}"))
    good = staging.good_staged_rows(parsed)
    good.write.mode("overwrite").parquet(s.path(f"staged_issues/load={run}"))
    appended = good.select(*FACT_COLUMNS, F.lit(run).alias("load"), F.lit("staged").alias("source"))
    (
        appended.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("load", "source").parquet(s.path("fixed_issues_appended"))
    )
    return read_staged_issues(spark, s.path("staged_issues"))


STAGED_ROW_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType())] + FACT_SCHEMA.fields
)


def read_staged_issues(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], STAGED_ROW_SCHEMA)
    schema = T.StructType(STAGED_ROW_SCHEMA.fields + [T.StructField("load", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*STAGED_ROW_SCHEMA.fieldNames())


REPORT_NAMES = (
    "contributor_totals",
    "totals_by_project",
    "list_fixed_issues",
    "totals_by_organization",
    "top_contributors",
)


def report_bundle(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    since: datetime.date | None = DEFAULT_SINCE,
    n: int = 5,
) -> DataFrame:
    """Store the five dashboard reports from one snapshot; return their row counts.

    The fixed issues and contributors are written once as the snapshot, and
    every report reads that snapshot, so the five agree with each other.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "reports")
    snap = s.path(f"snapshot/{uuid.uuid4().hex}")
    facts = fixed(t)
    facts.write.parquet(f"{snap}/fixed_issues")
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{snap}/fixed_issues")
    contributors.build_contributors(facts, t.directory_users, t.org_rules).write.parquet(f"{snap}/contributors")
    people = spark.read.schema(CONTRIBUTOR_SCHEMA).parquet(f"{snap}/contributors")
    built = {
        "contributor_totals": reports.contributor_totals(facts, since),
        "totals_by_project": reports.totals_by_project(facts, since),
        "list_fixed_issues": issues.list_fixed_issues(facts, since),
        "totals_by_organization": reports.totals_by_organization(facts, people, since),
        "top_contributors": reports.top_contributors(reports.issues_per_contributor(facts, people), n),
    }
    counted = None
    for name in REPORT_NAMES:
        path = s.path(f"reports/{name}")
        built[name].write.mode("overwrite").parquet(path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        counted = one if counted is None else counted.unionByName(one)
    return counted


def catalog_organization_report(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    since: datetime.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """Store the fixed issues and contributors, declare them in the catalog, and
    run the organization report over them as Spark SQL with bind values.

    This is how a report tool reads the stored tables: by name, with the cut-off
    day passed as a value rather than pasted into the text. The result equals
    ``totals_by_organization``.
    """
    t = tables(spark, folder)
    s = open_store(spark, store, "catalog")
    ingest_fixed_issues(spark, folder, s.root)
    stored = s.fixed_issues.read().select(*FACT_COLUMNS)
    store_contributors(spark, stored, t.directory_users, t.org_rules, s, "catalog")
    names = create_tables(spark, s.root, prefix=f"fixtrack_{uuid.uuid4().hex[:12]}")
    args = {"issues": names["fixed_issues"], "people": names["contributors"], "since": since}
    return spark.sql(ORGANIZATION_REPORT_STATEMENT, args=args)


CATALOG_ORGANIZATION_REPORT_SQL = with_inputs(
    "SELECT project, organization, count(*) AS total_issues, count(DISTINCT assignee) AS unique_contributors "
    "FROM matched WHERE updated >= DATE '2010-10-01' GROUP BY project, organization "
    "ORDER BY project NULLS LAST"
)


class RefreshFailed(RuntimeError):
    """Some sources could not be loaded; the others stay loaded."""

    def __init__(self, failed: dict[str, str]):
        super().__init__("sources failed: " + ", ".join(f"{k} ({v})" for k, v in sorted(failed.items())))
        self.failed = failed


def _refresh_to_resume(s: Store) -> str | None:
    today = f"refresh-{datetime.date.today()}-"
    runs = [name for name in children(s.spark, s.path("_progress")) if name.startswith(today)]
    return next((name for name in runs if not s.done(name, "contributors")), None)


def nightly_refresh(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    run: str | None = None,
    since: datetime.date = DEFAULT_SINCE,
) -> DataFrame:
    """Load fixed issues from every source, then rebuild the contributors.

    Progress is kept as markers in the store, per run: each source's extract
    is staged once (all pending sources in one scan of the exports, or one
    source at a time when that scan fails, to tell which source failed), the upsert of all staged rows runs once, and the
    contributor step starts only after every source has been staged and
    upserted. Running the same ``run`` again after a stop resumes where it
    stopped; without ``run`` an unfinished run of the same day is resumed, else a
    new one starts. If any source fails, :class:`RefreshFailed` is raised after the
    other sources have been staged, and the contributor step does not run.
    Returns the stored contributor table.
    """
    t = Tables(spark, folder)
    s = open_store(spark, store, "nightly")
    run = run or _refresh_to_resume(s) or f"refresh-{datetime.date.today()}-{uuid.uuid4().hex}"
    s.mark(run, "started")
    extract_root = s.path(f"_runs/{run}/extract")
    # The configured sources: a small configuration table.
    names = [name for (name,) in t.issue_sources.select("name").orderBy("name").collect()]
    pending = [name for name in names if not s.done(run, f"extract/{name}")]

    def stage(batch: list[str]) -> None:
        one = t.issue_sources.where(F.col("name").isin(batch))
        rows = issues.qualifying_rows(t.tracker_issues.where(F.col("source").isin(batch)), one, since)
        (
            issues.split_rejects(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source")
            .parquet(extract_root)
        )
        for name in batch:
            s.mark(run, f"extract/{name}")

    failed: dict[str, str] = {}
    if pending:
        try:
            # One scan of the exports stages every pending source.
            stage(pending)
        except Exception:
            # Stage one source at a time to find and report the failing ones.
            for name in pending:
                try:
                    stage([name])
                except Exception as error:
                    failed[name] = type(error).__name__
    if failed:
        raise RefreshFailed(failed)
    staged = (
        spark.read.schema(STAGED_EXTRACT_SCHEMA).parquet(extract_root)
        if children(spark, extract_root)
        else None
    )
    if not s.done(run, "upsert") and staged is not None:
        _write_outcome(s, run, staged, t.issue_sources)
        accepted = staged.where(F.col("reject_reason").isNull())
        s.fixed_issues.upsert(issue_versions(accepted), issue_version_order())
        s.mark(run, "upsert")
    if not s.done(run, "contributors"):
        facts = s.fixed_issues.read().select(*FACT_COLUMNS)
        store_contributors(spark, facts, t.directory_users, t.org_rules, s, run)
        s.mark(run, "contributors")
    return s.contributors.read()


NIGHTLY_REFRESH_SQL = BUILD_CONTRIBUTORS_SQL


def _staged_fields_sql(line: str) -> str:
    parts = ", ".join(
        f"CASE WHEN parts[{i + 1}] <> '\\N' THEN parts[{i + 1}] END AS {name}"
        for i, name in enumerate(FACT_COLUMNS)
    )
    return f"SELECT line_id, file_name, len(parts) AS fields, {parts} FROM (SELECT line_id, file_name, string_split({line}, chr(9)) AS parts FROM staged_lines)"


_STAGED_ID_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
)


def _staged_day_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


READ_STAGING_SQL = f"""
SELECT line_id, file_name, project, {_STAGED_ID_SQL} AS id, key, assignee, reporter,
       {_staged_day_sql("created")} AS created, {_staged_day_sql("updated")} AS updated
FROM ({_staged_fields_sql("regexp_replace(line, '\\r$', '')")})
WHERE fields = 7
"""

LOAD_STAGED_BATCHES_SQL = f"""
SELECT line_id, file_name, project, id_value AS id, key, assignee, reporter, created_day AS created,
       updated_day AS updated
FROM (
    SELECT line_id, file_name, fields, project, key, id,
           CASE WHEN assignee <> 'None' THEN assignee END AS assignee,
           CASE WHEN reporter <> 'None' THEN reporter END AS reporter,
           {_STAGED_ID_SQL} AS id_value,
           {_staged_day_sql("created")} AS created_day, {_staged_day_sql("updated")} AS updated_day
    FROM ({_staged_fields_sql("line")}))
WHERE fields = 7 AND coalesce(project, '') <> '' AND coalesce(key, '') <> '' AND coalesce(id, '') <> ''
  AND id_value IS NOT NULL AND created_day IS NOT NULL AND updated_day IS NOT NULL
"""


WRITE_STAGING_SQL = with_inputs(
    "SELECT strftime((SELECT max(CAST(fetched_at AS DATE)) FROM tracker_issues), '%Y%m%d') || source || '.dat' "
    f"AS file_name, {STAGED_LINE_SQL} AS line FROM accepted"
)
