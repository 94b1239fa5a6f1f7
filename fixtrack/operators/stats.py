"""Summary statistics, bins, scales, ordinal numbering and chart series.

These operators take a DataFrame and the names of the value, order and group
columns. Global quantities (a minimum, a bin width, the boundary values of
quantiles) are computed once as scalar subqueries, which Spark evaluates
once and inlines as literals, so the per-row work never needs a cross join
or a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtrack.operators.ordering import global_row_number, running_total_before


def summary_stats(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """n, sum, min, max, mean, exact median, undivided sum of squared deviations, sample deviation."""
    v = F.col(value)
    return df.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.sum(v).cast("bigint").alias(f"sum_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
        F.avg(v).alias(f"mean_{value}"),
        F.median(v).cast("double").alias(f"median_{value}"),
        (F.var_pop(v) * F.count(v)).alias("sum_sq_dev"),
        F.stddev_samp(v).alias(f"stddev_{value}"),
    )


def arg_extremes(
    df: DataFrame, group_cols: Sequence[str], value: str, label: str, order: Sequence[str]
) -> DataFrame:
    """Label of the first row holding the greatest and the least value per group.

    "First" follows ``order``; rows with a NULL value are ignored.
    """
    v = F.col(value)
    tie = [F.col(c) for c in order]
    rows = df.where(v.isNotNull())
    return rows.groupBy(*group_cols).agg(
        F.min_by(F.col(label), F.struct((-v).alias("_v"), *tie)).alias(f"max_{label}"),
        F.max(v).alias(f"max_{value}"),
        F.min_by(F.col(label), F.struct(v.alias("_v"), *tie)).alias(f"min_{label}"),
        F.min(v).alias(f"min_{value}"),
    )


def nice_step(span: Column, m: int = 10) -> Column:
    """Bin width: a power of ten, times 1, 2, 5 or 10 so that about ``m`` bins fit."""
    base = F.pow(F.lit(10.0), F.floor(F.log10(span / m)))
    err = F.lit(float(m)) * base / span
    return (
        F.when(err <= 0.15, base * 10)
        .when(err <= 0.35, base * 5)
        .when(err <= 0.75, base * 2)
        .otherwise(base)
    )


def default_edges(lo: Column, hi: Column, m: int = 10) -> Column:
    """Multiples of the nice step from the least at or above ``lo`` to the greatest at or below ``hi``."""
    span = (hi - lo).cast("double")
    step = nice_step(span, m)
    first = F.ceil(lo / step)
    last = F.floor(hi / step)
    multiples = F.sequence(first, last)
    edges = F.transform(multiples, lambda k: k.cast("double") * step)
    single = F.array(lo.cast("double"), lo.cast("double"))
    return F.when(span > 0, edges).otherwise(single)


def right_closed_bin(edges: Column, x: Column) -> Column:
    """Index of the right-closed bin of ``x``: edges strictly below, minus one, clamped."""
    raw = F.size(F.filter(edges, lambda e: e < x)) - 1
    last = F.greatest(F.size(edges) - 2, F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), last).cast("int")


def histogram(df: DataFrame, value: str, edges: Column | None = None) -> DataFrame:
    """Counts and probabilities per right-closed bin; empty bins are kept.

    Values are counted per distinct value first, so the binning step reads
    one row per value. Without explicit ``edges`` the default edges come
    from the minimum and maximum.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if edges is None:
        # About ten edges: the one small row is fetched so that the edges
        # become a literal the per-row bin expression can use.
        row = per_value.agg(default_edges(F.min(value), F.max(value)).alias("e")).first()
        edges = F.array(*[F.lit(float(e)) for e in (row["e"] if row and row["e"] else [])])
    total = per_value.agg(F.sum("_n")).scalar()
    counts = per_value.groupBy(right_closed_bin(edges, F.col(value)).alias("bin")).agg(
        F.sum("_n").cast("bigint").alias("count")
    )
    bins = (
        per_value.sparkSession.range(1)
        .select(F.posexplode(edges).alias("bin", "lower"))
        .withColumn("upper", F.lead("lower").over(Window.orderBy("bin")))
        .where(F.col("upper").isNotNull())
        .withColumn("bin", F.col("bin").cast("int"))
    )
    out = bins.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
    return out.select(
        "bin",
        "lower",
        "upper",
        "count",
        F.try_divide(F.col("count").cast("double"), total.cast("double")).alias("probability"),
    )


def quantile_boundaries(df: DataFrame, value: str, n: int = 4) -> Column:
    """Scalar array q[0..n]: q[i] is the value at sorted position floor(i*(N-1)/n).

    Rows are counted per distinct value first (combined map-side), and each
    value's first position is the running total of the counts before it, so
    a value held by many rows is one row here and no task sorts the column.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_total_before(counts, [F.col(value).asc()], "_n", "_start")
    total = counts.agg(F.sum("_n")).scalar()
    spark = df.sparkSession
    positions = spark.range(n + 1).select(
        F.col("id").alias("i"), F.floor(F.col("id") * (total - 1) / n).alias("_p")
    )
    # n + 1 positions, each inside the run of rows of exactly one value.
    inside = (positions["_p"] >= placed["_start"]) & (positions["_p"] < placed["_start"] + placed["_n"])
    picked = placed.join(F.broadcast(positions), inside).select("i", value)
    # n + 1 values: fetched as one small row and used as a literal.
    row = picked.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", value))), lambda s: s.getField(value)).alias("q")
    ).first()
    return F.array(*[F.lit(v) for v in (row["q"] or [])])


def quantile_buckets(df: DataFrame, value: str, n: int = 4) -> DataFrame:
    """Adds ``bucket``: boundaries strictly below the value, minus one, clamped to 0..n-1."""
    q = quantile_boundaries(df, value, n)
    raw = F.size(F.filter(q, lambda b: b < F.col(value))) - 1
    return df.withColumn("bucket", F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("int"))


def rescale_linear(
    df: DataFrame, group_cols: Sequence[str], value: str, lo: float = 0.0, hi: float = 1.0
) -> DataFrame:
    """Map each value from its group's [min, max] onto [lo, hi]; unclamped.

    A group whose min equals its max maps to the middle of the range. The
    per-group domain is one aggregate row per group, joined back.
    """
    domain = df.groupBy(*group_cols).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = df.join(domain, list(group_cols), "left")
    width = (F.col("_hi") - F.col("_lo")).cast("double")
    scaled = F.when(
        width > 0, F.lit(lo) + (F.col(value) - F.col("_lo")).cast("double") / width * (hi - lo)
    ).otherwise(F.lit((lo + hi) / 2))
    return joined.withColumn("scaled", scaled).drop("_lo", "_hi")


def ordinal_index(df: DataFrame, value: str, order: Sequence[str], out: str = "idx") -> DataFrame:
    """Number distinct non-NULL values 0, 1, 2, ... by the position of their first row.

    Adds ``first`` (struct of the order columns of that first row).
    """
    firsts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("first"))
    )
    ranked = global_row_number(firsts, [F.col("first").asc()], "_rank")
    return ranked.withColumn(out, (F.col("_rank") - 1).cast("int")).drop("_rank")


# Calendar units of the date axis, with their nominal length in days.
TIME_UNITS = (("year", 365), ("month", 30), ("week", 7), ("day", 1))


# Steps between ticks, by unit; the first that gives at most TICK_LIMIT ticks is taken, else the last.
TICK_STEPS = {"year": (1, 2, 5, 10, 20, 50, 100, 200, 500, 1000), "month": (1, 3), "week": (1,), "day": (1,)}
TICK_LIMIT = 10


def time_grid(df: DataFrame, group_cols: Sequence[str], day: str) -> DataFrame:
    """Calendar tick boundaries spanning each group's days.

    The unit is the largest of year, month, week and day that fits three
    times in the span. Where that makes more than ten ticks, months are thinned
    to quarters and years to the smallest sufficient round step, aligned to
    multiples of the step. Weeks start on Sunday. Ticks are the unit
    boundaries after the floored first day, up to the last day.
    """
    span = df.groupBy(*group_cols).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    days = F.datediff("last_day", "first_day")
    unit = (
        F.when(days >= 3 * 365, "year")
        .when(days >= 3 * 30, "month")
        .when(days >= 3 * 7, "week")
        .otherwise("day")
    )
    span = span.withColumn("unit", unit)
    step = F.lit(None).cast("int")
    for name, length in TIME_UNITS:
        steps = TICK_STEPS[name]
        chosen = F.lit(steps[-1])
        for size in reversed(steps[:-1]):
            chosen = F.when(days <= TICK_LIMIT * size * length, size).otherwise(chosen)
        step = F.when(F.col("unit") == name, chosen).otherwise(step)
    span = span.withColumn("step", step)
    fd = F.col("first_day")
    start = (
        F.when(
            F.col("unit") == "year",
            F.make_date(F.floor(F.year(fd) / F.col("step")) * F.col("step"), F.lit(1), F.lit(1)),
        )
        .when((F.col("unit") == "month") & (F.col("step") == 3), F.trunc(fd, "quarter"))
        .when(F.col("unit") == "month", F.trunc(fd, "month"))
        .when(F.col("unit") == "week", F.date_sub(fd, F.dayofweek(fd) - 1))
        .otherwise(fd)
    )
    interval = (
        F.when(F.col("unit") == "year", F.make_ym_interval(F.col("step"), F.lit(0)))
        .when(F.col("unit") == "month", F.make_ym_interval(F.lit(0), F.col("step")))
    )
    day_interval = F.when(F.col("unit") == "week", F.make_dt_interval(F.col("step") * 7)).otherwise(
        F.make_dt_interval(F.col("step"))
    )
    span = span.withColumn("_start", start)
    ym_ticks = F.sequence(F.col("_start"), F.col("last_day"), interval)
    dt_ticks = F.sequence(F.col("_start"), F.col("last_day"), day_interval)
    ticks = F.when(F.col("unit").isin("year", "month"), ym_ticks).otherwise(dt_ticks)
    out = span.select(
        *group_cols, "unit", "step", "first_day", "last_day", F.posexplode(F.slice(ticks, 2, F.size(ticks))).alias("tick_index", "tick")
    )
    return out.withColumn("tick_index", F.col("tick_index").cast("int"))


STACK_OFFSETS = ("zero", "center", "expand")


def stack_series(
    df: DataFrame, x: str, layer: str, y: str, offset: str = "zero", xs: Column | None = None
) -> DataFrame:
    """Stacked layers: y0 is the sum of earlier layers at each x, plus a base.

    Layers are ordered by value with NULL last; every (x, layer) pair over
    ``xs`` (an array column; default the x values present) appears,
    zero-filled. ``center`` lifts each column by half the difference to the
    tallest; ``expand`` scales each column to one (equal shares when its
    total is zero). ``df`` holds one row per (x, layer).
    """
    if offset not in STACK_OFFSETS:
        raise ValueError(f"offset must be one of {STACK_OFFSETS}")
    layers = df.select(layer).distinct()
    if xs is None:
        xs = df.agg(F.array_sort(F.collect_set(x)).alias("_xs")).scalar()
    grid = layers.select(F.col(layer).alias("_gl"), F.explode(xs).alias("_gx"))
    values = df.select(F.col(x).alias("_vx"), F.col(layer).alias("_vl"), F.col(y).alias("_vy"))
    cells = grid.join(
        values, (grid["_gx"] == values["_vx"]) & grid["_gl"].eqNullSafe(values["_vl"]), "left"
    ).select(
        F.col("_gx").alias(x),
        F.col("_gl").alias(layer),
        F.coalesce(F.col("_vy").cast("double"), F.lit(0.0)).alias("y"),
    )
    order = Window.partitionBy(x).orderBy(F.col(layer).asc_nulls_last())
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    column = Window.partitionBy(x)
    out = cells.withColumn("y0", F.coalesce(F.sum("y").over(below), F.lit(0.0))).withColumn(
        "_total", F.sum("y").over(column)
    )
    if offset == "center":
        tallest = cells.groupBy(x).agg(F.sum("y").alias("_t")).agg(F.max("_t")).scalar()
        out = out.withColumn("y0", F.col("y0") + (tallest - F.col("_total")) / 2)
    elif offset == "expand":
        n_layers = layers.agg(F.count(F.lit(1))).scalar()
        position = F.row_number().over(order) - 1
        out = out.withColumn("_pos", position)
        out = out.withColumn(
            "y",
            F.when(F.col("_total") > 0, F.col("y") / F.col("_total")).otherwise(1.0 / n_layers),
        ).withColumn(
            "y0",
            F.when(F.col("_total") > 0, F.col("y0") / F.col("_total")).otherwise(F.col("_pos") / n_layers),
        )
    return out.select(x, layer, "y", "y0")
