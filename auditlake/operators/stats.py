"""Descriptive statistics and hypothesis tests as grouped aggregates.

Wide inputs are unpivoted to (column, value) once, so one grouped aggregate
produces the figures of every column.  Rank-based tests first reduce the data
to (feature, value) counts; average ranks and rank sums come from cumulative
counts over that reduced table, never from sorting the rows.  p-values are
computed on the final few rows only.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import round_half_up
from auditlake.functions.distributions import (chi2_sf_udf, normal_two_sided_udf,
                                               t_two_sided_udf)


def unpivot(df: DataFrame, columns, keep=(), name: str = "column_name",
            value: str = "value", cast: str = "double") -> DataFrame:
    """Long form: one row per (kept columns, column name, value)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast(cast).alias(value))
        for c in columns])).alias("_p")
    return df.select(*keep, pairs).select(*keep, f"_p.{name}", f"_p.{value}")


def describe(df: DataFrame, columns, by: str | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column
    (and per ``by`` group) over non-null values."""
    keep = [by] if by else []
    long = unpivot(df, columns, keep).filter(F.col("value").isNotNull())
    groups = ["column_name"] + keep
    q = F.percentile("value", [0.25, 0.5, 0.75])
    return long.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max")).select(
        *groups, F.col("count").cast("long"), "mean", "std", "min",
        F.element_at("_q", 1).alias("q1"), F.element_at("_q", 2).alias("median"),
        F.element_at("_q", 3).alias("q3"), "max")


def skewness(df: DataFrame, columns, threshold: float = 1.0) -> DataFrame:
    """Bias-adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2) per column."""
    long = unpivot(df, columns).filter(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("value").alias("g1"),
        F.stddev_pop("value").alias("sd"))
    n = F.col("n").cast("double")
    adj = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when((F.col("n") >= 3) & (F.col("sd") > 0), adj)
    return agg.select("column_name", F.col("n").cast("long"), skew.alias("skew"),
                      F.coalesce(F.abs(skew) > threshold, F.lit(False)).alias("highly_skewed"))


def iqr_outliers(df: DataFrame, columns, k: float = 1.5) -> DataFrame:
    """Quartiles, k*IQR fences and counts strictly outside per column."""
    long = unpivot(df, columns).filter(F.col("value").isNotNull())
    fences = long.groupBy("column_name").agg(
        F.percentile("value", [0.25, 0.75]).alias("_q"), F.count(F.lit(1)).alias("_n"))
    fences = fences.select("column_name", "_n", F.element_at("_q", 1).alias("q1"),
                           F.element_at("_q", 2).alias("q3"))
    fences = (fences.withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1")))
                    .withColumn("upper", F.col("q3") + k * (F.col("q3") - F.col("q1"))))
    counted = long.join(fences.select("column_name", "lower", "upper"), "column_name").groupBy(
        "column_name").agg(F.count_if((F.col("value") < F.col("lower"))
                                      | (F.col("value") > F.col("upper"))).alias("n_outliers"))
    return fences.join(counted, "column_name", "left").select(
        "column_name", "q1", "q3", "lower", "upper",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        round_half_up(100.0 * F.coalesce("n_outliers", F.lit(0)) / F.col("_n"), 2)
        .alias("pct"))


def _pair_corr(x: str, y: str) -> F.Column:
    both = F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull()
    xs = F.when(both, F.col(f"`{x}`").cast("double"))
    ys = F.when(both, F.col(f"`{y}`").cast("double"))
    r = F.corr(xs, ys)
    return F.when((F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0), r)


def correlations(df: DataFrame, columns) -> DataFrame:
    """Pearson r of every ordered pair (x != y) over pairwise-complete rows;
    null when either side is constant.  All pairs in one aggregate."""
    pairs = list(itertools.combinations(columns, 2))
    wide = df.agg(*[_pair_corr(x, y).alias(f"r{i}") for i, (x, y) in enumerate(pairs)])
    rows = []
    for i, (x, y) in enumerate(pairs):
        rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"r{i}").alias("r")))
        rows.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(f"r{i}").alias("r")))
    return (wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
                .withColumn("abs_r", F.abs("r")))


def target_correlations(df: DataFrame, columns, target: str) -> DataFrame:
    """Pearson r of each column with ``target``, ordered by |r| descending."""
    wide = df.agg(*[_pair_corr(c, target).alias(f"r{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r"))
            for i, c in enumerate(columns)]
    return (wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
                .withColumn("abs_r", F.abs("r"))
                .orderBy(F.col("abs_r").desc_nulls_last(), "column_name"))


def value_ranks(counts: DataFrame, group_cols, value: str, n: str = "t") -> DataFrame:
    """Average rank of each distinct value from its count ``n``: ties share
    the mean of the positions they occupy.  Runs over distinct values only."""
    w = (Window.partitionBy(*group_cols).orderBy(value)
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum(n).over(w), F.lit(0))
    return counts.withColumn("avg_rank", before.cast("double")
                             + (F.col(n).cast("double") + 1.0) / 2.0)


def mann_whitney(df: DataFrame, features, group: str) -> DataFrame:
    """Two-sided Mann-Whitney U per feature with group 1 as the first sample.

    U = rank sum of group 1 - n1(n1+1)/2 with average ranks; the p-value uses
    the normal approximation with the tie correction sum(t^3 - t) and a 0.5
    continuity correction.
    """
    long = unpivot(df, features, keep=[group], name="feature").filter(
        F.col("value").isNotNull() & F.col(group).isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("t"),
        F.count_if(F.col(group) == 1).alias("t1"))
    ranked = value_ranks(counts, ["feature"], "value")
    per = ranked.groupBy("feature").agg(
        F.sum(F.col("t1") * F.col("avg_rank")).alias("r1"),
        F.sum("t1").cast("double").alias("n1"),
        (F.sum("t") - F.sum("t1")).cast("double").alias("n2"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    means = long.groupBy("feature").agg(
        F.avg(F.when(F.col(group) == 1, F.col("value"))).alias("mean_pos"),
        F.avg(F.when(F.col(group) != 1, F.col("value"))).alias("mean_neg"))
    n = F.col("n1") + F.col("n2")
    u = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2
    mu = F.col("n1") * F.col("n2") / 2
    var = F.col("n1") * F.col("n2") / 12 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    z = F.when(var > 0, (F.abs(u - mu) - 0.5) / F.sqrt(var))
    out = per.join(means, "feature").select(
        "feature", "mean_pos", "mean_neg", (F.col("mean_pos") - F.col("mean_neg")).alias("diff"),
        u.alias("u"), F.greatest(z, F.lit(0.0)).alias("_z"))
    return out.withColumn("p_value", F.when(F.col("_z").isNotNull(),
                                            normal_two_sided_udf("_z"))).drop("_z")


def chi_square(df: DataFrame, features, label: str) -> DataFrame:
    """Chi-square independence test of each feature against a binary label.

    Cells include empty (level, label) combinations; Yates' correction of 0.5
    (never beyond |O - E|) applies at one degree of freedom.
    """
    long = unpivot(df, features, keep=[label], name="feature", cast="string").filter(
        F.col("value").isNotNull())
    obs = long.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).alias("o0"), F.count_if(F.col(label) == 1).alias("o1"))
    totals = obs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("o0").alias("c0"), F.sum("o1").alias("c1"))
    cells = obs.join(totals, "feature")
    n = F.col("c0") + F.col("c1")
    row = F.col("o0") + F.col("o1")
    corr = F.when(F.col("levels") == 2, F.lit(0.5)).otherwise(F.lit(0.0))

    def term(o, c):
        e = row * F.col(c) / n
        dev = F.greatest(F.abs(F.col(o) - e) - corr, F.lit(0.0))
        return F.when(e > 0, dev * dev / e).otherwise(F.lit(0.0))

    stat = cells.groupBy("feature").agg(
        F.first("levels").alias("levels"), F.first("c0").alias("c0"),
        F.first("c1").alias("c1"), F.sum(term("o0", "c0") + term("o1", "c1")).alias("s"))
    valid = (F.col("levels") >= 2) & (F.col("c0") > 0) & (F.col("c1") > 0)
    # A feature without any value has no cells; it still gets its row.
    named = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    stat = named.join(stat, "feature", "left").fillna(0, ["levels"])
    out = stat.select("feature", F.col("levels").cast("int"),
                      F.when(valid, F.col("s")).alias("statistic"),
                      F.greatest(F.col("levels") - 1, F.lit(0)).cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            chi2_sf_udf("statistic", "dof")))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman rho (Pearson r of average ranks) with a two-sided t p-value.

    Each variable's average ranks come from its distinct-value counts and are
    joined back by value, so no row-level sort is needed.
    """
    rows = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
                     ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    rx = value_ranks(rows.groupBy("x").agg(F.count(F.lit(1)).alias("t")).withColumn(
        "_g", F.lit(1)), ["_g"], "x").select("x", F.col("avg_rank").alias("rx"))
    ry = value_ranks(rows.groupBy("y").agg(F.count(F.lit(1)).alias("t")).withColumn(
        "_g", F.lit(1)), ["_g"], "y").select("y", F.col("avg_rank").alias("ry"))
    ranked = rows.join(rx, "x").join(ry, "y")
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), F.corr("rx", "ry").alias("rho"),
                     F.stddev_pop("rx").alias("_sx"), F.stddev_pop("ry").alias("_sy"))
    rho = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("rho"))
    out = agg.select(F.col("n").cast("long"), rho.alias("rho"))
    t = F.col("rho") * F.sqrt((F.col("n") - 2) / (1 - F.col("rho") * F.col("rho")))
    return (out.withColumn("_t", F.when(F.abs(F.col("rho")) < 1, t)
                           .when(F.col("rho").isNotNull(), F.lit(math.inf)))
               .withColumn("p_value", F.when((F.col("_t").isNotNull()) & (F.col("n") > 2),
                                             t_two_sided_udf("_t", F.col("n") - 2)))
               .drop("_t"))


def linear_trend(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Least-squares slope and intercept of y on x per group."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                               F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                               F.avg(x).alias("mx"), F.avg(y).alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return agg.select(by, F.col("n").cast("long"), slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"))


def cohen_h(p1, p2) -> F.Column:
    """Cohen's h effect size between two proportions."""
    return 2 * F.asin(F.sqrt(p1)) - 2 * F.asin(F.sqrt(p2))


def target_rate(df: DataFrame, features, label: str) -> DataFrame:
    """Rows, positives and rate per (feature, level) beside the overall rate;
    a null level forms its own row."""
    overall = df.agg(F.avg(F.col(label).cast("double"))).scalar()
    long = unpivot(df, features, keep=[label], name="feature", value="level", cast="string")
    return long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("positives")).select(
        "feature", "level", F.col("n").cast("long"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        (F.col("positives") / F.col("n")).cast("double").alias("rate"),
        overall.alias("overall_rate"))


def crosstab(df: DataFrame, columns, label: str) -> DataFrame:
    """Counts of each code level against a binary label with a margin row
    (level null) per column and the row percent of label 1."""
    long = unpivot(df, columns, keep=[label], name="column_name", value="level", cast="int")
    per = long.groupBy("column_name", "level").agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    margin = long.groupBy("column_name").agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).withColumn("level", F.lit(None).cast("int"))
    out = per.unionByName(margin)
    total = F.col("n0") + F.col("n1")
    return out.select("column_name", "level", F.col("n0").cast("long"),
                      F.col("n1").cast("long"), total.cast("long").alias("total"),
                      F.when(total > 0, 100.0 * F.col("n1") / total).alias("pct1"))


def histogram(df: DataFrame, columns, by: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms per column and group, edges from the column's
    overall min and max; bins are [a, b) except the closed last one; empty
    bins are present.  A constant column has one bin."""
    long = unpivot(df, columns, keep=[by], name="measure").filter(F.col("value").isNotNull())
    rng = long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    rng = rng.withColumn("nb", nb).withColumn(
        "width", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins)
                  .otherwise(F.lit(1.0)))
    idx = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1,
                  F.col("nb"))
    counts = (long.join(rng, "measure").withColumn("bin", idx)
                  .groupBy("measure", by, "bin").agg(F.count(F.lit(1)).alias("count")))
    groups = long.groupBy("measure", by).agg(F.count(F.lit(1)).alias("_rows"))
    grid = (groups.join(rng, "measure")
                  .withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("nb")))))
    out = grid.join(counts, ["measure", by, "bin"], "left")
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    upper = F.when(F.col("bin") == F.col("nb"), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * F.col("width"))
    cnt = F.coalesce(F.col("count"), F.lit(0))
    return out.select("measure", by, F.col("bin").cast("int"), lower.alias("lower"),
                      F.when(F.col("hi") > F.col("lo"), upper).otherwise(F.col("hi"))
                      .alias("upper"),
                      cnt.cast("long").alias("count"),
                      (cnt / (F.col("_rows") * F.col("width"))).alias("density"))


def box_stats(df: DataFrame, columns, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles and whisker ends at the furthest values within k*IQR."""
    long = unpivot(df, columns, keep=[by], name="measure").filter(F.col("value").isNotNull())
    q = long.groupBy("measure", by).agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select("measure", by, F.element_at("_q", 1).alias("q1"),
                 F.element_at("_q", 2).alias("median"), F.element_at("_q", 3).alias("q3"))
    lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    joined = long.join(q, ["measure", by])
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    agg = joined.groupBy("measure", by).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"))
    out = q.join(agg, ["measure", by])
    outside = joined.join(agg, ["measure", by]).groupBy("measure", by).agg(
        F.count_if((F.col("value") < F.col("whisker_low"))
                   | (F.col("value") > F.col("whisker_high"))).alias("n_outside"))
    return out.join(outside, ["measure", by]).select(
        "measure", by, "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outside").cast("long"))


def value_counts(df: DataFrame, column: str, by=None, dropna: bool = True) -> DataFrame:
    """Rows per value of ``column`` (per group of ``by``), each value's share
    of its group and the group's imbalance ratio (largest over smallest
    count).  With ``dropna`` a null value is not counted."""
    keys = list(by or [])
    rows = df.filter(F.col(column).isNotNull()) if dropna else df
    counts = rows.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("n"))
    join_on = keys or ["_all"]
    if not keys:
        counts = counts.withColumn("_all", F.lit(1))
    totals = counts.groupBy(*join_on).agg(F.sum("n").alias("_total"),
                                          F.max("n").alias("_max"), F.min("n").alias("_min"))
    return (counts.join(totals, join_on)
                  .select(*keys, column, F.col("n").cast("long"),
                          (F.col("n") / F.col("_total")).alias("share"),
                          (F.col("_max") / F.col("_min")).alias("imbalance_ratio"))
                  .orderBy(*keys, F.col("n").desc(), F.col(column).asc_nulls_last()))
