"""File round trips, bins, top-k, sampling, counts and schema checks against
plain-Python versions on small rows built here (odd rows included)."""

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditlake.functions.columns import age_to_broad, clip, cut, log1p_cols
from auditlake.operators.profile import check_schema, key_multiplicity
from auditlake.operators.rank import top_k
from auditlake.operators.sets import union_tagged
from auditlake.operators.splits import sample_n
from auditlake.operators.stats import value_counts


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_clip_cut_and_age_bands_keep_nulls(spark):
    df = spark.createDataFrame(
        [(1, -20.0, 0), (2, -15.0, 3), (3, -7.0, 4), (4, 0.0, 5), (5, 0.5, 7), (6, 14.0, 8),
         (7, 99.0, 9), (8, None, None)], "id int, d double, age int")
    out = {r["id"]: r for r in df.select(
        "id", clip("d", -15, 30).alias("c"),
        cut(clip("d", -15, 30), [-15, -7, 0, 7, 14, 30], include_lowest=True).alias("band"),
        cut("d", [-15, -7, 0]).alias("open_band"),
        age_to_broad("age").alias("broad")).collect()}
    assert [out[i]["c"] for i in range(1, 9)] == [-15.0, -15.0, -7.0, 0.0, 0.5, 14.0, 30.0, None]
    assert [out[i]["band"] for i in range(1, 9)] == [
        "[-15, -7]", "[-15, -7]", "[-15, -7]", "(-7, 0]", "(0, 7]", "(7, 14]", "(14, 30]", None]
    assert out[2]["open_band"] is None and out[3]["open_band"] == "(-15, -7]"
    assert [out[i]["broad"] for i in range(1, 9)] == [
        "Young (<40)", "Young (<40)", "Middle (40–60)", "Middle (40–60)", "Older (60–80)",
        "Elderly (80+)", "Elderly (80+)", None]
    logged = log1p_cols(spark.createDataFrame([(0,), (3,), (None,)], "n int"), ["n"])
    assert [r["n"] for r in logged.collect()][:2] == [0.0, pytest.approx(1.3862943611198906)]


def test_top_k_per_group_matches_a_full_sort(spark):
    # One hot group with most rows, ties broken by id, and a null group.
    rows = [("hot", i, float(i % 17)) for i in range(400)]
    rows += [("cold", i, float(i)) for i in range(400, 403)] + [(None, 500, 5.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double").repartition(6)
    got = top_k(df, [F.col("v").desc(), F.col("id")], 5, ["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"])
    for g, part in pdf.groupby("g", dropna=False):
        want = part.sort_values(["v", "id"], ascending=[False, True]).head(5)["id"].tolist()
        mine = got[got["g"].isna()] if pd.isna(g) else got[got["g"] == g]
        assert mine.sort_values("rank")["id"].tolist() == want
    overall = top_k(df, [F.col("v").desc(), F.col("id")], 3).collect()
    want = pdf.sort_values(["v", "id"], ascending=[False, True]).head(3)["id"].tolist()
    assert [r["id"] for r in overall] == want and [r["rank"] for r in overall] == [1, 2, 3]


def test_sample_n_has_exact_sizes_and_does_not_depend_on_partitioning(spark):
    rows = [(i, "big" if i % 10 else "small") for i in range(1, 301)]
    df = spark.createDataFrame(rows, "k long, c string")
    a = sample_n(df.repartition(7), "k", 20, ["c"], seed=5)
    b = sample_n(df.repartition(2), "k", 20, ["c"], seed=5)
    sizes = {r["c"]: r["n"] for r in a.groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"big": 20, "small": 20}
    assert sorted(r["k"] for r in a.collect()) == sorted(r["k"] for r in b.collect())
    tiny = sample_n(df.filter("k <= 3"), "k", 10)
    assert sorted(r["k"] for r in tiny.collect()) == [1, 2, 3]


def test_value_counts_and_key_multiplicity_match_pandas(spark):
    rows = [(1, "NO"), (1, ">30"), (2, "NO"), (3, "<30"), (3, "NO"), (3, "NO"), (None, "NO"),
            (4, None)]
    df = spark.createDataFrame(rows, "p long, r string")
    pdf = pd.DataFrame(rows, columns=["p", "r"])
    counts = {r["r"]: (r["n"], r["share"], r["imbalance_ratio"])
              for r in value_counts(df, "r").collect()}
    want = pdf["r"].value_counts()
    for k, n in want.items():
        assert counts[k][0] == n
        assert counts[k][1] == pytest.approx(n / want.sum())
        assert counts[k][2] == pytest.approx(want.max() / want.min())
    assert None not in counts
    assert len(value_counts(df, "r", dropna=False).collect()) == 4
    m = key_multiplicity(df, "p").first()
    per = pdf.dropna(subset=["p"]).groupby("p").size()
    assert m["rows"] == 8 and m["entities"] == len(per) and m["most_rows"] == per.max()
    assert m["with_several"] == int((per > 1).sum()) and m["with_one"] == int((per == 1).sum())


def test_union_tagged_and_schema_check(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    u = union_tagged({"a": a, "b": b}, "source").orderBy("id").collect()
    assert [(r["id"], r["s"], r["source"]) for r in u] == [(1, "x", "a"), (2, None, "b")]
    required = {"t": ["id", "s", "z"]}
    assert check_schema(a, "t", required) == ["z"]
    assert check_schema(None, "t", required) == ["id", "s", "z"]
    assert check_schema(a, "unknown", required) == []


def test_schema_audit_of_several_tables_matches_pandas(spark):
    from auditlake.operators.profile import schema_audit, schema_audit_tables

    a_rows = [(1, "x", None), (2, "y", 1.5), (2, None, 1.5), (3, "x", None), (10, "z", 0.25)]
    a = spark.createDataFrame(a_rows, "id int, s string, f double")
    b = spark.createDataFrame([(None,), (None,)], "n string")
    empty = spark.createDataFrame([], "k long")
    out = schema_audit_tables({"a": a, "b": b, "e": empty}).toPandas()
    assert out[["table_name", "column_name"]].values.tolist() == [
        ["a", "id"], ["a", "s"], ["a", "f"], ["b", "n"], ["e", "k"]]
    for i, col in enumerate(["id", "s", "f"]):
        values = [r[i] for r in a_rows]
        row = out[(out.table_name == "a") & (out.column_name == col)].iloc[0]
        texts = sorted({str(v) for v in values if v is not None})
        assert row.n_rows == 5 and row.n_null == sum(v is None for v in values)
        assert row.n_distinct == len(texts)
        assert list(row.samples) == sorted(texts)[:3]
    # Text order, not numeric order: "10" sorts before "2".
    assert list(out[out.column_name == "id"].iloc[0].samples) == ["1", "10", "2"]
    nb = out[out.table_name == "b"].iloc[0]
    assert (nb.n_distinct, nb.n_null, nb.null_pct, list(nb.samples)) == (0, 2, 100.0, [])
    ne = out[out.table_name == "e"].iloc[0]
    assert (ne.n_rows, ne.n_distinct, ne.n_null, ne.null_pct) == (0, 0, 0, 0.0)
    single = schema_audit(a, "a").toPandas()
    pd.testing.assert_frame_equal(single.reset_index(drop=True),
                                  out[out.table_name == "a"].reset_index(drop=True))


def test_grouped_running_totals_restart_per_group_across_partitions(spark):
    from pyspark.sql import functions as F

    from auditlake.operators.rank import grouped_running_totals

    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        g = [None, "a", "b", "c"][int(rng.integers(0, 4))]
        h = int(rng.integers(0, 2))
        rows.append((g, h, i, float(rng.integers(0, 5)), float(rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "g string, h int, id int, x double, z double")
    got = grouped_running_totals(df, ["g", "h"], [F.col("id").desc()], ["x", "z"],
                                 ["cx", "cz"], partitions=7).collect()
    assert len(got) == len(rows)
    pdf = pd.DataFrame(rows, columns=["g", "h", "id", "x", "z"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "h", "id"], ascending=[True, True, False])
    pdf["cx"] = pdf.groupby(["g", "h"])["x"].cumsum()
    pdf["cz"] = pdf.groupby(["g", "h"])["z"].cumsum()
    want = {r.id: (r.cx, r.cz) for r in pdf.itertuples()}
    for r in got:
        assert (r["cx"], r["cz"]) == pytest.approx(want[r["id"]]), r
