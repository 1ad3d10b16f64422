"""Shuffles of large tables are cut by the size of the input."""

import pytest

from auditlake import session
from auditlake.operators import encode, resample
from auditlake.plans import shop

PARTITIONS = "spark.sql.shuffle.partitions"


def test_larger_inputs_get_more_shuffle_partitions(spark):
    before = spark.conf.get(PARTITIONS)
    with session.sized_shuffles(spark, 100 * session.PARTITION_BYTES):
        assert spark.conf.get(PARTITIONS) == "100"
    with session.sized_shuffles(spark, 1):
        assert spark.conf.get(PARTITIONS) == before
    assert spark.conf.get(PARTITIONS) == before


def test_fact_table_is_joined_in_partitions_that_fit_the_tables(spark, monkeypatch):
    class Planned(Exception):
        pass

    def plan(*args):
        raise Planned(spark.conf.get(PARTITIONS))

    monkeypatch.setattr(shop, "table_version", lambda *args: (("part-0", 40 * session.PARTITION_BYTES, 0),))
    monkeypatch.setattr(shop, "staged_tables", plan)
    with pytest.raises(Planned, match="^40$"):
        shop.build_fact_table(spark, "")


def test_label_codes_need_no_shuffle_of_the_coded_rows(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 2), (None, 3)], "state string, id int")
    coded = encode.label_encode(rows, {"state": "code"})
    assert "BroadcastHashJoin" in coded._jdf.queryExecution().sparkPlan().toString()
    assert {r["id"]: r["code"] for r in coded.collect()} == {1: 1, 2: 0, 3: -1}


def test_scored_rows_are_resampled_in_pieces_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(resample, "_TASK_ROWS", 10)
    rows = spark.range(400).selectExpr("id AS k", "'m' AS model", "int(id % 2) AS y", "id / 400 AS p", "int(id % 3 = 0) AS pred")

    class Cut(Exception):
        pass

    def stop(self, n, *order):
        raise Cut(n)

    monkeypatch.setattr(type(rows), "repartitionByRange", stop)
    with pytest.raises(Cut, match="^40$"):
        resample.replicate_metrics(rows, "k", 5)
