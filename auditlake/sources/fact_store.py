"""An order fact table that is kept current as batches of shop records arrive.

The store keeps every record that arrived and every version of an order's fact row, both
only ever appended to and split into buckets by order.  Applying a batch looks up the
records of the orders that it names, builds the fact rows of those orders alone, and
writes the rows that differ from the current ones.  All other orders stay untouched, and
their records are read but not shuffled.

The current table is therefore the same as one built from all records at once, whatever the
order of the batches and wherever they are cut.  A batch that arrives twice changes nothing,
so a job that broke off can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators.commerce import MASTER_COLUMNS, build_master_unencoded, first_per_key
from auditlake.operators.joins import likely_among
from auditlake.sources.stage import ORDER_KEYED, distinct_rows, stage_orders
from auditlake.sources.tables import SHOP_REQUIRED, require_columns

#: The tables that arrive in batches; the others are looked up as they are.
ARRIVING = ("shop_orders", *ORDER_KEYED)


class FactStore:
    """Fact rows of delivered orders below ``folder``, which every executor must reach.

    ``lookups`` holds the customers, products, sellers and category names.  An existing store
    is continued; ``buckets`` must stay the same then.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: dict[str, DataFrame], buckets: int = 16) -> None:
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.lookups = {name: require_columns(lookups[name], SHOP_REQUIRED[name], name)
                        for name in SHOP_REQUIRED if name not in ARRIVING}
        self.schemas: dict[str, T.StructType] = {}
        self.version = 0
        if self._exists("records"):
            records = self._read("records")
            self.version = records.agg(F.max("version")).first()[0]
            self._describe("facts", self._build(records).withColumn("change", F.lit("")))

    def _exists(self, part: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{part}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _describe(self, part: str, rows: DataFrame) -> None:
        """Note the columns of a stored table, which may have no file yet."""
        added = [T.StructField(c, T.IntegerType()) for c in ("version", "bucket")]
        self.schemas[part] = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema] + added)

    def _read(self, part: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self.schemas[part]) if part in self.schemas else reader).parquet(f"{self.folder}/{part}")

    def _append(self, rows: DataFrame, part: str) -> None:
        self._describe(part, rows)
        rows = rows.withColumns({"version": F.lit(self.version),
                                 "bucket": F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")})
        rows.repartition("bucket").write.mode("append").partitionBy("version", "bucket").parquet(f"{self.folder}/{part}")

    def apply(self, batch: dict[str, DataFrame]) -> None:
        """Take in new rows of the arriving tables (any may be empty), and renew the orders that they name.

        Late rows, rows that arrived before and rows in conflict with earlier ones are all fine:
        an order with two different rows under its id leaves the table.
        """
        self.version += 1
        rows = None
        for name in ARRIVING:
            table = require_columns(batch[name], SHOP_REQUIRED[name], name)
            part = table.where("order_id is not null").select("order_id", F.struct(*SHOP_REQUIRED[name]).alias(name))
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        self._append(rows, "records")
        records = self._read("records")
        arrived = records.where(F.col("version") == self.version)
        where = F.col("bucket").isin([r["bucket"] for r in arrived.select("bucket").distinct().collect()])
        touched = arrived.select("order_id").distinct()

        # The likely orders may include a few that the batch doesn't name; the joins from `touched` leave those out.
        likely = lambda part: likely_among(self._read(part).where(where), arrived, "order_id")
        new = self._build(likely("records"))
        old = self._current(likely("facts")) if self._exists("facts") else new.limit(0)
        now, before = F.struct(*(F.col(f"new.{c}") for c in MASTER_COLUMNS)), F.struct(*(F.col(f"old.{c}") for c in MASTER_COLUMNS))
        change = F.when(~now.eqNullSafe(before), F.when(F.col("old.order_id").isNull(), "added")
                        .when(F.col("new.order_id").isNull(), "removed").otherwise("changed"))
        changes = (touched.alias("named").join(new.alias("new"), F.col("named.order_id") == F.col("new.order_id"), "left")
                   .join(old.alias("old"), F.col("named.order_id") == F.col("old.order_id"), "left")
                   .select("named.order_id", *(F.col(f"new.{c}") for c in MASTER_COLUMNS[1:]), change.alias("change"))
                   .where("change is not null"))
        self._append(changes, "facts")

    def _build(self, records: DataFrame) -> DataFrame:
        """Fact rows of the orders whose records are all given."""
        part = lambda name: records.where(F.col(name).isNotNull()).select(f"{name}.*")
        staged = {name: distinct_rows(part(name), "order_id") for name in ORDER_KEYED}
        staged["shop_orders"], _ = stage_orders(part("shop_orders"))
        customers = likely_among(self.lookups["shop_customers"], part("shop_orders"), "customer_id")
        return build_master_unencoded(self.lookups | staged | {"shop_customers": customers})

    def _current(self, versions: DataFrame) -> DataFrame:
        latest = first_per_key(versions, "order_id", [F.col("version").desc()])
        return latest.where("change <> 'removed'").select(*MASTER_COLUMNS)

    def facts(self) -> DataFrame:
        """The current fact table, one row per order."""
        return self._current(self._read("facts"))

    def report(self) -> DataFrame:
        """Orders added, changed and removed by each batch, numbered from 1."""
        kinds = ["added", "changed", "removed"]
        counts = self._read("facts").groupBy("version").agg(*(F.count_if(F.col("change") == k).alias(k) for k in kinds))
        return (self._read("records").select("version").distinct().join(counts, "version", "left")
                .select(F.col("version").alias("batch"), *(F.coalesce(k, F.lit(0)).alias(k) for k in kinds)))
