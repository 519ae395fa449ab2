"""Jobs over the web-shop order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.records import encode_json
from tidewater.operators.chains import chain_ends
from tidewater.operators.joins import lookup_join
from tidewater.operators.relational import derive, preview, sql, where_equal, where_range
from tidewater.plans.tables import load
from tidewater.schemas import SHOP_ORDER
from tidewater.sinks.files import export
from tidewater.sources.files import from_records, read_csv
from tidewater.storage import new_run_dir

TABLE = "shop_orders"

# Workflow stage of each order status; the null status is stage 0 but, with
# plain equality, matches no order.
STATUS_STAGES = [
    ("pending", 1),
    ("processing", 2),
    ("on-hold", 3),
    ("completed", 4),
    ("cancelled", 5),
    ("refunded", 6),
    ("failed", 7),
    (None, 0),
]
STATUS_STAGE_SCHEMA = T.StructType([T.StructField("status", T.StringType()),
                                    T.StructField("stage", T.IntegerType())])

PENDING_ABOVE_40_SQL = "SELECT * FROM {orders} WHERE status = 'pending' AND total > 40"


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status is exactly ``pending`` (case and spaces matter)."""
    return where_equal(orders(spark, tables_dir), "status", "pending")


def orders_total_above_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a total strictly above 40."""
    return where_range(orders(spark, tables_dir), "total", above=40)


def sql_pending_above_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending orders above 40, asked in SQL over the named order table."""
    return sql(spark, PENDING_ABOVE_40_SQL, orders=orders(spark, tables_dir))


def derive_number_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's id, number and the number plus one (null, not an error,
    if the number is the largest bigint)."""
    df = derive(orders(spark, tables_dir), next_number=F.try_add(F.col("number"), F.lit(1).cast("bigint")))
    return df.select("id", "number", "next_number")


def encode_orders_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row packed into one compact JSON object, null fields left out."""
    df = orders(spark, tables_dir)
    return encode_json(df, cols=df.columns, keep=["id"])


def preview_first_orders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` order rows with the smallest id, in id order (a top-n)."""
    return preview(orders(spark, tables_dir), n, order_by=["id"])


def orders_by_status_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows and the sum of non-null totals per exact status and currency."""
    return orders(spark, tables_dir).groupBy("status", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total_sum"))


def status_labels(spark: SparkSession) -> DataFrame:
    """The status-to-stage lookup table, built from literal rows."""
    return from_records(spark, STATUS_STAGES, STATUS_STAGE_SCHEMA)


def status_labels_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's workflow stage by plain status equality."""
    joined = lookup_join(orders(spark, tables_dir).select("id", "status"), status_labels(spark),
                         "status", null_safe=False)
    return joined.select("id", "status", "stage")


def export_pending_orders(spark: SparkSession, tables_dir: str, target: str | None = None,
                          fmt: str = "csv", files: int = 1) -> DataFrame:
    """Export the pending orders to a new folder as ``files`` CSV files with a
    header; returns the folder read back with the order schema."""
    target = target or f"{new_run_dir(spark, 'export')}/pending"
    export(pending_orders(spark, tables_dir), target, fmt, files=files, header="true")
    return read_csv(spark, target, schema=SHOP_ORDER)


def read_orders_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Order export CSV files with a header, column types inferred from the data."""
    return read_csv(spark, folder, infer=True)


def order_totals_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each first order is worth after its refunds and the refunds of those, per currency.

    A first order has no parent in the table. ``refunds`` counts its refunds in
    the currency (null is one of its own) and ``net_total`` adds up all totals, rounded to
    cents. Orders whose parents form a circle are left out."""
    orders = load(spark, tables_dir, TABLE).select("id", "parent_id", "currency", "total").dropDuplicates(["id"])
    parents = orders.select(F.col("id").alias("next"))
    links = orders.where("parent_id != 0").select("id", F.col("parent_id").alias("next")).join(parents, "next", "left_semi")
    links = links.select("id", "next")
    refunds = orders.join(chain_ends(links), "id").select(F.col("end").alias("order_id"), "currency", "total", F.lit(1).alias("refund"))
    firsts = orders.join(links, "id", "left_anti").select(F.col("id").alias("order_id"), "currency", "total", F.lit(0).alias("refund"))
    return firsts.unionByName(refunds).groupBy("order_id", "currency").agg(
        F.sum("refund").alias("refunds"), F.round(F.sum("total"), 2).alias("net_total"))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
PENDING_ORDERS_REFERENCE_SQL = "SELECT * FROM shop_orders WHERE status = 'pending'"
ORDERS_TOTAL_ABOVE_40_REFERENCE_SQL = "SELECT * FROM shop_orders WHERE total > 40"
PENDING_ABOVE_40_REFERENCE_SQL = "SELECT * FROM shop_orders WHERE status = 'pending' AND total > 40"
NUMBER_PLUS_ONE_REFERENCE_SQL = "SELECT id, number, number + 1 AS next_number FROM shop_orders"
FIRST_20_ORDERS_REFERENCE_SQL = "SELECT * FROM shop_orders ORDER BY id LIMIT 20"
STATUS_STAGE_REFERENCE_SQL = """
SELECT o.id, o.status, CAST(s.stage AS INTEGER) AS stage
FROM shop_orders o
JOIN (VALUES ('pending', 1), ('processing', 2), ('on-hold', 3), ('completed', 4),
             ('cancelled', 5), ('refunded', 6), ('failed', 7), (NULL, 0)) AS s(status, stage)
  ON o.status = s.status
"""
ORDER_TOTALS_REFERENCE_SQL = """
WITH RECURSIVE o AS (SELECT DISTINCT ON (id) id, parent_id, currency, total FROM shop_orders),
chain AS (
  SELECT id AS order_id, id FROM o WHERE parent_id = 0 OR parent_id NOT IN (SELECT id FROM o)
  UNION ALL SELECT order_id, o.id FROM chain JOIN o ON o.parent_id = chain.id AND o.parent_id <> 0)
SELECT order_id, currency, count(*) FILTER (WHERE id <> order_id) AS refunds, round(sum(total), 2) AS net_total
FROM chain JOIN o USING (id) GROUP BY order_id, currency
"""
