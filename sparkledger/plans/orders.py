"""Monthly order CSV files: typed loading with quarantine, lenient price averages, stacked
monthly revenue, and CSV round trips of the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators import stats
from sparkledger.operators.reshape import stack_series
from sparkledger.schemas import ORDER_LINES, ORDER_LINES_TEXT
from sparkledger.session import materialize, read_table, scratch_path
from sparkledger.sources import files

ORDER_LINES_TABLE = "shop_order_lines"
TEXT_COLUMNS = ORDER_LINES_TEXT.fieldNames()


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_LINES_TABLE, ORDER_LINES_TEXT)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Drop repeated header lines and blank lines, then type the rest.

    Adds the typed columns and a ``reason`` that is NULL for a loadable line. Exact copies
    stay as separate lines.
    """
    body = lines.where(~F.coalesce(F.col("order_id") == "Order ID", F.lit(False)))
    body = body.where(F.col("order_id").isNotNull() | F.col("product").isNotNull())
    price_text = F.trim(F.col("price_each"))
    digits = r"\A[0-9]+\z"
    order_id = F.when(F.col("order_id").rlike(digits), F.col("order_id").try_cast("bigint"))
    quantity = F.when(F.col("quantity_ordered").rlike(digits), F.col("quantity_ordered").try_cast("int"))
    price = F.when(price_text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), price_text.try_cast("decimal(10,2)"))
    ordered = F.try_to_timestamp(F.col("order_date"), F.lit("MM/dd/yy HH:mm"))
    typed = body.withColumns({"_id": order_id, "_q": quantity, "_p": price, "_d": ordered}).withColumn("_total", (F.col("_q") * F.col("_p")).try_cast("decimal(12,2)"))
    reason = (
        F.when(F.col("_id").isNull(), F.lit("bad order_id"))
        .when(F.col("_q").isNull(), F.lit("bad quantity_ordered"))
        .when(F.col("_p").isNull(), F.lit("bad price_each"))
        .when(F.col("_d").isNull(), F.lit("bad order_date"))
        .when(F.col("_total").isNull(), F.lit("total_price out of range"))
    )
    return typed.withColumn("reason", reason)


def load_order_lines(lines: DataFrame, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Loaded lines with ``total_price`` = quantity x price (exact). When paths are given, the
    loaded lines are appended to ``target`` and the rejected ones written to ``quarantine``."""
    parsed = parse_order_lines(lines)
    if target is not None or quarantine is not None:
        parsed = materialize(parsed)
    loaded = parsed.where(F.col("reason").isNull()).select(
        F.col("_id").alias("order_id"), "product", F.col("_q").alias("quantity_ordered"),
        F.col("_p").alias("price_each"), F.col("_d").alias("order_date"), "purchase_address", "source_file",
        F.col("_total").alias("total_price"),
    )
    if quarantine is not None:
        parsed.where(F.col("reason").isNotNull()).select(*TEXT_COLUMNS, "reason").write.mode("append").parquet(quarantine)
    if target is not None:
        loaded.write.mode("append").parquet(target)
        return lines.sparkSession.read.schema(ORDER_LINES).parquet(target)
    return loaded


def run_load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "orders")
    return load_order_lines(read_order_lines(spark, folder), f"{root}/orders", f"{root}/_quarantine/orders")


def lenient_price_average(lines: DataFrame) -> DataFrame:
    rows = lines.where(F.col("product").isNotNull() & F.col("price_each").isNotNull())
    return stats.lenient_average(rows, ["product"], "price_each")


def run_lenient_price_average(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_price_average(read_order_lines(spark, folder))


def monthly_product_revenue_stacked(loaded: DataFrame) -> DataFrame:
    """Revenue per (calendar month, product) with stacked-layer edges, products ascending."""
    per = loaded.groupBy(F.month("order_date").alias("month"), "product").agg(
        F.sum("total_price").cast("decimal(18,2)").alias("revenue")
    )
    out = stack_series(per, "month", "product", "revenue")
    return out.select(
        "month", "product", "revenue", F.col("lower_edge").cast("decimal(18,2)").alias("lower_edge"),
        F.col("upper_edge").cast("decimal(18,2)").alias("upper_edge"),
    )


def run_monthly_product_revenue_stacked(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_product_revenue_stacked(load_order_lines(read_order_lines(spark, folder)))


def order_lines_csv_round_trip(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines as CSV with a header, one file per source file, and read all back."""
    files.write_csv(lines, folder, one_file_per="source_file")
    return files.read_csv(lines.sparkSession, [folder], schema=ORDER_LINES_TEXT, header=True, recursive=True)


def run_order_lines_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines_csv_round_trip(read_order_lines(spark, folder), scratch_path(spark, "order-csv"))


def products_bought_together(loaded: DataFrame) -> DataFrame:
    """For pairs of products: the orders that hold both, and how far that exceeds chance (lift)."""
    items = loaded.where(F.col("product").isNotNull()).select("order_id", "product").distinct()
    per_product = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = items.select(F.count_distinct("order_id")).scalar()
    # An order holds few products, so its pairs are few; orders with one product have none.
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_list("product")).alias("items")).where(F.size("items") > 1)
    firsts = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a, b = (per_product.select(F.col("product").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    joined = together.join(a, "product_a").join(b, "product_b")
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(load_order_lines(read_order_lines(spark, folder)))
