"""Card-account warehouse: clean the customer, branch and transaction feeds, keep one row per
key, quarantine what cannot be loaded, and merge into keyed Parquet tables.

The keyed derivations are single shuffles on the key with partial aggregation:

- ``loaded_transactions``: per transaction_id the smallest and largest row hashes; equal means
  every delivery agrees (copies collapse), different means a correction nothing can order,
  and the id is quarantined whole.
- ``current_customers``: per ssn the row with the latest ``last_updated`` instant.

A single card holder with a tenth of all rows is harmless here: the transaction key is the
transaction id, and per-customer work elsewhere is aggregated map-side first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.text import format_phone, row_hash, title_case
from sparkledger.operators import maintain
from sparkledger.operators.erasure import blank_erased, erased_keys, without_erased
from sparkledger.schemas import (
    BRANCH,
    BRANCH_FEED,
    CUSTOMER,
    CUSTOMER_FEED,
    TRANSACTION,
    TRANSACTION_FEED,
    TableSpec,
)
from sparkledger.session import materialize, read_table

CUSTOMER_FEED_TABLE = "card_customer_feed"
BRANCH_FEED_TABLE = "card_branch_feed"
TRANSACTION_FEED_TABLE = "card_txn_feed"


# Feeds -------------------------------------------------------------------------------------


def read_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_FEED_TABLE, CUSTOMER_FEED)


def read_branch_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRANCH_FEED_TABLE, BRANCH_FEED)


def read_transaction_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRANSACTION_FEED_TABLE, TRANSACTION_FEED)


# Cleaning ----------------------------------------------------------------------------------


def clean_customers(raw: DataFrame) -> DataFrame:
    """Title-case first and last names, lower-case the middle name, join street and apartment
    into ``address`` (NULL parts skipped) and format the phone. Nothing is dropped or trimmed."""
    out = raw.withColumns(
        {
            "first_name": title_case("first_name"),
            "middle_name": F.lower("middle_name"),
            "last_name": title_case("last_name"),
            "address": F.concat_ws(",", "street_name", "apt_no"),
            "cust_phone": format_phone("cust_phone"),
        }
    )
    return out.select(*CUSTOMER.schema.fieldNames())


def clean_branches(raw: DataFrame) -> DataFrame:
    """Format the branch phone and default a missing ZIP to '99999' (other ZIPs kept as given)."""
    return raw.withColumns(
        {"branch_phone": format_phone("branch_phone"), "branch_zip": F.coalesce("branch_zip", F.lit("99999"))}
    ).select(*BRANCH.schema.fieldNames())


def date_key(year: Column, month: Column, day: Column) -> Column:
    """Zero-padded YYYYMMDD text; NULL when any part is NULL; impossible dates kept as given."""
    return F.when(
        year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.format_string("%04d%02d%02d", year, month, day),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Add the ``timeid`` date key to every transaction; all other columns are unchanged."""
    return raw.withColumn("timeid", date_key(F.col("year"), F.col("month"), F.col("day"))).select(
        *TRANSACTION.schema.fieldNames()
    )


# Keyed derivations -------------------------------------------------------------------------


def _length_reason(spec: TableSpec) -> Column:
    too_long = maintain.over_length(spec)
    return F.when(F.size(too_long) > 0, F.concat(F.lit("too long: "), F.array_join(too_long, ",")))


def grouped_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id with ``input_rows`` and what speaks against loading it.

    ``agreed`` tells that all its rows are copies: two hashes of the whole row are the same in all. Then
    the least value of a column is its value. Each column is an aggregate of its own, so queries shuffle
    only those they use.
    """
    cleaned, cols = clean_transactions(raw), TRANSACTION.schema.fieldNames()
    marked = cleaned.withColumns(
        {
            "_h1": row_hash(1, cols), "_h2": row_hash(2, cols),
            "_dateless": F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull(),
            "_long": F.size(maintain.over_length(TRANSACTION)) > 0,
        }
    )
    ends = [f(h).alias(f"{h}_{f.__name__}") for h in ("_h1", "_h2") for f in (F.min, F.max)]
    per_id = marked.groupBy("transaction_id").agg(
        *[F.min(c).alias(c) for c in cols if c != "transaction_id"], *ends, F.count(F.lit(1)).alias("input_rows"),
        F.max("_dateless").alias("dateless"), F.max("_long").alias("over_long"),
    )
    agreed = (F.col("_h1_min") == F.col("_h1_max")) & (F.col("_h2_min") == F.col("_h2_max"))
    return per_id.withColumn("agreed", agreed).select(*cols, "input_rows", "agreed", "dateless", "over_long")


def transaction_status(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: its agreed row, ``input_rows`` and a quarantine ``reason``.

    ``reason`` is NULL for a loadable transaction; otherwise it names why the id is held back:
    rows that still differ after copies collapse, a missing date part, or an over-long value.
    """
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
        .when(~F.col("agreed"), F.lit("conflicting rows for transaction_id"))
        .when(F.col("dateless"), F.lit("missing date part"))
        .otherwise(_length_reason(TRANSACTION))
    )
    return grouped_transactions(raw).withColumn("reason", reason).drop("agreed", "dateless", "over_long")


def loaded_transactions(raw: DataFrame) -> DataFrame:
    """The transactions a warehouse load keeps: copies once, conflicting ids and rows with a
    NULL date part (or an over-long value) left out, with the ``timeid`` key added."""
    usable = grouped_transactions(raw).where("transaction_id is not null and agreed and not dateless and not over_long")
    return usable.select(*TRANSACTION.schema.fieldNames())


def _latest_by_update(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the row with the latest ``last_updated`` instant (ISO text with its offset);
    the text itself and then the whole row break ties so the choice never depends on order."""
    packed = F.struct(
        F.try_to_timestamp(F.col("last_updated")).alias("_instant"),
        F.col("last_updated").alias("_text"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    # The key comes from the grouping column itself, so a filter on it is pushed below the
    # aggregate into the scan.
    return rows.groupBy(key).agg(F.max(packed).alias("_w"), F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows", *[F.col(key) if c == key else F.col(f"_w._row.{c}").alias(c) for c in cols]
    )


def customer_status(raw: DataFrame) -> DataFrame:
    """Per ssn: the cleaned row with the latest update, ``input_rows`` and a quarantine ``reason``."""
    cols = CUSTOMER.schema.fieldNames()
    latest = _latest_by_update(clean_customers(raw), "ssn", cols)
    reason = F.when(F.col("ssn").isNull(), F.lit("missing ssn")).otherwise(_length_reason(CUSTOMER))
    return latest.withColumn("reason", reason)


def current_customers(raw: DataFrame) -> DataFrame:
    """Warehouse customers: per ssn the latest delivery, cleaned; over-long rows held back."""
    return customer_status(raw).where(F.col("reason").isNull()).select(*CUSTOMER.schema.fieldNames())


def branch_status(raw: DataFrame) -> DataFrame:
    """Per branch_code: the cleaned row with the latest update, ``input_rows`` and a ``reason``."""
    cols = BRANCH.schema.fieldNames()
    latest = _latest_by_update(clean_branches(raw), "branch_code", cols)
    reason = F.when(F.col("branch_code").isNull(), F.lit("missing branch_code")).otherwise(_length_reason(BRANCH))
    return latest.withColumn("reason", reason)


def current_branches(raw: DataFrame) -> DataFrame:
    return branch_status(raw).where(F.col("reason").isNull()).select(*BRANCH.schema.fieldNames())


# Warehouse load ----------------------------------------------------------------------------


WAREHOUSE_SPECS = (CUSTOMER, BRANCH, TRANSACTION)

#: Columns of a transaction that tell whose it is.
PERSONAL = ("cust_ssn", "credit_card_no")


def warehouse_paths(root: str) -> dict[str, str]:
    return {spec.name: f"{root.rstrip('/')}/{spec.name}" for spec in (CUSTOMER, BRANCH, TRANSACTION)}


def create_warehouse(spark: SparkSession, root: str) -> None:
    """Create the customer, branch and transaction tables under ``root`` if missing."""
    for spec in (CUSTOMER, BRANCH, TRANSACTION):
        maintain.create_table(spark, warehouse_paths(root)[spec.name], spec)


def _insert_new(spark: SparkSession, path: str, spec: TableSpec, incoming: DataFrame, skip_empty: bool = True) -> None:
    """Append rows whose key is not yet in the table; an existing row always wins.

    With ``skip_empty`` an extra check avoids writing an empty file when nothing is new
    (reruns); without it the append runs directly.
    """
    current = maintain.read_table(spark, path, spec)
    key = list(spec.key)
    new_rows = incoming.select(*spec.schema.fieldNames()).join(current.select(*key), key, "left_anti")
    if not skip_empty or not new_rows.isEmpty():
        maintain.write_table(new_rows, path, spec, "append")


def _quarantine(cleaned: DataFrame, status: DataFrame, key: str, path: str) -> None:
    """Store every version of the rejected rows, with ``input_rows`` copies each and the reason."""
    held = status.where(F.col("reason").isNotNull()).select(F.col(key).alias("_key"), "reason")
    rows = cleaned.join(held, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("input_rows")).write.mode("overwrite").parquet(path)


def load_card_warehouse(
    spark: SparkSession,
    customer_feed: DataFrame,
    branch_feed: DataFrame,
    transaction_feed: DataFrame,
    root: str,
) -> DataFrame:
    """Create the tables if missing, clean and key the three feeds, quarantine rejected rows
    with a reason under ``<root>/_quarantine``, and merge: customers and branches by latest
    update, transactions insert-only by id. A rerun on the same feeds writes nothing.
    Customers who were erased from this warehouse stay out: only their transactions are kept,
    without card and ssn.

    Returns one row per table: ``rows_read``, ``rows_loaded`` (rows in the table afterwards)
    and ``rows_quarantined`` (input rows held back).
    """
    create_warehouse(spark, root)
    paths = warehouse_paths(root)
    erased = erased_keys(spark, root)
    plans = [
        (CUSTOMER, without_erased(clean_customers(customer_feed), "ssn", erased), customer_status(customer_feed), maintain.append_newer),
        (BRANCH, clean_branches(branch_feed), branch_status(branch_feed), maintain.append_newer),
        (TRANSACTION, without_erased(clean_transactions(transaction_feed), "cust_ssn", erased), transaction_status(transaction_feed), _insert_new),
    ]

    def load_one(spec: TableSpec, cleaned: DataFrame, status: DataFrame, merge) -> tuple[str, int, int, int]:
        # The keyed status is read three times (quarantine, merge, counts): compute it once.
        status = materialize(status)
        _quarantine(cleaned, status, spec.key[0], f"{root.rstrip('/')}/_quarantine/{spec.name}")
        accepted = status.where(F.col("reason").isNull())
        if spec is CUSTOMER:
            accepted = without_erased(accepted, "ssn", erased)
        elif spec is TRANSACTION:
            accepted = blank_erased(accepted, "cust_ssn", PERSONAL, erased)
        merge(spark, paths[spec.name], spec, accepted)
        counts = status.agg(
            F.sum("input_rows").alias("rows_read"),
            F.sum(F.when(F.col("reason").isNotNull(), F.col("input_rows")).otherwise(0)).alias("rows_quarantined"),
        ).first()
        loaded = maintain.read_table(spark, paths[spec.name], spec).count()
        return spec.name, int(counts["rows_read"] or 0), loaded, int(counts["rows_quarantined"] or 0)

    # The three tables are independent, so their jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        report = [f.result() for f in [pool.submit(load_one, *p) for p in plans]]
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )


def run_load_card_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the three card feeds of ``folder`` into a warehouse at ``root`` (a new shared
    scratch folder when not given)."""
    from sparkledger.session import scratch_path

    root = root or scratch_path(spark, "card-warehouse")
    return load_card_warehouse(
        spark, read_customer_feed(spark, folder), read_branch_feed(spark, folder),
        read_transaction_feed(spark, folder), root,
    )


# Incremental monthly load ------------------------------------------------------------------

PROGRESS_SCHEMA = "year int, month int"


def finished_months(spark: SparkSession, progress_path: str, year: int) -> set[int]:
    """Months already recorded as finished (at most one row per batch)."""
    from sparkledger.session import path_exists
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(PROGRESS_SCHEMA)
    if not path_exists(spark, progress_path, schema):
        return set()
    rows = spark.read.schema(schema).parquet(progress_path).where(F.col("year") == year).select("month").distinct()
    return {r["month"] for r in rows.collect()}


def incremental_transaction_load(
    spark: SparkSession,
    transaction_feed: DataFrame,
    root: str,
    year: int = 2018,
    months: range = range(1, 13),
    stop_after: int | None = None,
) -> DataFrame:
    """Load the transaction feed one month at a time, recording each finished month.

    Copies count once and an id whose rows differ anywhere in the feed is rejected whole, as
    in the full warehouse load: a correction that moves an id to another month must not let
    the earlier month load the old version. The agreement check therefore runs once over the
    whole feed (one keyed shuffle) and its rows for ``year`` are staged by month in a new
    folder below the shared checkpoint folder; each batch then reads only its month's folder
    and inserts only ids not yet in the table. After the append, the month is recorded under
    ``<root>/_progress``; a restart skips recorded months. A stop between the append and the
    record makes the restart repeat that month, which then adds nothing because every id is
    already present. ``stop_after`` ends the run after that month (used to exercise restarts).
    Returns the transaction table.
    """
    from sparkledger.session import scratch_path

    paths = warehouse_paths(root)
    maintain.create_table(spark, paths["transaction"], TRANSACTION)
    progress_path = f"{root.rstrip('/')}/_progress/transaction"
    done = finished_months(spark, progress_path, year)
    if all(month in done for month in months):
        return maintain.read_table(spark, paths["transaction"], TRANSACTION)
    staged_path = scratch_path(spark, "txn-batches")
    loaded = loaded_transactions(transaction_feed).where(F.col("year") == year)
    loaded = blank_erased(loaded, "cust_ssn", PERSONAL, erased_keys(spark, root))
    maintain.write_table(loaded, staged_path, TRANSACTION, "error")
    staged = maintain.read_table(spark, staged_path, TRANSACTION)

    def record(month: int) -> None:
        spark.createDataFrame([(year, month)], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)

    # A month's progress row is written only after its rows are committed; writing it in the
    # background lets the next month start meanwhile. A stop before the row lands repeats
    # that month on restart, which adds nothing.
    with ThreadPoolExecutor(max_workers=1) as recorder:
        pending = []
        for month in months:
            if month in done:
                continue
            batch = staged.where(F.col("month") == month)
            _insert_new(spark, paths["transaction"], TRANSACTION, batch, skip_empty=False)
            pending.append(recorder.submit(record, month))
            if stop_after is not None and month == stop_after:
                break
        for future in pending:
            future.result()
    return maintain.read_table(spark, paths["transaction"], TRANSACTION)


def run_incremental_txn_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from sparkledger.session import scratch_path

    root = root or scratch_path(spark, "txn-incremental")
    return incremental_transaction_load(spark, read_transaction_feed(spark, folder), root)
