"""Keyed-table maintenance on immutable files: create, check, insert, upsert, patch, update.

Parquet files cannot be updated in place, so every merge computes the table's next state as a
DataFrame. Merges only append: new keys, or newer versions of known ones, of which reads take the
newest. No stored file is replaced, so a failed write loses nothing, and rerunning a load on the
same input writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.nested import object_keys
from sparkledger.functions.text import strip_whitespace
from sparkledger.schemas import TableSpec
from sparkledger.session import materialize, path_exists


# Tables ------------------------------------------------------------------------------------


def create_table(spark: SparkSession, path: str, spec: TableSpec) -> bool:
    """Create an empty table with the spec's schema at ``path`` unless one exists there.

    Returns True when the table was created.
    """
    if path_exists(spark, path, spec.schema):
        return False
    write_table(spark.createDataFrame([], spec.schema), path, spec, "ignore")
    return True


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The table at ``path`` in the spec's column order (partition columns included).

    Tables that store versions of rows show the newest of each key.
    """
    rows = spark.read.schema(spec.schema).parquet(path).select(*spec.schema.fieldNames())
    return newest_rows(rows, spec) if spec.newest else rows


def write_table(df: DataFrame, path: str, spec: TableSpec, mode: str) -> None:
    """Write rows in the spec's layout, partitioned by its partition columns."""
    writer = df.select(*spec.schema.fieldNames()).write.mode(mode)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(path)


def version_of(spec: TableSpec) -> Column:
    """What orders the versions of a row; the whole row breaks ties, so the order never depends on files."""
    places = [F.expr(e).alias(f"_v{i}") for i, e in enumerate(spec.newest)]
    return F.struct(*places, F.struct(*spec.schema.fieldNames()).alias("_row"))


def newest_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest version of each key."""
    cols = spec.schema.fieldNames()
    newest = rows.groupBy(*spec.key).agg(F.max(version_of(spec)).alias("_w"))
    # Key columns are the grouping columns, so a filter on them reaches the scan.
    return newest.select(*[F.col(c) if c in spec.key else F.col(f"_w._row.{c}").alias(c) for c in cols])


def append_newer(spark: SparkSession, path: str, spec: TableSpec, rows: DataFrame) -> None:
    """Add the rows that are newer than what the table holds under their key.

    Stored files are never replaced: a write that fails loses nothing, and repeating it adds only what
    is missing. Repeating a finished one writes nothing.
    """
    stored = read_table(spark, path, spec).withColumn("_stored", version_of(spec)).select(*spec.key, "_stored")
    fresh = newest_rows(rows, spec).withColumn("_version", version_of(spec))
    newer = fresh.join(stored, list(spec.key), "left").where("_stored is null or _version > _stored")
    newer = materialize(newer.select(*spec.schema.fieldNames()))
    if not newer.isEmpty():
        write_table(newer, path, spec, "append")


# Constraint checks -------------------------------------------------------------------------


def over_length(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """Names of the columns whose text is longer than its limit, in the spec's order."""
    names = [c for c in spec.limits if columns is None or c in columns]
    return F.array_compact(
        F.array(*[F.when(F.length(F.col(c)) > spec.limits[c], F.lit(c)) for c in names])
    )


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Tag every row with ``key_count`` (rows sharing its key, NULL keys counted together),
    ``over_length`` and ``ok``.

    The key count is a grouped count joined back on the key, so the shuffle carries one row
    per key and partition rather than every row of a large key.
    """
    key = list(spec.key)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("key_count"))
    counts = counts.select(*[F.col(k).alias(f"_k_{k}") for k in key], "key_count")
    same_key = F.lit(True)
    for k in key:
        same_key = same_key & df[k].eqNullSafe(counts[f"_k_{k}"])
    tagged = df.join(counts, same_key, "left").drop(*[f"_k_{k}" for k in key])
    tagged = tagged.withColumn("over_length", over_length(spec, df.columns))
    return tagged.withColumn(
        "ok",
        (F.col("key_count") == 1)
        & (F.size("over_length") == 0)
        & F.greatest(*[F.col(k).isNull() for k in key], F.lit(False)).eqNullSafe(F.lit(False)),
    )


def validate_fields(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row fails, in the given order (empty when none).

    Each rule is a Column that is true when the value is acceptable; NULL counts as failing.
    """
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()])
    )


def require_keys(json_text: Column, keys: Sequence[str], present: Column | None = None) -> tuple[Column, Column]:
    """For JSON text: (is it a JSON object, list of required keys it lacks, in ``keys`` order).

    A key holding null counts as present. Text that is not a JSON object lacks every key.
    ``present`` may pass the already computed ``object_keys`` of the text.
    """
    present = object_keys(json_text) if present is None else present
    is_object = present.isNotNull()
    wanted = F.array(*[F.lit(k) for k in keys])
    missing = F.when(is_object, F.filter(wanted, lambda k: ~F.array_contains(present, k))).otherwise(wanted)
    return is_object, missing


# Merges ------------------------------------------------------------------------------------


def insert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Plain insert: returns (rows to append, conflicting keys).

    A batch is valid when no key occurs twice in it and none already exists in the target;
    the caller appends only when the conflict frame is empty.
    """
    key = list(key)
    dup_in_batch = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    existing = rows.select(*key).join(target.select(*key), key, "left_semi")
    conflicts = dup_in_batch.unionByName(existing).distinct()
    return rows, conflicts


def append_batch(target_path: str, batch: DataFrame, spec: TableSpec) -> bool:
    """Append ``batch`` to the table unless it repeats a key or reuses an existing one.

    Returns True when the batch was applied; a rejected batch changes nothing.
    """
    spark = batch.sparkSession
    target = read_table(spark, target_path, spec)
    rows, conflicts = insert_rows(target, batch.select(*spec.schema.fieldNames()), spec.key)
    if not conflicts.isEmpty():
        return False
    write_table(rows, target_path, spec, "append")
    return True


def first_per_key(rows: DataFrame, key: Sequence[str], seq: str, latest: bool) -> DataFrame:
    """One row per key: the row with the smallest (or greatest) ``seq``.

    A max/min over a struct led by ``seq`` is a partial aggregate, so a key with many rows is
    reduced on the map side before the shuffle.
    """
    key = list(key)
    others = [c for c in rows.columns if c not in key]
    packed = F.struct(F.col(seq).alias("_seq"), *[F.col(c) for c in others])
    agg = F.max(packed) if latest else F.min(packed)
    return rows.groupBy(*key).agg(agg.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in others])


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], seq: str) -> DataFrame:
    """New keys only: per key the earliest row by ``seq``; keys already in the target are skipped.

    Returns the rows to append.
    """
    key = list(key)
    firsts = first_per_key(rows, key, seq, latest=False)
    return firsts.join(target.select(*key), key, "left_anti").select(*target.columns)


def patch_rows(target: DataFrame, patches: DataFrame, key: Sequence[str], editable: Sequence[str], seq: str | None = None) -> DataFrame:
    """Apply keyed patches to editable fields.

    A patch value is stripped of outer white space; a NULL or blank result keeps the old value.
    Several patches for one key work as if applied in the order of ``seq``: each field takes its newest
    value. Without ``seq``, or where it ties, the greatest value wins. Patches for unknown keys change
    nothing and add no row. Other columns are kept.
    """
    key = list(key)
    columns = [c for c in editable if c in patches.columns]
    order = F.col(seq) if seq else F.lit(0)
    values = {c: F.nullif(strip_whitespace(F.col(c)), F.lit("")) for c in columns}
    newest = [F.max(F.when(v.isNotNull(), F.struct(order.alias("seq"), v.alias("value"))))["value"].alias(f"_p_{c}") for c, v in values.items()]
    joined = target.join(patches.groupBy(*key).agg(F.count("*").alias("_patches"), *newest), key, "left")
    return joined.withColumns({c: F.coalesce(f"_p_{c}", c) for c in columns}).select(*target.columns)


def update_by_key(target: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str], seq: str | None = None) -> DataFrame:
    """Overwrite ``columns`` from keyed updates; flag ``matched`` and ``changed``.

    ``changed`` is true when a matched row's new values differ from the old, NULLs comparing
    equal to each other. Of several updates for one key, the one with the greatest ``seq`` counts;
    without ``seq``, or where it ties, the greatest by its values. Updates for unknown keys add no row.
    """
    key = list(key)
    newest = F.max(F.struct((F.col(seq) if seq else F.lit(0)).alias("_seq"), *[F.col(c).alias(f"_u_{c}") for c in columns])).alias("_u")
    u = updates.groupBy(*key).agg(newest).select(*key, "_u.*").withColumn("_matched", F.lit(True))
    joined = target.join(u, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_u_{c}").eqNullSafe(F.col(c))
    new_values = {c: F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c)) for c in columns}
    out = joined.withColumn("changed", matched & differs).withColumn("matched", matched).withColumns(new_values)
    return out.select(*target.columns, "matched", "changed")
