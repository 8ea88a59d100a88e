"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` sends every row to one task, and
``monotonically_increasing_id()`` is neither dense nor stable. Instead:

1. range-partition the rows on the ordering columns and sort each partition;
2. checkpoint, which pins the sampled range bounds and the partition contents,
   so a retried or lost task recomputes the same rows in the same order;
3. count the rows of each partition (one small aggregate, one row per
   partition; this job also writes the checkpoint), and turn the counts into
   starting offsets;
4. number the rows inside each partition and add the partition's offset.

Step 4 reads a row's position inside its partition from
``monotonically_increasing_id() - (partition << 33)``, which is exact because
it is evaluated directly over the checkpointed, sorted partitions. The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir


def assign_keys(
    df: DataFrame,
    order_by: list[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
    range_by: list[str] | None = None,
) -> DataFrame:
    """Add ``key`` = start + the number of rows that sort before the row.

    ``order_by`` must identify rows uniquely for the keys to be deterministic;
    the result does not depend on how the input is partitioned.
    """
    return assign_keys_counted(df, order_by, key, start, partitions, range_by)[0]


def assign_keys_counted(
    df: DataFrame,
    order_by: list[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
    range_by: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """``assign_keys`` and the number of rows keyed.

    Without ``partitions``, adaptive execution merges small neighbouring
    ranges, so a small table ends up in few partitions at any shuffle setting.
    ``range_by``, the first columns of ``order_by`` or all, leaves long values
    that only break ties out of the sampled range bounds.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    bounds = range_by or order_by
    ranged = df.repartitionByRange(partitions, *bounds) if partitions else df.repartitionByRange(*bounds)
    ordered = ranged.sortWithinPartitions(*order_by).checkpoint(eager=False)
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_key_part"),
    ).withColumn(
        "_key_pos",
        F.monotonically_increasing_id() - F.col("_key_part").cast("long") * F.lit(1 << 33),
    )
    counts = sorted(
        (r["_key_part"], r["rows"])
        for r in ordered.groupBy(F.spark_partition_id().alias("_key_part"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    offsets, running = [], start
    for part, rows in counts:
        offsets.append((part, running))
        running += rows
    offsets_df = spark.createDataFrame(offsets, "_key_part int, _key_offset long")
    keyed = (
        placed.join(F.broadcast(offsets_df), "_key_part", "inner")
        .withColumn(key, F.col("_key_offset") + F.col("_key_pos"))
        .drop("_key_part", "_key_pos", "_key_offset")
    )
    return keyed, running - start
