"""Table snapshots with a manifest, and restores verified against it.

A snapshot copies each table in full into a new folder
(``snapshot-<yyyyMMdd>-<stamp>``), never over an earlier one, and writes its
manifest last: one row per table with the row count and a content
fingerprint. The fingerprint of a table is computed while it is copied, in
the same pass, from two independent 64-bit hashes per row summed over all
rows as exact decimals. A sum does not depend on row order or partitioning,
and repeats add up, so it fingerprints the multiset of rows. Each row's hash
covers its values and a mask of which columns are NULL, since Spark's hash
functions skip NULL arguments and would otherwise confuse NULL positions.

A restore first verifies every table of the snapshot against the manifest,
and only then copies the tables to the new location; on any mismatch it
writes nothing and reports which tables differ.

Two snapshots are compared from the top down. Tables with equal fingerprints
are equal. Of the others, the pass that verifies them also gives fingerprints
of ranges of ids, and only rows of ranges that differ are compared.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir
from clinic_warehouse.sources.store import Files, new_stamp

# Hashes are added in parts of so many bits; a sum of them fits a long for 2 to the power of 41 rows.
PART_BITS = 22
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, content_hash string"


def _row_hashes(df: DataFrame) -> tuple[Column, Column]:
    cols = [F.col(f"`{c}`") for c in df.columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(*cols, mask), F.xxhash64(F.lit("second hash"), *cols, mask)


def _exact_sum(hashes: Column) -> Column:
    """The sum of 64-bit numbers as a decimal.

    Each number is added in three parts, as plain longs, which is several times
    faster than adding decimals. The parts are put together once, at the end.
    """
    low = F.lit((1 << PART_BITS) - 1)
    parts = [F.shiftright(hashes, 2 * PART_BITS), F.shiftright(hashes, PART_BITS).bitwiseAND(low), hashes.bitwiseAND(low)]
    high, middle, rest = (F.coalesce(F.sum(part), F.lit(0)).cast("decimal(19,0)") for part in parts)
    whole = high * F.lit(Decimal(1 << 2 * PART_BITS)) + middle * F.lit(Decimal(1 << PART_BITS)) + rest
    return whole.cast("decimal(30,0)")


def fingerprint_columns(df: DataFrame) -> list[Column]:
    """Aggregates giving (rows, hash sum 1, hash sum 2) of a table."""
    h1, h2 = _row_hashes(df)
    return [F.count(F.lit(1)).alias("rows"), _exact_sum(h1).alias("h1"), _exact_sum(h2).alias("h2")]


def content_hash(h1, h2) -> str:
    return f"{int(h1):x}-{int(h2):x}"


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and content fingerprint of a table, in one aggregate."""
    r = df.agg(*fingerprint_columns(df)).first()
    return int(r["rows"]), content_hash(r["h1"], r["h2"])


def copy_with_fingerprint(df: DataFrame, path: str, name: str) -> tuple[int, str]:
    """Write ``df`` to ``path`` and fingerprint it in the same pass."""
    obs = Observation(f"fingerprint_{name}_{new_stamp()}")
    df.observe(obs, *fingerprint_columns(df)).write.parquet(path)
    m = obs.get
    return int(m["rows"]), content_hash(m["h1"], m["h2"])


def _parallel(fns, workers: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(fns)))) as pool:
        return [f.result() for f in [pool.submit(fn) for fn in fns]]


def snapshot_tables(
    spark: SparkSession, tables: dict[str, DataFrame], dest_root: str, day: dt.date | None = None
) -> tuple[str, DataFrame]:
    """Copy every table into a new snapshot folder; return (folder, manifest)."""
    day = day or dt.date.today()
    folder = f"{dest_root.rstrip('/')}/snapshot-{day:%Y%m%d}-{new_stamp()}"
    names = sorted(tables)
    results = _parallel(
        [lambda n=n: copy_with_fingerprint(tables[n], f"{folder}/{n}", n) for n in names]
    )
    rows = [(n, r[0], r[1]) for n, r in zip(names, results)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    return folder, spark.read.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, snapshot: str) -> list:
    return spark.read.parquet(f"{snapshot.rstrip('/')}/{MANIFEST}").collect()


REPORT_SCHEMA = "table_name string, manifest_rows bigint, restored_rows bigint, matches boolean"


def restore_tables(spark: SparkSession, snapshot: str, target: str) -> DataFrame:
    """Restore every table named in the manifest to ``target``, verified first.

    Returns one row per manifest table. ``target`` must be a new location; it
    is written only when every table matches its manifest row, and what the
    report holds is then read back from it.
    """
    files = Files(spark)
    if files.exists(target):
        raise ValueError(f"restore target {target} already exists")
    manifest = read_manifest(spark, snapshot)
    base = snapshot.rstrip("/")

    def check(m):
        return fingerprint(spark.read.parquet(f"{base}/{m.table_name}")) if files.exists(
            f"{base}/{m.table_name}"
        ) else (None, None)

    checked = _parallel([lambda m=m: check(m) for m in manifest])
    intact = all(c == (m.row_count, m.content_hash) for c, m in zip(checked, manifest))
    if not intact:
        rows = [
            (m.table_name, m.row_count, c[0], c == (m.row_count, m.content_hash))
            for m, c in zip(manifest, checked)
        ]
        return spark.createDataFrame(rows, REPORT_SCHEMA)

    def copy(m):
        restored = f"{target}/{m.table_name}"
        spark.read.parquet(f"{base}/{m.table_name}").write.parquet(restored)
        return fingerprint(spark.read.parquet(restored))

    copied = _parallel([lambda m=m: copy(m) for m in manifest])
    rows = [
        (m.table_name, m.row_count, c[0], c == (m.row_count, m.content_hash))
        for m, c in zip(manifest, copied)
    ]
    if not all(r[3] for r in rows):
        files.delete_own(target)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# Ids in a range that is fingerprinted by itself: 2 to this power.
RANGE_BITS = 14
DIFFERENCES_SCHEMA = "table_name string, id bigint, change string, changed_columns array<string>"


def _range_fingerprints(spark: SparkSession, snapshot: str, entry) -> DataFrame:
    """Fingerprints by range of ids of one snapshot table, checked against the manifest ``entry``."""
    rows = spark.read.parquet(f"{snapshot}/{entry.table_name}")
    ids = F.shiftright(F.col(rows.columns[0]).cast("long"), RANGE_BITS).alias("ids")
    ranges = rows.groupBy(ids).agg(*fingerprint_columns(rows)).checkpoint()
    total = ranges.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "h1", "h2")]).first()
    if (total["rows"], content_hash(total["h1"], total["h2"])) != (entry.row_count, entry.content_hash):
        raise ValueError(f"{entry.table_name} in {snapshot} does not match the manifest")
    return ranges


def _changed_rows(old: DataFrame, new: DataFrame, ranges: DataFrame, table: str) -> DataFrame:
    """Rows that differ within ``ranges`` of ids."""
    key, columns = old.columns[0], old.columns
    # The outermost ids let the scan skip files and row groups without changes.
    ends = ranges.agg(F.min("ids"), F.max("ids")).first()

    def side(rows: DataFrame, name: str) -> DataFrame:
        if ends[0] is not None:
            rows = rows.filter(F.col(key).between(ends[0] << RANGE_BITS, ((ends[1] + 1) << RANGE_BITS) - 1))
        in_range = rows.withColumn("_ids", F.shiftright(F.col(key).cast("long"), RANGE_BITS))
        return in_range.join(ranges, F.col("_ids") == F.col("ids"), "left_semi").select(
            F.col(key).cast("long").alias("id"), F.struct(*[F.col(c) for c in columns]).alias(name)
        )

    both = side(old, "old").join(side(new, "new"), "id", "full")
    gone, come = F.col("new").isNull(), F.col("old").isNull()
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    changed = F.when(gone | come, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return both.select(
        F.lit(table).alias("table_name"),
        "id",
        F.when(gone, "removed").when(come, "added").otherwise("changed").alias("change"),
        changed.alias("changed_columns"),
    ).filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def compare_snapshots(spark: SparkSession, older: str, newer: str) -> DataFrame:
    """Rows added, removed or changed between two snapshots, by table and id (the first column, unique).

    Both snapshots are verified first. Values are compared exactly; NULL equals
    only NULL. Where rows lie within a snapshot does not matter.
    """
    ensure_checkpoint_dir(spark)
    entries = [{entry.table_name: entry for entry in read_manifest(spark, snapshot)} for snapshot in (older, newer)]
    if entries[0].keys() != entries[1].keys():
        raise ValueError("the snapshots do not hold the same tables")

    def compare(table: str) -> DataFrame | None:
        before, after = (_range_fingerprints(spark, s, e[table]) for s, e in zip((older, newer), entries))
        if entries[0][table][1:] == entries[1][table][1:]:
            return None
        # A range that is equal in both stands there twice; the others are left.
        ranges = before.unionByName(after).groupBy(*before.columns).count().filter("count = 1").select("ids").distinct().checkpoint()
        return _changed_rows(*[spark.read.parquet(f"{s}/{table}") for s in (older, newer)], ranges, table)

    found = _parallel([lambda t=table: compare(t) for table in sorted(entries[0])])
    return reduce(DataFrame.unionByName, filter(None, found), spark.createDataFrame([], DIFFERENCES_SCHEMA))
