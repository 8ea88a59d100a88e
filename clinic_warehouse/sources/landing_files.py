"""Landed visit files on disk, read into landing-zone lines.

A landing folder holds ``<gateway>/<Site>/<yyyyMMdd>Visits.csv`` files, at any
depth. They become one row per line, as the landing-zone operators expect:
``file_name`` (the path below the folder), ``line_no`` (1 is the header),
``line`` (as written, byte-order mark and carriage return kept) and ``landed_at`` (the
file's modification time). Only a newline ends a line. The operators in
``operators.landing`` then bind fields by each site's layout.

A file may have any size. Spark splits a large one into blocks that several
tasks read, and no task knows how many lines stand before its block. So lines
are numbered within their block first; the blocks' line counts, one row a
block, add up to the number of the first line of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir

FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*Visits.csv"}


def path_below(spark: SparkSession, folder: str, path: Column) -> Column:
    """The part of a file's ``path`` below ``folder``.

    ``path`` is a URI, in which special characters are escaped; a plus sign is not one.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    without_host = F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substr(F.url_decode(F.replace(without_host, F.lit("+"), F.lit("%2B"))), F.lit(len(root) + 2))


def read_landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every visit file below ``landing_root`` as lines; Spark skips empty files.

    Spark's reader drops a byte-order mark. A file that is longer than its
    lines by more than a last newline had one, and gets it back.
    """
    ensure_checkpoint_dir(spark)
    # Pinned, since a second scan could cut the files into other blocks.
    rows = (
        spark.read.options(**FILES)
        .text(landing_root, lineSep="\n")
        .select(
            path_below(spark, landing_root, F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )
        .checkpoint()
    )
    blocks = rows.groupBy("file_name", "size", "block").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    file = Window.partitionBy("file_name")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file_name",
        "block",
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"),
        (F.col("size") - F.sum("bytes").over(file) > 0).alias("marked"),
    )
    number = (F.col("offset") + F.col("row")).cast("int")
    line = F.when(F.col("marked") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return rows.join(starts, ["file_name", "block"]).select(
        "file_name", number.alias("line_no"), line.alias("line"), "landed_at"
    )


def landed_files_stream(spark: SparkSession, landing_root: str, files_per_trigger: int = 100) -> DataFrame:
    """Files arriving below ``landing_root`` as a stream of lines, oldest files first.

    Each file is read whole inside one micro-batch, so a landing's lines always
    arrive together; files that do not fit in a task's memory need
    ``read_landed_files``.
    """
    files = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).options(**FILES).text(landing_root, wholetext=True)
    # A final newline ends the last line; it does not start an empty one.
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return files.select(
        path_below(spark, landing_root, F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.posexplode(lines).alias("place", "line"),
    ).select("file_name", (F.col("place") + 1).cast("int").alias("line_no"), "line", "landed_at")
