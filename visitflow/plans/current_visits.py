"""A table of current visits that every load of new export files brings up to date.

The table lies in buckets by visit id. A load reads and rewrites only the buckets that its new files
touch, each into a new folder; a small list of buckets and of the files loaded so far, written last,
makes the load valid as a whole. A load that fails leaves the table as it was, and files that were
loaded before are passed over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKETS = 64
COLUMNS = [
    "visit_id", "visitor_id", "visit_start_time", "visit_date", "channel", "revenue", "hits",
    "export_file", "export_row", "exported_at",
]
_ORDER = ["exported_at", "export_file", "export_row"]


def _state(spark: SparkSession, folder: str) -> tuple[int, dict[int, int], DataFrame | None]:
    """The last finished load, the load that wrote each bucket, and the files loaded so far."""
    try:
        loads = spark.read.schema("bucket int, written int, load int").parquet(os.path.join(folder, "buckets"))
    except AnalysisException:
        return 0, {}, None
    last = loads.agg(F.max("load")).first()[0]
    if last is None:
        return 0, {}, None
    written = {r.bucket: r.written for r in loads.where((F.col("load") == last) & F.col("bucket").isNotNull()).collect()}
    files = spark.read.schema("export_file string, load int").parquet(os.path.join(folder, "files")).where(F.col("load") <= last)
    return last, written, files.select("export_file").distinct()


def _buckets(spark: SparkSession, folder: str, written: dict[int, int], schema: str) -> DataFrame:
    paths = [os.path.join(folder, "data", f"load={load}", f"bucket={bucket}") for bucket, load in sorted(written.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current_visits(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table as of the last finished load."""
    return _buckets(spark, folder, _state(spark, folder)[1], schema)


def load_current_visits(exports: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the table in ``folder`` up to date with ``exports``; returns the whole table.

    One row per visit id: the latest export wins (greatest exported_at, then export_file, then
    export_row). ``versions`` counts the positions (file and row) that carried the id; a position
    delivered twice counts once. Export files that were loaded before are ignored whole, so loading
    them again changes nothing. ``buckets`` must stay the same for the life of a table.
    """
    spark = exports.sparkSession
    last, written, loaded = _state(spark, folder)
    rows = exports.select(*[c for c in COLUMNS if c in exports.columns])
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes) + ", versions bigint"
    if loaded is not None:
        rows = rows.join(loaded, "export_file", "left_anti").select(rows.columns)
    new_files = [r.export_file for r in rows.select("export_file").distinct().collect()]
    if not new_files:
        return _buckets(spark, folder, written, schema)
    bucket = F.pmod(F.xxhash64("visit_id"), F.lit(buckets)).cast("int")
    touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
    before = _buckets(spark, folder, {b: load for b, load in written.items() if b in touched}, schema)
    # In order of export the last row of a visit wins, and its rank counts the positions up to it.
    history = Window.partitionBy("bucket", "visit_id").orderBy(*_ORDER)
    ranked = (
        rows.withColumn("versions", F.lit(None).cast("bigint")).union(before).withColumn("bucket", bucket)
        .withColumn("seen", F.dense_rank().over(history) + F.coalesce(F.sum(F.col("versions") - 1).over(history), F.lit(0)))
        .withColumn("later", F.lead("export_file").over(history))
    )
    now = last + 1
    current = ranked.where("later IS NULL").withColumn("versions", F.col("seen").cast("bigint")).drop("seen", "later")
    current.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(folder, "data", f"load={now}"))
    spark.createDataFrame([(f,) for f in new_files], "export_file string").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "files", f"load={now}"))
    written |= dict.fromkeys(touched, now)
    # Written last: until then the load doesn't count.
    spark.createDataFrame(sorted(written.items()), "bucket int, written int").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "buckets", f"load={now}"))
    return _buckets(spark, folder, written, schema)
