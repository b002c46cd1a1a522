"""Exact deduplication of texts as a stateful stream.

A stream over the arriving files keeps one entry of state per distinct digest, on disk
(RocksDB) and without expiry: how many rows had it, and the identifier and place (file and
row number) of the row that stays. Rows whose digest was seen more than once are then
compared, byte by byte, with the text at that place, so that texts which merely share a
digest are never merged.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.storage import stored
from visitflow.session import scratch_dir

_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_ROWS_PER_COPY = 2000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _placed(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id"),
        text.alias("text"),
        digest(text).alias("digest"),
        F.struct(
            F.col("doc_id").alias("id"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("place"),
    )


@contextmanager
def _on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB, without reserving disk that many small stores never fill."""
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def fold_into_state(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take all files under ``path`` that ``state`` has not seen into it; returns a copy of the whole state.

    ``state`` is a checkpoint folder: calling again after new files arrive reads only those.
    """
    # As a pattern the path may also name a single file, which a stream refuses otherwise.
    # Files count whatever their age; Spark would otherwise pass over those a week older than the newest.
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    arrivals = files.parquet(f"{path[:-1]}[{path[-1]}]")
    entries = _placed(arrivals, digest).groupBy("digest").agg(
        F.max("place").alias("keeper"), F.count(F.lit(1)).alias("rows")
    )
    with _on_disk(spark):
        query = (
            entries.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        kept = spark.read.format("statestore").load(state)
        return stored(kept.select("key.digest", F.col("value.*")).toDF("digest", "keeper", "rows"), "dedup-entries")


def find_copies(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of the Parquet table at ``path``, the row that stays of its equal texts.

    Returns doc_id, keep_id, group_size, kept, text_sha256. The largest doc_id stays; of rows
    that share it, the one in the last place. Null texts count as empty, null identifiers as
    smallest. Columns other than doc_id and text are ignored. An empty table gives no rows.
    """
    entries = fold_into_state(spark, path, scratch_dir(spark, "dedup-state"), digest)
    repeated = entries.where("rows > 1").withColumn("copies", F.ceil(F.col("rows") / _ROWS_PER_COPY).cast("int"))
    rows = _placed(spark.read.parquet(path), digest)
    hits = stored(rows.join(repeated, "digest").withColumn("copy", F.pmod(F.xxhash64("place"), F.col("copies"))), "dedup-hits")
    # The text that stays is repeated in proportion to its group, so no task gets a whole large group.
    keepers = (
        hits.where("place = keeper")
        .select("digest", F.col("text").alias("kept_text"), F.explode(F.expr("sequence(0L, copies - 1L)")).alias("copy"))
    )
    checked = stored(
        hits.join(keepers, ["digest", "copy"]).select(
            "doc_id", "digest", "place", "keeper", "rows", sha256(F.col("text")).alias("text_sha256"),
            F.when(F.col("text") != F.col("kept_text"), F.col("text")).alias("other"),
        ),
        "dedup-checked",
    )
    # Texts that share a digest with a different text form groups of their own.
    others = (
        checked.where("other IS NOT NULL").groupBy("digest", "other")
        .agg(F.max("place").alias("other_keeper"), F.count(F.lit(1)).alias("other_rows"))
    )
    strays = others.groupBy("digest").agg(F.sum("other_rows").alias("strays"))
    grouped = checked.join(others, ["digest", "other"], "left").join(strays, "digest", "left")
    keeper = F.coalesce("other_keeper", "keeper")
    copies = grouped.select(
        "doc_id",
        keeper["id"].alias("keep_id"),
        F.coalesce(F.col("other_rows"), F.col("rows") - F.coalesce("strays", F.lit(0))).cast("long").alias("group_size"),
        (F.col("place") == keeper).alias("kept"),
        "text_sha256",
    )
    single = rows.select("doc_id", "digest", sha256(F.col("text")).alias("text_sha256")).join(repeated, "digest", "left_anti")
    return copies.unionByName(
        single.selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256")
    )


def find_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's whole text, and which row of each group stays."""
    return find_copies(spark, os.path.join(folder, "documents.parquet"))
