"""The pipeline's stages hand on whole documents, each with its decision in effect."""

import os
from collections import defaultdict

import corpus_pipeline
from visitflow.llm import mixing


def test_stages_filter_and_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        assert 0 < after.count() <= docs.count(), name
        docs = after
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count() and last.where("shard IS NULL").count() == 0


def test_stages_take_odd_rows_and_clashing_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Made up: names that the stages might use themselves, null, empty, repeated and very long texts.
    names = ["place", "placed_id", "leak_id", "leak_version", "quality_score", "held_slot", "shard", "slot", "_id", "size", "version"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(1, None, None), (2, "", "a"), (3, "A clean sentence about rivers and boats. " * 9000, "a"), (None, "Rows may lack a name.", "b"), (5, "Twice.", "b"), (5, "Twice.", "b")]
    docs = spark.createDataFrame([(*r, *names) for r in rows], schema)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, table, folder)
            found = after.collect()
            assert name == "sharding" or after.columns == docs.columns
            assert len(found) == table.count() or name == "quality"
            assert all(r["_id"] == "_id" and r["placed_id"] == "placed_id" for r in found)


def test_every_shard_follows_the_mixture(spark, tmp_path):
    # Made up: three sources of unequal size, a repeated identifier, and a row without one.
    rows = [(i, "word " * (i % 50 + 1000), "abbcccccc"[i % 9]) for i in range(900)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "x", "a")], "doc_id long, text string, source string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        corpus_pipeline.assign_shards(spark, docs, "").write.parquet(str(tmp_path / "shards"))
    finally:
        spark.conf.unset(merging)
    stored = spark.read.parquet(str(tmp_path / "shards")).selectExpr("*", "_metadata.file_name AS file", "_metadata.row_index AS line").collect()
    assert len(stored) == len(rows) + 2 and len({r.file for r in stored}) > 1
    places = defaultdict(set)
    for r in mixing.interleave(docs).collect():
        places[r.doc_id].add((r.slot, r.block_offset))
    assert all((r.slot, r.block_offset) == min(places[r.doc_id]) for r in stored)
    files = defaultdict(list)
    for r in sorted(stored, key=lambda r: r.line):
        files[r.file].append((r.shard, r.slot, r.block_offset))
    assert all(found == sorted(found) for found in files.values())
