"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Repeated keys inside one JSON object keep the last value, as Python's json module does.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that parsing and flattening need; returns the session."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When it is
    unset (a local session, as in tests) a fresh folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="visitflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


# Folders that this process has written and not yet deleted, by their unique names.
_written: dict[str, str] = {}


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the checkpoint root and read it back.

    This cuts lineage: what follows reads the result instead of computing it again, and a
    lost executor costs only the tasks it was running. :func:`discard` frees the space.
    """
    path = scratch_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    _written[os.path.basename(path)] = path
    return table.sparkSession.read.schema(table.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the folders of :func:`stored` that ``table`` reads, once nothing else will read them.

    Any other files that it reads are left alone.
    """
    jvm, conf = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for name in {os.path.basename(os.path.dirname(file)) for file in table.inputFiles()} & _written.keys():
        path = jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(conf).delete(path, True)
