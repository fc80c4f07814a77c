"""Helpers for Hadoop file systems and for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors, without creating it."""
    return f"{_get_scratch_root(spark).rstrip('/')}/mapweave/{label}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mapweave-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, to avoid recomputation and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    _temporary_folders.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize` in the block. They must not be read afterwards."""
    temp_paths = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_row_group_sizes(spark: SparkSession, path: str, most: int) -> list[int] | None:
    """Return a Parquet file's compressed row group sizes, or ``None`` for a directory or over ``most`` row groups."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isDirectory(hadoop_path):
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = reader.readFooter(fs.getConf(), hadoop_path).getBlocks()
    return (
        [row_groups.get(i).getCompressedSize() for i in range(len(row_groups))]
        if len(row_groups) <= most
        else None
    )


def get_first_entry(spark: SparkSession, path: str) -> str | None:
    """Return the name of one entry in ``path`` without a full listing, or ``None`` if it is empty or missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().getName() if entries.hasNext() else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
