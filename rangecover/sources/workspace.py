"""Where jobs put intermediate and output tables they create themselves.

The location is the session's ``spark.checkpoint.dir``, which on a cluster
names shared storage that survives the loss of any executor. Without that
setting it is a folder in the session's warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many folders in a few tasks while it opens a source or runs a stream.

    By default each folder or file gets a task of its own, up to 10,000, and
    starting a task takes far longer than listing a folder. A stream lists its files
    in every batch, so keep this open until it ends.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(name)
    spark.conf.set(name, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def is_written(spark: SparkSession, location: str) -> bool:
    """Whether a table was ever completely written there; a stopped first write doesn't count."""
    return path_exists(spark, f"{location}/_SUCCESS")


def move_if_free(spark: SparkSession, made: str, location: str) -> bool:
    """Give a folder its final name; False, and nothing moved, if that name is taken.

    Of several writers only one can win, on file systems that rename a folder in one step.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs = jvm.org.apache.hadoop.fs
    source, target = fs.Path(made), fs.Path(location)
    context = fs.FileContext.getFileContext(source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri())
    try:
        context.rename(source, target, gateway.new_array(getattr(fs, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True
