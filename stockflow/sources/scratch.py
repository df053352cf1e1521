"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockflow.errors import ConfigurationError
from stockflow.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which also becomes the checkpoint folder if none is set.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise ConfigurationError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stockflow-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.join_path(
        get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def working_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory path for a job's intermediate tables and delete it on exit."""
    temp_dir = new_scratch_path(spark, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of a DataFrame and delete it on exit, so long-running jobs don't leak files."""
    with working_folder(df.sparkSession, "staged") as staging_dir:
        df.write.parquet(staging_dir)
        yield df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint to the shared directory and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
