"""Session-level helpers: the shared working folder and reading the project's tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Side tables (quarantines, stored post sets, streaming checkpoints) go below it so that every
    executor can read them and they survive the loss of any one machine.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get(CHECKPOINT_CONF, None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, local runs) may use a private folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparktally-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the whole cluster"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder; nothing else writes there."""
    return f"{shared_dir(spark)}/sparktally/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` before its first row.

    Any other reason why it can't be read is raised: a store taken for empty would be filled twice.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
