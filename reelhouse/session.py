"""Session-derived locations: the shared checkpoint folder and the lake root.

The cluster names a shared folder in ``spark.checkpoint.dir``.  The library
reads it from the session and never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LAKE_ROOT_CONF = "reelhouse.lake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; the context is pointed at it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root URI of the lake: ``reelhouse.lake.root``, else a folder beside the checkpoints."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not base:
        raise RuntimeError(f"set {LAKE_ROOT_CONF} or {CHECKPOINT_CONF} to a shared folder")
    return base.rstrip("/") + "/reelhouse-lake"


def stage_folder(spark: SparkSession) -> str:
    """A fresh folder path inside the shared checkpoint folder, for this run only."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reelhouse-stage-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, cutting its lineage.

    The copy is Parquet (columnar and compressed, unlike a checkpoint of
    serialized rows) in a fresh folder of its own.  It lives in the shared
    folder, so it survives the loss of executors; anything computed before
    it, including non-deterministic ids, is fixed once written.
    """
    spark = df.sparkSession
    path = stage_folder(spark)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
