"""Where jobs keep what they write: the session's shared checkpoint folder.

Snapshots, report files and lineage cuts go under spark.checkpoint.dir, the
shared folder a cluster names for this purpose, so a lost executor never
takes written state with it. Only a local session without that setting gets
a private temporary folder (as in tests); a cluster session without it is an
error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions if missing."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="riskledger-ckpt-")
    sc.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/riskledger/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's shared checkpoint folder and continue from the copy."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
