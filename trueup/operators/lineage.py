"""Computing an intermediate result once and keeping it in shared storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediates that every executor can reach.

    The setting `spark.checkpoint.dir`, else the folder set on the context. Where neither is set, a
    session on one machine (local master) gets a fresh temporary folder; on a cluster this is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="trueup-")
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` now, store it under the cluster's checkpoint folder, and read it from there.

    Later uses (a size check, then a join) read the stored rows instead of
    recomputing the whole plan, and a lost executor costs a re-read rather
    than a recomputation. The folder is that of `checkpoint_dir`.
    """
    folder, sc = checkpoint_dir(df.sparkSession), df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
