"""Where jobs keep intermediate and landed data.

Jobs that land batches, cut lineage or keep stream progress write under the
shared folder the cluster names in ``spark.checkpoint.dir``. That setting is
read from the session. Only a local session with no setting gets a fresh
temporary folder, so tests and single-machine runs work without setup; on a
cluster a missing setting is an error, because a machine-local folder is not
visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed data of this session."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def kept_apart(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from a reliable checkpoint from here on.

    Unlike a cached plan it is bound to this call: a later call over the same
    folder reads the files that are there then.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")
