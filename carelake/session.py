"""Session helpers: recommended settings and scratch locations.

Jobs that must write intermediate or published data (silver tables, exports,
stream checkpoints) put it under the shared folder named by the session's
``spark.checkpoint.dir``.  That folder is cluster-visible storage, so executors
can be lost and recomputed without losing written state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC wall-clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without one gets
    a fresh temporary folder; a cluster session must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="carelake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/carelake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local one, and fixes non-deterministic columns (partition ids,
    generated ids) for every later use.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
