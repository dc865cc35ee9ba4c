"""Session-level helpers: shared scratch storage and a local session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that persist intermediate tables, stream checkpoints or staged
    rewrites put them under this folder, so every executor can reach them and
    a lost executor does not lose them.  The folder comes from the session
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).  Only a
    local-mode session without the setting gets a fresh temporary folder; on a
    cluster a missing setting is an error, never a machine-local fallback.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session without the setting (tests, notebooks): the
        # machine's temporary folder is shared by every task, so use a new one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reportkit-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that persist data."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/reportkit/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "reportkit", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects.

    UTC session time, ANSI mode (Spark's default), adaptive execution with
    partition coalescing and skew-join splitting, and no web UI.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, with its lineage cut.

    Resolves the folder through :func:`shared_root` first, so a local session
    without one gets a fresh folder and a cluster without one fails clearly.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
