"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder for checkpoints and written intermediate tables."""
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder, setting a local one only when the session has none.

    A cluster names its shared folder in ``spark.checkpoint.dir``; this is used as is.
    A local session without that setting (tests, a laptop) gets a fresh folder; on a
    cluster the setting is required.
    """
    existing = checkpoint_dir(spark)
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="stockfeed-")
    spark.conf.set(CHECKPOINT_SETTING, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path inside the shared folder; a unique leaf unless ``unique`` is False."""
    root = ensure_checkpoint_dir(spark)
    leaf = [f"{uuid.uuid4().hex}"] if unique else []
    return "/".join([root, *parts, *leaf])


def local_session(app: str = "stockfeed", cores: int | str = "*", shuffle_partitions: int = 8,
                  **conf: str) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
