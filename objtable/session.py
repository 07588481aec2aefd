"""Session helpers: a configured local session and shared scratch locations.

Jobs that must cut lineage or stage a table write under the folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; :func:`ensure_checkpoint_dir` only fills it in when it is unset
(local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY, _BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def local_session(app: str = "objtable", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session set up the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the cluster names none: a machine-local
    temporary folder would not survive the loss of an executor.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage tables need a "
            "shared folder"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only when none is configured."""
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.conf.set(_CHECKPOINT_KEY, default)
        spark.sparkContext.setCheckpointDir(default)
        path = default
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def limit_python_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about 4 MB, unless the session sets a size.

    Batches otherwise hold 10,000 rows or 64 MB, which with whole texts takes
    much memory outside the heap, in the executor and in each of its workers.
    """
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, _BATCH)


def staging_root(spark: SparkSession) -> str:
    """Where jobs write the tables they produce when no output path is given.

    The checkpoint folder when the cluster names one, else the SQL warehouse
    folder; both are shared storage on a cluster.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/objtable-staging"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path for one run's output table."""
    return f"{staging_root(spark)}/{label}-{uuid.uuid4().hex}"
