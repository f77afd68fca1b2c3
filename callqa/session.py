"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "callqa", **conf: str) -> SparkSession:
    """Session with the settings the engine relies on (UTC times, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        # Text stages are CPU-bound per row: keep small post-shuffle inputs spread over cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        # Parsing text costs far more than reading it, so scans are cut finer than usual.
        "spark.sql.files.maxPartitionBytes": "64MB",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share, registered for checkpoints.

    It comes from the ``spark.checkpoint.dir`` setting.  Where that is unset, a
    folder beside the session's tables (``spark.sql.warehouse.dir``) is used,
    which every executor reaches too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()
