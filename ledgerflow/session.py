"""Session settings and the shared work area that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (one account holds a large share of
# all transactions) and turns joins into broadcasts once the real size is known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(64 << 20),
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that setting is absent, checkpoints go under the session's warehouse
    folder, which every executor can reach as well.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder that holds :func:`shared_dir`, for tables that outlive one application."""
    return shared_dir(spark).rsplit("/", 1)[0]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"
