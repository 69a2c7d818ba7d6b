"""Session settings the jobs rely on, and the shared storage folder.

Jobs that persist tables or cut lineage use the folder named by the
session's ``spark.checkpoint.dir`` (the cluster's shared storage).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock times without zones, adaptive
# execution (runtime re-planning, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cardwarden",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        **(extra or {}),
    }
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored tables: ``spark.checkpoint.dir``, or the session's checkpoint folder.

    Where neither is set, a folder in the session's warehouse becomes the
    checkpoint folder; driver and executors share the warehouse anyway.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stored")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
