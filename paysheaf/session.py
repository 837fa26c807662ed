"""Spark session settings the jobs are designed for.

The jobs only use the DataFrame and Structured Streaming APIs; these settings
matter for correctness (ANSI decimals, UTC session time) and for scale (AQE with
skew-join splitting, since one seller account and one product carry a large
share of receipts and lines).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    app_name: str = "paysheaf",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write tables or streaming checkpoints place them under this
    folder, so that they survive the loss of an executor or of the driver host.
    Without a checkpoint folder the session's warehouse folder is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; "
                "jobs that write tables need a shared folder"
            )
        path = f"{warehouse.rstrip('/')}/_paysheaf_work"
    return path.rstrip("/")
