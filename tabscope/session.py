"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that every tabscope job relies on: UTC wall-clock handling for
# timestamp_ntz columns, adaptive execution (partition coalescing and
# skew-join splitting for hot datasets), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured as tabscope expects (for tools and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tabscope")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep streaming state write below this
    folder, which every executor can reach. It is never invented here: a
    cluster names it, and tests set it before calling a job.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return path.rstrip("/")


def source_work_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder below the shared one that a job over ``source`` always uses, so that it can resume."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tabscope/{purpose}/{name}"


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tabscope/{purpose}/{uuid.uuid4().hex}"
