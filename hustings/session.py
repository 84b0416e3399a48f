"""Session set-up and the shared folder that jobs write to.

Every job expects the session time zone to be UTC: post times are instants
and the engagement scopes are defined on UTC calendar dates.  The helpers in
``functions.dates`` are written to be independent of the session time zone
anyway, so a mis-configured session yields the same numbers.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter for the jobs at any scale.  Adaptive execution
# re-plans joins from measured shuffle sizes (broadcast only when a side is
# measured small), coalesces small partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes: start shuffles
# with many partitions and let adaptive execution coalesce them to about
# 256 MB each; split skewed partitions above that size; broadcast only sides
# measured under 64 MB at run time; keep streaming state in RocksDB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "hustings",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``cluster=True`` adds :data:`CLUSTER_CONF`, the sizing for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if _is_local(spark) and not cluster:
        # One machine lists folders faster itself than through a listing job;
        # on a cluster file system the distributed listing stays on.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables opened inside have their folders listed by a few tasks per core.

    By default Spark starts a task per folder, which takes far longer than the listing.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their default outputs below it.  On a
    cluster the setting must be present (a folder on the distributed file
    system); only a local-mode session without it gets a fresh temporary
    folder, which is then also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder on the "
            "cluster's file system for intermediate and output tables"
        )
    folder = tempfile.mkdtemp(prefix="hustings-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base}/hustings-runs/{name}-{uuid.uuid4().hex[:12]}"
