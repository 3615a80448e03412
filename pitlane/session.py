"""Spark session settings and shared working folders.

Jobs that write intermediate or output tables put them under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts and
scratch tables. Only when that setting is missing (a laptop or a test run) do
we create a local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session built here gets. Adaptive execution re-plans joins
# from runtime sizes (a broadcast only happens behind the size threshold),
# splits skewed join partitions and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Tables partitioned per race have thousands of folders; list them with a
    # bounded number of tasks instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    app_name: str = "pitlane",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above.

    ``master`` and ``shuffle_partitions`` are for local runs; on a cluster leave
    them unset so the submit-time configuration applies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none and runs in local mode, a local folder is created
    and registered as the checkpoint directory. On a cluster a machine-local
    folder would not be visible to executors, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="pitlane-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job.

    The path is only named here; writers create it. Nothing under it is ever
    removed by the library, because returned DataFrames read from it lazily.
    """
    return f"{shared_root(spark)}/pitlane/{name}-{uuid.uuid4().hex[:12]}"
