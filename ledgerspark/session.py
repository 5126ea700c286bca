"""Session set-up and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ledgerspark", **conf: str) -> SparkSession:
    """A session with the settings these jobs expect (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Noting the Python line of every column expression takes as long as building it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and set; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="ledgerspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder of the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the frame once
    and stores it columnar and compressed; later stages, and retried tasks,
    read the files instead of recomputing (or re-asking a model).  Hashes make
    up much of a batch, and zstd halves their hex digits where snappy cannot.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hold(df, label: str = "stage"):
    """Keep ``df`` with the executors instead of in the shared folder, for batches that fit one task.

    This cuts the lineage too, but takes no action of its own: the first one
    that reads the frame computes it.  A lost executor fails the job.
    """
    return df.localCheckpoint(eager=False)


def run_together(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions at the same time and return their results.

    A small load spends its time on planning and scheduling one action after
    another, while the executors wait.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        return [future.result() for future in [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]]
