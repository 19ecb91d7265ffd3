"""Session settings and the shared working folder.

Jobs that cut lineage, keep stream state or stage intermediate tables write
below the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "dyadflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs themselves never depend on these settings for correctness;
    they make local runs quiet and predictable (UTC, no web UI, AQE on).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh temporary folder, which is
    then also registered as its checkpoint folder; on a cluster a missing
    setting is an error, because executor-local folders are not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "for checkpoints and staged tables"
            )
        base = tempfile.mkdtemp(prefix="dyadflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(prefix: str) -> str:
    """A name for a catalog table that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the shared one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{base}/checkpoints")
    return sc.getCheckpointDir()


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting in this context."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Drop the shuffle files of each query that runs in this context as soon as it ends.

    Without it, a job of many checkpointed steps keeps the files of all steps on
    disk until the driver's JVM happens to collect the plans that wrote them.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Hand Python workers so many rows at a time in queries that run in this context.

    The usual 10,000 whole texts are held several times over, by the executor and by each worker.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
