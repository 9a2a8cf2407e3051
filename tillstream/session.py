"""Helpers for creating Spark sessions and checkpointing intermediate results to a shared directory."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch replans and recompiles the same queries; these four settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tillstream", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings`` overriding the project defaults, which do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_CONF | (settings or {}))
        .getOrCreate()
    )


def clone_session_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Create a new session with the configuration of ``spark``, using ``defaults`` for any unset keys."""
    new_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillstream-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`materialise` and return it with its row count."""
    checkpointed_df = materialise(df)
    return checkpointed_df, checkpointed_df.count()
