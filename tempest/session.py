"""Session helpers: building a session for scripts and tests, and shared work folders.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tempest",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC clock, no web UI; ``conf`` adds more."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which the
    Spark context then remembers for later calls and ``DataFrame.checkpoint``.
    A cluster session must name the folder itself.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="tempest-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of a job; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so only once a garbage collection of the driver shows that no query refers to them. A driver
    with little to do may not collect for half an hour, and until then every shuffle of a job stays on disk.
    """
    spark._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that later passes don't recompute it.

    The table is compressed column by column, and a pass reads only the columns that it uses.
    """
    path = f"{work_dir(df.sparkSession, 'stored')}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
