"""Session settings and the folders a job writes to.

Jobs never pick machine-local folders on a cluster. Checkpoints go to the folder the
session names in ``spark.checkpoint.dir``; default job outputs go below
``spark.tessera.outputRoot`` or, when that is unset, below the checkpoint folder.
Only a local-mode session without a checkpoint folder gets a fresh temporary one.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

INPUT_ROOT_CONF = "spark.tessera.inputRoot"
OUTPUT_ROOT_CONF = "spark.tessera.outputRoot"

# Settings every tessera job expects; sizes stay under the control of the caller.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Session windows combine on the map side, so a busy user costs few rows in the shuffle.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keyed stream state lives in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    A local-mode session without one gets a fresh temporary folder; a cluster session
    without one is an error, because executors cannot share a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    base = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))


def output_root(spark: SparkSession) -> str:
    """Root folder for default job outputs."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_base(spark) + "/outputs"


def input_root(spark: SparkSession) -> str:
    """Folder of the input tables for jobs that are given none."""
    root = spark.conf.get(INPUT_ROOT_CONF, None)
    if not root:
        raise ValueError(f"name a data folder, or set {INPUT_ROOT_CONF}")
    return root


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A run id made of the UTC start time, to the microsecond."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d-%H-%M-%S-%f")


def new_run_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A folder for one run of ``job``, named after the run time.

    The folder does not exist yet; writers use error-if-exists mode so that a run
    never writes into an existing folder.
    """
    parent = (output_dir or f"{output_root(spark)}/{job}").rstrip("/")
    return f"{parent}/{job}-{run_stamp()}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path))
