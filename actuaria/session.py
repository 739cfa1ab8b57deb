"""Session construction and lineage cutting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "actuaria",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, required=False)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is taken from the session; it is never invented here, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if required:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative and streaming jobs need a shared folder")
    return None


def reuse(df: DataFrame) -> DataFrame:
    """Materialise an input that several passes of one job read.

    With a shared checkpoint folder the rows are written there and the lineage is
    cut, so later passes neither recompute the upstream shuffles nor grow the plan.
    Without one the rows are persisted in memory and on disk instead.
    """
    if ensure_checkpoint_dir(df.sparkSession, required=False):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession, required=True)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's shared checkpoint folder.

    Without ``spark.checkpoint.dir`` a local session uses a fresh temporary folder
    (the only machine there is); a cluster session must name a shared folder.
    """
    import os
    import tempfile
    import uuid
    root = ensure_checkpoint_dir(spark, required=False)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"spark.checkpoint.dir must name a shared folder for the output of {name}")
        root = tempfile.mkdtemp(prefix="actuaria-run-")
    return os.path.join(root.replace("file:", ""), f"{name}-{uuid.uuid4().hex}")
