"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               where: str | None = None) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    ``columns`` and ``where`` (a SQL predicate) are applied right after the
    scan, so Parquet reads only those columns and skips row groups by the
    pushed filter.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Jobs never fall back to a machine-local folder: on a cluster the
    setting must name shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or checkpoints"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/riskbook/{job}/{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy grouped Python stages: at least four per core,
    so groups hash evenly over the cores even when the input is small."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = shuffle
    return max(shuffle, 4 * cores)


def partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Partitions that hold about ``rows_per_task`` rows each, so that a task's
    memory stays the same while the table grows; at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into ``compute_partitions`` parts.

    The partition count is explicit, so adaptive execution keeps it instead of
    coalescing a small but compute-heavy input into a few tasks; a following
    groupBy on the same columns reuses this partitioning.
    """
    return df.repartition(compute_partitions(df.sparkSession), *cols)
