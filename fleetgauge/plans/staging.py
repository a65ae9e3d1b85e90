"""Staging of intermediate results on shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    `spark.checkpoint.dir` is required on a cluster. A local session without it falls back to a temporary
    folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    folder = tempfile.mkdtemp(prefix="fleetgauge-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/fleetgauge/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, for reuse by several downstream steps."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and read it back.

    Unlike a checkpoint, this allows column pruning in later scans.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a batch DataFrame with fewer partitions than cores, ahead of expensive per-row work.

    Large tables already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, row_id)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, for compute-heavy work on small data.

    Adaptive query execution coalesces partitions by size alone, which would put all the work in one task.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return df.repartition(
        max(int(shuffle_partitions), spark.sparkContext.defaultParallelism), *keys
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
