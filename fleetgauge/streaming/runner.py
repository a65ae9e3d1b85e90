"""Read folders as streams and run streaming queries from their checkpoints."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from fleetgauge.plans.settings import default_settings
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.tables import nullify_non_finite

FILES_PER_BATCH = 10_000


def create_file_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files a week older than the newest seen."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in `inbox`, replacing NaN and infinite values with null."""
    return nullify_non_finite(
        create_file_reader(spark, files_per_batch).schema(schema).parquet(inbox)
    )


def replay_as_stream(
    spark: SparkSession, path: str, folder: str, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of roughly `batches` micro-batches, or more for a large table.

    The table is read in place unless it has too few files, in which case it is copied once into smaller files
    under the stream's output `folder`.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < max(batches, 2):
        staged_input = VersionedOutput(spark, folder, "replayed_input")
        if staged_input.current() is None:
            draft = staged_input.draft()
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(draft / "rows")
            draft.publish()
        path = staged_input.require() / "rows"
        df = spark.read.schema(df.schema).parquet(path)
    return read_stream(
        spark, path, df.schema, compute_files_per_batch(len(df.inputFiles()), batches)
    )


def compute_files_per_batch(num_files: int, batches: int) -> int:
    """Return the batch size that splits `num_files` into roughly `batches` batches, capped at `FILES_PER_BATCH`."""
    if num_files < 2 * batches:
        return 1
    return min(math.ceil(num_files / batches), FILES_PER_BATCH)


def append_to_table(
    stream: DataFrame, folder: str, name: str, every: str | None, *partition_by: str
) -> DataFrame:
    """Append the stream to the Parquet table `name` with exactly-once semantics, and return the table."""
    path = f"{folder}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run(
        stream.sparkSession,
        writer.partitionBy(*partition_by) if partition_by else writer,
        folder,
        name,
        every,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def publish_batches(
    stream: DataFrame,
    output: VersionedOutput,
    publish: Callable[[DataFrame, int], object],
    every: str | None,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to `publish`, which must finish by publishing `output` with `batch_id` in its metadata.

    Spark may replay the last batch after a restart. If that batch was already published, `publish` is skipped.
    """

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        if output.has_batch(batch_id):
            # Force evaluation: the state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            publish(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(publish_once)
    _run(stream.sparkSession, writer, output.folder, output.name, every)


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    every: str | None,
) -> None:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _stream_settings(spark)):
        query = writer.option(
            "checkpointLocation", f"{folder}/_progress/{name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str | int]:
    cores = spark.sparkContext.defaultParallelism
    prefix = "spark.sql.streaming.stateStore"
    settings = {
        # State is never evicted, so store it on disk rather than on the executor heap.
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        # Landing folders contain many small files. By default Spark would list one per task and read 32 per task.
        "spark.sql.files.openCostInBytes": 256 * 1024,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
    }
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = cores
    return settings
