"""Helpers for reading file streams in bounded micro-batches and processing them with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keepstep.folders import Folder, escape_glob

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in a folder as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(escape_glob(path))
    )


def write_stream_files(df: DataFrame, path: str, min_files: int) -> int:
    """Append rows to a stream's input folder as multiple files, without a shuffle. Return the total file count."""
    rows_per_file = max(1, -(-df.count() // min_files))
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return len(Folder(df.sparkSession, path).glob("*.parquet"))


def replay_as_stream(df: DataFrame, path: str, num_batches: int) -> DataFrame:
    """Replay `df` in roughly `num_batches` micro-batches to backfill a streaming job. `path` must be new."""
    num_files = write_stream_files(df, path, num_batches)
    return read_file_stream(
        df.sparkSession,
        path,
        df.schema,
        min(FILES_PER_BATCH, -(-num_files // num_batches)),
    )


def parse_batch_number(batch_name: str) -> int:
    """Return a micro-batch's 1-based sequence number. The checkpoint preserves numbering across restarts."""
    return int(batch_name.rpartition("-")[2]) + 1


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `handler(batch_df, batch_name)` for each micro-batch.

    Batch names are stable across replays and unique across streams. If `every` is a trigger interval such as
    '1 minute', the query keeps running; otherwise it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint, so batch IDs only reset together with a new query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Cache the batch so that validating and then writing it reads the source only once.
        batch_df.persist()
        try:
            handler(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
