"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from keepstep.errors import SyncError
from keepstep.folders import ManagedFolder, escape_glob
from keepstep.functions.sizes import estimate_row_bytes

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SyncError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keepstep-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/keepstep-{label}-{uuid.uuid4().hex}"


class Checkpoint:
    """A DataFrame materialised as Parquet to truncate its lineage or avoid recomputation.

    Unlike `DataFrame.checkpoint`, this allows column pruning in downstream plans. As a context manager, it
    deletes its files on exit. `rows_per_file` caps the rows in each file, and therefore in each partition of `waves`.

    Attributes:
        count: The number of rows.
        size: The estimated uncompressed size in bytes, used to decide whether to broadcast.
        measures: The values of the named aggregates. All are collected during the write.
    """

    def __init__(
        self, df: DataFrame, rows_per_file: int | None = None, **measures: Column
    ) -> None:
        spark = df.sparkSession
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "keepstep-rows")
        observation = Observation()
        metrics = {
            "count": count("*"),
            "size": F.sum(estimate_row_bytes(df.schema)),
            **measures,
        }
        observed_df = df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        try:
            observed_df.write.options(**write_options).parquet(self._folder.path)
        except Exception:
            self.discard()
            raise
        self.measures: dict = observation.get
        self.count: int = self.measures["count"]
        self.size: int = self.measures["size"] or 0
        self.rows: DataFrame = spark.read.schema(df.schema).parquet(
            escape_glob(self._folder.path)
        )

    @property
    def path(self) -> str:
        return self._folder.path

    def waves(self, width: int) -> Iterator[DataFrame]:
        """Yield the rows in batches of at most `width` partitions, with exactly one file per partition."""
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        for files in batched(sorted(self.rows.inputFiles()), width):
            filenames = lit([file.rpartition("/")[2] for file in files])
            partition_id = array_position(filenames, col("_metadata.file_name")) - 1
            batch_df = reader.parquet(*[escape_glob(unquote(file)) for file in files])
            yield batch_df.repartitionById(len(files), partition_id.cast("int"))

    def discard(self) -> None:
        self._folder.remove()

    def __enter__(self) -> Checkpoint:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()
