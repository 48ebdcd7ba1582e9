"""Quarantine storage for rows rejected during a copy."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from keepstep.folders import Folder, escape_glob, snapshot_reader
from keepstep.frames import metadata_frame
from keepstep.functions.keys import hash_columns

REJECT_REASON_COL = "_reject_reason"

# Stored with each row so duplicates can be detected from this column alone, regardless of the rows' schemas.
_CONTENT_HASH_COL = "_reject_content"


def _content_hash(df: DataFrame) -> Column:
    return concat_ws(
        ":", *[hash_columns(df.schema, df.columns, seed) for seed in (1, 2)]
    )


class Quarantine:
    """Rejected rows, stored as Parquet with their source values and types plus a `REJECT_REASON_COL` column."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def add(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append rejected rows. The write is idempotent per `batch_name`, so a replayed batch is stored only once.

        Without `batch_name`, already quarantined rows are skipped, since each copy rejects them until they are fixed.
        """
        if batch_name and self._folder.exists(f"{batch_name}/_SUCCESS"):
            return
        new_df = df.withColumn(_CONTENT_HASH_COL, _content_hash(df))
        if not batch_name and self._folder.exists():
            reader = (
                snapshot_reader(self._spark)
                .schema(f"{_CONTENT_HASH_COL} string")
                .option("recursiveFileLookup", True)
            )
            new_df = new_df.join(
                reader.parquet(escape_glob(self._folder.path)),
                _CONTENT_HASH_COL,
                "left_anti",
            )
        new_df.write.mode("append").parquet(
            f"{self._folder.path}/{batch_name or uuid.uuid4().hex}"
        )

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return metadata_frame(self._spark, [], f"{REJECT_REASON_COL} string")
        reader = snapshot_reader(self._spark).options(
            recursiveFileLookup=True, mergeSchema=True
        )
        return reader.parquet(escape_glob(self._folder.path)).drop(_CONTENT_HASH_COL)
