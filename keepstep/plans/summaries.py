"""Single-row summaries that combine a copy job's results with the current state of its target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keepstep.operators.changes import Mark, as_literal
from keepstep.sources import Source


def build_summary_row(
    target: Source, schema: str, **metrics: Column | Mark | str | int | None
) -> DataFrame:
    """Build a single row matching `schema` from `metrics`, with the target's current row count in `target_rows`."""
    values = {
        "target_rows": col("row_total"),
        **{name: as_literal(value) for name, value in metrics.items()},
    }
    fields = StructType.fromDDL(schema)
    return target.row_count().select(
        *[values[field.name].cast(field.dataType).alias(field.name) for field in fields]
    )
