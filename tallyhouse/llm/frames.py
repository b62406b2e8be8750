"""Small helpers shared by the corpus operators: staging tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the written files, so an executor lost after this
    point costs a re-read, not a recomputation, and row keys made by a task
    stay what they are.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch; it returns the columns of ``schema`` as a dict of lists or arrays."""
    spark = df.sparkSession
    fields = spark.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rows(batch)
            for part in [found] if isinstance(found, dict) else found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[f.name], type=f.type) for f in target], schema=target
                )

    return df.mapInArrow(run, fields)
