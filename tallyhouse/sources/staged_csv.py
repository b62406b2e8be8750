"""Staged CSV hand-off: clean feeds written as headered CSV and read back typed.

Text is written as it is: surrounding spaces are kept (Spark trims them by
default when writing CSV), fields with separators, quotes or line breaks are
quoted with doubled quotes, and files are UTF-8. Reading uses the declared
clean schema by column name, never schema inference, and multi-line records.

Each write adds a version, a folder named after its time, and readers take the
last one. New output thus replaces the old at once, and nothing is deleted
under a reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_staged_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headered CSV files, the new current version in ``folder``."""
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.options(**_OPTIONS).csv(f"{folder}/{version}")


def read_staged_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current version in ``folder`` with an explicit schema; columns are matched by header name."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    current = max(f.split("/")[-2] for f in files)
    options = dict(_OPTIONS, enforceSchema="false")
    return spark.read.options(**options).schema(schema).csv(f"{folder}/{current}").select(*schema.fieldNames())
