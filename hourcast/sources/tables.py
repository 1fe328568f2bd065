"""Read the landed Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.schemas import TABLE_SCHEMAS
from hourcast.session import require_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Parquet scans prune columns and push filters, so callers select and filter afterwards. The session
    time zone is pinned to UTC, which every calendar and date computation relies on.
    """
    require_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
