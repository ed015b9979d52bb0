"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureprep.session import ensure_package
from featureprep.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    ensure_package(spark)
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))
