"""Tables that a job writes itself and reads back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def stored_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, empty before anything is written."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def replace_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows`` to the Parquet table at ``path``, replacing only the partitions of ``by`` that they touch.

    Rows of a partition are brought together first, so that it becomes one file, or a few where
    it is large, and not one for each task that holds some of its rows.
    """
    together = rows.hint("rebalance", by)
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
