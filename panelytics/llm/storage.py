"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelytics.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it as read back.

    Cuts the lineage: what follows survives the loss of any executor without
    repeating the work so far, and each use reads the same rows.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_together(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like :func:`stored`, in buckets by ``column``: grouping the rows by it later moves none of them.

    The table's name is only needed to write buckets and is dropped at once; its files stay.
    """
    spark, key = df.sparkSession, uuid.uuid4().hex
    table = f"{name.replace('-', '_')}_{key}"
    (df.write.format("parquet").option("path", f"{shared_dir(spark)}/llm/{name}-{key}")
     .bucketBy(task_count(spark), column).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def task_count(spark: SparkSession) -> int:
    """Number of partitions for a shuffle of the session's usual size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
