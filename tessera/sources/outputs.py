"""Result tables that jobs write for later use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import scratch_path


def write_result(df: DataFrame, name: str, out: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write a job's table as Parquet and return it as read back.

    ``out`` is a new folder chosen by the caller; an existing one is never overwritten.
    Without it, a fresh folder is made in the session's shared checkpoint folder.
    """
    spark = df.sparkSession
    path = out or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
