"""Intermediate tables of a job, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path, ship_package


class Scratch:
    """Tables that one run of an operator writes and reads back.

    A written table cuts the lineage, so a lost executor never repeats earlier stages,
    and it is computed once however often it is read. ``clear`` removes the tables of
    this run; what an operator returns is saved with ``result`` and stays.
    """

    def __init__(self, spark: SparkSession):
        ship_package(spark)
        self.spark = spark
        self.folder = scratch_path(spark, f"run-{uuid.uuid4().hex}")
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self._write(df, name)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Save a table with a column _row that tells all rows apart, whatever they hold."""
        return self.save(df.withColumn("_row", F.monotonically_increasing_id()), name)

    def result(self, df: DataFrame) -> DataFrame:
        """Save what the operator returns, then remove its intermediate tables."""
        path = self._write(df, "result")
        self.clear()
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        jvm = self.spark._jvm
        for path in self._made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._made.clear()

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return path
