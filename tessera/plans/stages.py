"""Shared intermediate tables of a session.

Several jobs start from the same panel. Rather than re-deriving it inside each
plan (and twice in self-joins), a stage is computed once per session and data
folder and written as Parquet under the session's checkpoint folder. That ends its
lineage: jobs that build on the stage plan only their own steps and read only the
columns they use. The files are compressed; a checkpoint of the same rows takes many
times the room.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.outputs import write_result

_STAGES: dict[tuple, DataFrame] = {}


def _last_change(spark: SparkSession, folder: str) -> int:
    """Time of the latest change to a table in the folder, so that new data gets new stages."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return max((s.getModificationTime() for s in store.listStatus(path)), default=0)


def shared_stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame],
                 written: bool = True) -> DataFrame:
    """Return the session's ``name`` stage for ``folder``, building it on first use.

    If not ``written``, the stage is lazy and persisted with ``MEMORY_AND_DISK``; lost blocks
    are computed again, which suits rows that come straight from one table.
    """
    key = (id(spark), spark.sparkContext.applicationId, folder, _last_change(spark, folder), name)
    df = _STAGES.get(key)
    if df is None:
        df = write_result(build(), f"stage-{name}") if written else build().persist(StorageLevel.MEMORY_AND_DISK)
        _STAGES[key] = df
    return df


def release_stages(spark: SparkSession | None = None) -> None:
    """Forget the stages of one session (or all)."""
    for key in list(_STAGES):
        if spark is None or key[0] == id(spark):
            _STAGES.pop(key).unpersist()
