"""Comparison of models: made-up rows with a known best model, and the jobs on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import best_per_group


def test_best_per_group(spark):
    rows = [("a", 1, 0.5), ("a", 2, 0.7), ("a", 3, 0.7), ("b", 4, None), ("c", 5, float("nan")), ("c", 6, -1.0), (None, 7, 2.0)]
    table = spark.createDataFrame(rows, "k string, i int, v double")
    best = best_per_group(table, ["k"], "v", [F.col("i")])
    assert best.columns == ["k", "i", "v"]
    assert {(r.k, r.i) for r in best.collect()} == {("a", 2), ("c", 6), (None, 7)}
