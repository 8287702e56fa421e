"""tessera: Spark-native analytics for panels of entities observed over time and tied to places.

The package turns drifting yearly report files into one checked entity x period
panel, enriches it with key, as-of and spatial joins, measures segregation,
and fits, compares and explains regression models. Every operator is a plain
``DataFrame -> DataFrame`` function so that steps compose with
``DataFrame.transform`` and Catalyst sees one lazy plan.

Layout
------
sources    readers for raw inputs (workbook cells, headerless text, WKT) and sinks
functions  column expressions (text, numbers, codes, grades, projections, p-values)
operators  table operators (cleaning, joins, quality, ranks, segregation, spatial, models)
plans      end-to-end jobs built from the operators, each taking (spark, folder)
llm        corpus preparation for language-model training
"""

__all__ = ["session"]
