"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps or changes;
``folder`` holds the tables ``labels`` and ``benchmark``. ``run`` applies all stages to
the table ``documents`` of a folder and writes every stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, near_duplicates, pseudonyms, quality, source_mixing
from tessera.llm.queries import KEY_SETTING, SAMPLE_KEY
from tessera.llm.scratch import Scratch
from tessera.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Documents without doc_id take part like all others, and of copies that share a doc_id
    one stays.
    """
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.with_pseudonyms(docs, spark.conf.get(KEY_SETTING, SAMPLE_KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, folder), "stage")
    return scratch.result(STAGES[-1][1](spark, docs, folder))
