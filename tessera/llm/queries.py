"""The operators applied to the tables of a data folder, each as a function (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (centroid_clusters, decontamination, license_scan, near_duplicates, nearest_neighbours,
                         packing, pseudonyms, quality, ranked_search, repeated_text, source_mixing, url_filter,
                         web_archive)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Which parts of the web may be crawled.
URL_RULES = (
    url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"))
#: Session setting with the secret key of the pseudonyms, and the key used where it is not set.
KEY_SETTING, SAMPLE_KEY = "spark.tessera.pseudonym.key", "sample key, set your own"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_components(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words inside benchmark matches and a digest of the matched items."""
    found = decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents at weights 5, 2, 1 by source takes from each."""
    plan = source_mixing.mixing_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of each document, with the places of three naming phrases."""
    found = license_scan.license_matches(read_table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: m["template"].isin([t.name for t in license_scan.PHRASES]))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of["label"])), ",")
    words = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["words"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"), F.array_max(base["first"]).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(words / F.nullif("n_words", F.lit(0)), F.lit(0.0))).alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report every record as read back from them."""
    target = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    index = web_archive.write_archives(read_table(spark, folder, "pages"), target)
    return web_archive.read_archives(index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    key = spark.conf.get(KEY_SETTING, SAMPLE_KEY)
    return pseudonyms.with_pseudonyms(read_table(spark, folder, "documents"), key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it occurs earlier, and a digest of what is left."""
    found = repeated_text.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL; URLs that the rules decide train the classifier for the others."""
    pages = read_table(spark, folder, "pages")
    host, path = url_filter.host_and_path(F.col("url"))
    rule = url_filter.longest_rule(host, path, URL_RULES)
    return url_filter.url_verdicts(pages, URL_RULES, pages.select("url", rule["verdict"].alias("verdict")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by rare words in common."""
    return ranked_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096, with a checksum of them."""
    packed = packing.packed_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every vector, with a digest of the centroid."""
    assigned, clusters = centroid_clusters.centroid_clusters(read_table(spark, folder, "embeddings"))
    total = clusters.agg(F.sum("inertia").alias("inertia"))
    facts = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")).crossJoin(total)
    return assigned.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
