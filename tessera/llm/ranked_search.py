"""The best documents for each item of a query set, by words in common.

Only the items' words matter, so a document is reduced to its bag: how often it uses each of
them. Documents with the same bag and the same length allowance score alike for every item;
such a class is scored once and then stands for its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import tokens
from tessera.llm.scratch import Scratch

#: Items go to the tasks in blocks of about so many bytes of text; more items take several passes.
BLOCK_BYTES = 4 << 20
#: Large groups are thinned out in so many parts before they meet in one task.
PARTS = 64


@dataclass
class Items:
    """The distinct words of some items, and of each item the numbers of its own."""

    ids: pa.Array
    words: np.ndarray
    own: list[np.ndarray]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in tokens.slices(batches):
        found = tokens.words(texts, tokens.LETTERS)
        lists = [np.unique(found.hashes[a:b]).view(np.int64) for a, b in zip(found.first, found.first[1:])]
        yield pa.record_batch([texts.rows.column("item_id"), pa.array(lists, pa.list_(pa.int64()))],
                              names=["item_id", "words"])


def _bags(words: np.ndarray):
    """Per text its number of words, and pairs (word, occurrences) for those in ``words``."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tokens.slices(batches):
            found = tokens.words(texts, tokens.LETTERS)
            at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
            known = np.flatnonzero(words[at] == found.hashes)
            pairs, tf = np.unique(tokens.text_of_word(found)[known] * len(words) + at[known], return_counts=True)
            text, word = np.divmod(pairs, len(words))
            offsets = 8 * np.searchsorted(text, np.arange(len(texts) + 1))
            bag = pa.Array.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.stack([word, tf], axis=1).astype("<u4"))])
            yield pa.record_batch([texts.rows.column("doc_id"), pa.array(found.counts()), bag],
                                  names=["doc_id", "n", "bag"])
    return bags


def _read(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and occurrences of every entry of binary bags."""
    _, offsets, data = bags.buffers()
    offsets = np.frombuffer(offsets, np.int32)[bags.offset:bags.offset + len(bags) + 1].astype(np.int64)
    pairs = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view("<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), np.diff(offsets) // 8), pairs[:, 0], pairs[:, 1]


def _holders(size: int):
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                df += np.bincount(_read(batch.column("bag"))[1], minlength=size)
        word = np.flatnonzero(df)
        yield pa.record_batch([pa.array(word), pa.array(df[word])], names=["word", "df"])
    return holders


def _scores(items: Items, weights: np.ndarray, k: int):
    """The ``k`` best classes of a task for each item, ties to the smallest first member."""
    def best(found: pa.Table) -> pa.Table:
        item, score, first = (found.column(c).to_numpy() for c in ("item", "score", "first"))
        order = np.lexsort((first, -score, item))
        item = item[order]
        return found.take(pa.array(order[np.arange(len(item)) - np.searchsorted(item, item) < k]))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, least = None, np.zeros(len(items.own))
        for batch in batches:
            if not batch.num_rows:
                continue
            row, word, tf = _read(batch.column("bag"))
            part = weights[word] * (1_000_000_000 * tf // (1000 * tf + 20 * batch.column("m").to_numpy()[row]))
            order = np.argsort(word, kind="stable")
            row, part, word = row[order], part[order], word[order]
            begin = np.searchsorted(word, np.arange(len(weights) + 1))
            chosen = []
            for number, own in enumerate(items.own):
                at = np.concatenate([np.arange(begin[w], begin[w + 1]) for w in own]) if len(own) else own
                # Scores stay far below 2^53, so sums of doubles are exact.
                total = np.bincount(row[at], part[at], batch.num_rows)
                near = np.flatnonzero((total > 0) & (total >= least[number]))
                if len(near) > k:
                    near = near[total[near] >= np.partition(total[near], -k)[-k]]
                chosen.append((np.full(len(near), number), near, total[near].astype(np.int64)))
            item, near, score = (np.concatenate(c) for c in zip(*chosen))
            members = batch.column("members").take(pa.array(near))
            first = pa.array(near) if not len(near) else members.flatten().take(pa.array(
                np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy())[:-1]))))
            new = pa.table({"item": item, "score": score, "first": first.fill_null(np.iinfo(np.int64).max), "members": members})
            kept = best(new if kept is None else pa.concat_tables([kept, new]))
            item, score = kept.column("item").to_numpy(), kept.column("score").to_numpy()
            full = np.flatnonzero(np.bincount(item, minlength=len(least)) == k)
            least[full] = score[np.searchsorted(item, full, side="right") - 1]
        if kept is not None:
            yield from kept.combine_chunks().to_batches()
    return scores


def _leading(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their rank; no task takes a large group whole."""
    rows = rows.withColumn("part", F.spark_partition_id() % PARTS)
    for keys in ([*group, "part"], group):
        rows = rows.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return rows.drop("part")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item, best first.

    ``documents`` needs doc_id (a whole number) and text, ``items`` item_id and text; other
    columns are ignored. Words are runs of ASCII letters and digits or of any non-ASCII
    characters, and A-Z count as lower case. A word of an item adds more to a document's score
    the fewer documents hold it, the more often it occurs there and the shorter the document
    is. Documents without a word in common with an item are not listed for it, nor are those
    whose common words all stand in nearly every document.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id, and
    documents without one come last. Items and documents are taken row by row, also where ids
    repeat; null and empty texts have no words.
    """
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + total // BLOCK_BYTES, None
    for block in range(blocks):
        part = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ranked = _ranked(documents, part, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _ranked(documents: DataFrame, part: DataFrame, k: int) -> DataFrame:
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession)
    item_id = part.schema["item_id"]
    table = part.mapInArrow(_distinct_words, StructType([item_id, *StructType.fromDDL("words array<bigint>").fields])) \
        .where("size(words) > 0").toArrow().combine_chunks()
    lists = [np.asarray(words, np.int64).view(np.uint64) for words in table.column("words").to_pylist()]
    words = np.unique(np.concatenate(lists)) if lists else np.zeros(1, np.uint64)
    items = Items(table.column("item_id"), words, [np.searchsorted(words, own) for own in lists])

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bags = scratch.save(docs.mapInArrow(_bags(words), "doc_id bigint, n bigint, bag binary").where("n > 0"), "bags")
    size = bags.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("words")).first()
    df = np.zeros(len(words), np.int64)
    for row in bags.select("bag").mapInArrow(_holders(len(words)), "word bigint, df bigint") \
            .groupBy("word").agg(F.sum("df").alias("df")).collect():
        df[row["word"]] = row["df"]
    weights = np.floor(1000 * np.log((2 * size["documents"] + 2) / (2 * df + 1))).astype(np.int64)

    allowance = F.expr(f"50 + (50 * n * {size['documents']}L) div {size['words']}L")
    known = bags.where("length(bag) > 0").select("doc_id", allowance.alias("m"), "bag") \
        .withColumn("hash", F.xxhash64("m", "bag"))
    alike = ["hash", "m", "bag"]
    members = F.array_sort(F.collect_list(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")))
    classes = _leading(known, alike, [F.col("doc_id").asc_nulls_last()], k).groupBy(*alike) \
        .agg(F.transform(members, lambda d: d["doc_id"]).alias("members")).select("m", "bag", "members")
    best = classes.mapInArrow(_scores(items, weights, k), "item bigint, score bigint, first bigint, members array<bigint>")
    best = _leading(best, ["item"], [F.desc("score"), F.col("first")], k)
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = best.select("item", "score", F.explode("members").alias("doc_id")).withColumn("rank", rank) \
        .where(F.col("rank") <= k)
    names = spark.createDataFrame(
        list(enumerate(items.ids.to_pylist())), StructType([*StructType.fromDDL("item bigint").fields, item_id]))
    return scratch.result(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
