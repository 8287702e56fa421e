"""Training sequences of a fixed size, packed from whole documents.

Each document is tokenised where it lies. Only the number of pieces of every length goes to
the driver, which fits patterns of lengths to it; where a piece goes then follows from its
length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import length_patterns, tokens
from tessera.llm.scratch import Scratch
from tessera.llm.token_ids import token_ids

CAPACITY = 4096
#: Id that ends every document.
END = 1


def _pieces(vocabulary: str, capacity: int, end: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = token_ids(vocabulary), np.zeros(capacity + 1, np.int64)
        for texts in tokens.slices(batches):
            ids, first = known.ids(texts)
            ids = np.insert(ids, first[1:], end)
            sizes = np.diff(first) + 1
            n = -(-sizes // capacity)
            text = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(sizes[text] - start, capacity)
            offsets = np.concatenate(([0], np.cumsum(length))) * 4
            content = pa.Array.from_buffers(pa.binary(), len(text), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch(
                [texts.rows.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), content, pa.array(_numbered(length, seen))],
                names=["doc_id", "piece", "start", "length", "ids", "nth"])
    return cut


def _numbered(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length from ``seen`` on, which is moved forward."""
    order = np.argsort(length, kind="stable")
    ranked = length[order]
    nth = np.empty(len(length), np.int64)
    nth[order] = seen[ranked] + np.arange(len(length)) - np.searchsorted(ranked, ranked)
    seen += np.bincount(length, minlength=len(seen))
    return nth


def _places(placed: length_patterns.Placements):
    length, first = np.array(placed.length, np.int64), np.array(placed.first, np.int64)
    order = np.lexsort((first, length))
    length, first, each, sequence, offset = (
        np.array(column, np.int64)[order]
        for column in (placed.length, placed.first, placed.each, placed.sequence, placed.offset))
    from_length = np.searchsorted(length, np.arange(length.max(initial=0) + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            at = np.empty(len(own), np.int64)
            for k in np.unique(own):
                low, high = from_length[k], from_length[k + 1]
                mine = own == k
                at[mine] = low + np.searchsorted(first[low:high], nth[mine], side="right") - 1
            row, column = np.divmod(nth - first[at], each[at])
            keep = [name for name in batch.schema.names if name != "nth"]
            yield pa.record_batch(
                [*(batch.column(name) for name in keep), pa.array(sequence[at] + row),
                 pa.array(offset[at] + column * own)], names=[*keep, "sequence_id", "offset"])
    return place


def packed_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                     end: int = END) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as it can.

    ``documents`` needs doc_id and text; other columns are ignored. A document becomes its
    token ids followed by ``end``; null and empty texts are ``end`` alone. Documents longer
    than a sequence are cut into full pieces and a last one, others stay whole. Rows are
    packed one by one, also those that share a doc_id or have none. ``tokenizer`` is the file
    of a tokeniser, by default word_bpe_49k.json in the folder TOKENIZER_DIR.

    Returns one row per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ``ids`` (little-endian 32-bit integers), sequence_id and offset (its place there).
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    scratch = Scratch(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary, nth bigint").fields])
    pieces = scratch.save(docs.mapInArrow(_pieces(vocabulary, capacity, end), schema)
                          .withColumn("part", F.spark_partition_id()), "pieces")
    before = W.partitionBy("length").orderBy("part")
    parts = scratch.save(pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
                         .withColumn("before", F.sum("n").over(before) - F.col("n")), "parts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    placed = pieces.join(parts.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before")) \
        .select([f.name for f in schema])
    schema = StructType([*schema.fields[:-1], *StructType.fromDDL("sequence_id bigint, offset bigint").fields])
    return placed.mapInArrow(_places(length_patterns.placements(counts)), schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length and ``ids`` of all their pieces in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), pieces.alias("pieces")) \
        .select("sequence_id", "length", F.aggregate("pieces", F.lit(b""), lambda all, p: F.concat(all, p["ids"])).alias("ids"))
