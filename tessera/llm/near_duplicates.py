"""Exact Jaccard self-join of documents on word shingles, as components of linked documents.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more, that is, a distance (1 - similarity) of 0.25 or less.

Most documents share no shingle, so their distance is exactly 1 and no pivot can tell
them apart. The join therefore works in levels, from cheap to thorough:

1. Equal sets collapse to one representative, which ends exact copies of any number.
2. Representatives are compared where they share one of the smallest shingle hashes of
   their sets. Shingles held by few documents give bounded blocks of candidates.
3. Documents whose smallest hashes are mostly held by many others (common passages)
   repeat step 2 with an eight times larger sketch.
4. What is left are large families of near copies. There distances do tell: pivots
   divide them into Voronoi regions, every document within the triangle-inequality
   window of a region is replicated to it, regions are joined exactly in bounded
   pieces, and documents far from all pivots recurse with new pivots.

Joins of whole texts and sets always shuffle, so a run costs the same per document at
every size. A linked pair escapes steps 2 and 3 with a chance below 1e-11; all links are decided on
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.components import connected_components, hooked
from tessera.llm.id_filter import probably_in
from tessera.llm.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Smallest hashes kept per set, and how many of them two linked sets share at least
#: (but for a chance of 3e-12 and 6e-13, by the binomial tail at similarity 0.75).
LEVELS = ((32, 6), (256, 140))
#: A shingle held by more sets than this is common; blocks of rarer ones are paired up.
BLOCK = 32
#: Pivots of one round, bounded by number and by shingles, as they go to every task.
PIVOTS, PIVOT_SHINGLES = 1024, 1_000_000
#: Pivots that vote for the centres of regions.
VOTERS = 64
#: Shingles in one piece of a region.
PIECE_SHINGLES = 200_000


def shingle_sets(texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text index, hash), sorted by both."""
    found = tokens.words(texts)
    count, first = found.counts(), found.first[:-1]
    whole = tokens.grams(found.hashes, SHINGLE_WORDS)
    owner = tokens.text_of_word(found)
    inside = np.flatnonzero(owner[:len(whole)] == owner[SHINGLE_WORDS - 1:]) if len(whole) else np.empty(0, np.int64)
    owners, hashes = [owner[inside]], [whole[inside]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == size)
        if len(short):
            owners.append(short)
            hashes.append(tokens.grams(found.hashes, size)[first[short]])
    owner, values = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set and its smallest hashes, for each text."""
    for texts in tokens.slices(batches):
        owner, values = shingle_sets(texts)
        n = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(n) - n
        rank = np.arange(len(values)) - first[owner]
        digests = []
        for salt in (1, 2):
            total = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(tokens.mix(values + np.uint64(salt)), out=total[1:])
            digests.append((total[first + n] - total[first]).view(np.int64))
        low = rank < LEVELS[0][0]
        yield pa.record_batch([texts.rows.column("doc_id"), pa.array(n), *map(pa.array, digests),
                               _lists(values[low], np.minimum(n, LEVELS[0][0]))],
                              names=["doc_id", "n_shingles", "digest1", "digest2", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in tokens.slices(batches):
        owner, values = shingle_sets(texts)
        n = np.bincount(owner, minlength=len(texts))
        yield pa.record_batch([texts.rows.column("doc_id"), texts.rows.column("common"), pa.array(n), _lists(values, n)],
                              names=["doc_id", "common", "n", "shingles"])


def _candidates(sketches: DataFrame, shared: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b, common) of sketches (doc_id, n, sketch), and the ids of those
    whose links may rest on common shingles alone."""
    held = sketches.select("doc_id", "n", F.explode("sketch").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    held = scratch.save(held.join(often, "shingle"), "held")
    common = held.where(F.col("holders") > BLOCK).groupBy("doc_id", "n").agg(F.count("*").alias("common"))
    blocks = held.where(F.col("holders") <= BLOCK).groupBy("shingle") \
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "n"))).alias("docs"))
    pairs = blocks.select(F.posexplode("docs").alias("at", "x"), "docs") \
        .select("x", F.explode(F.slice("docs", F.col("at") + 2, F.lit(BLOCK))).alias("y")) \
        .where(100 * F.least("x.n", "y.n") >= SIMILARITY_PERCENT * F.greatest("x.n", "y.n")) \
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")) \
        .agg(F.count("*").alias("both"), F.first(F.greatest("x.n", "y.n")).alias("n"))
    need = F.least(F.lit(shared), F.ceil(F.col("n") * SIMILARITY_PERCENT / 100))
    extra = common.select("doc_id", "common")
    pairs = pairs.join(extra.toDF("a", "common_a"), "a", "left").join(extra.toDF("b", "common_b"), "b", "left") \
        .where(F.col("both") + F.coalesce(F.least(
            F.coalesce("common_a", F.lit(0)), F.coalesce("common_b", F.lit(0))), F.lit(0)) >= need)
    return pairs.select("a", "b", "both"), common.where(F.col("common") >= need).select("doc_id")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b").join(left.hint("merge"), "a").join(right.hint("merge"), "b") \
        .where(100 * both >= SIMILARITY_PERCENT * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _joined(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Links that connect what the pairs connect: first each document with the partner it
    shares most with, then all pairs between documents that are still apart."""
    either = pairs.union(pairs.select("b", "a", "both"))
    best = either.groupBy("a").agg(F.max(F.struct("both", -F.col("b"))).alias("top")) \
        .select("a", (-F.col("top.col2")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = scratch.save(_links(best, sets), "links")
    labels = hooked(links)
    apart = pairs.join(labels.toDF("a", "in_a"), "a", "left").join(labels.toDF("b", "in_b"), "b", "left") \
        .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).join(best, ["a", "b"], "left_anti")
    return links.union(scratch.save(_links(apart, sets), "links"))


class _Overlaps:
    """Counts how many shingles a set shares with each of several others."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(x) for x in sets], np.int64)
        values = np.concatenate(sets) if sets else np.empty(0, np.int64)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
        self.sizes = sizes

    def similarity(self, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intersection and union size with each set."""
        low = np.searchsorted(self.values, one, side="left")
        count = np.searchsorted(self.values, one, side="right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(self.owner[at], minlength=len(self.sizes))
        return both, self.sizes + len(one) - both


def _apart(pivots: list[np.ndarray]) -> list[np.ndarray]:
    """Leave out pivots that would be at home with a better one, so that regions overlap little.

    Better is what more of the first pivots would be at home with.
    """
    every, votes = _Overlaps(pivots), np.zeros(len(pivots), np.int64)
    for one in pivots[:VOTERS]:
        both, union = every.similarity(one)
        votes += 2 * both >= union
    kept: list[np.ndarray] = []
    for one in (pivots[i] for i in np.argsort(-votes, kind="stable")):
        both, union = _Overlaps(kept).similarity(one)
        if not (2 * both >= union).any():
            kept.append(one)
    return kept


def _regions(pivots: list[np.ndarray]):
    """Deals sets to the regions of their nearest pivot and of all pivots in the window.

    A document y at home in a region lies within 0.5 of its pivot, so whatever links to
    y lies within 0.75 of that pivot. Two documents with different homes need to meet in
    one region only, so a document visits just the regions before its own. Region -1 takes
    documents at home nowhere; they visit all regions in the window.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = _Overlaps(pivots)
        for batch in batches:
            rows, regions, homes = [], [], []
            for row, one in enumerate(batch.column("shingles")):
                both, union = near.similarity(one.values.to_numpy())
                home = int(np.argmax(both / union))
                at_home = 2 * both[home] >= union[home]
                window = np.flatnonzero(4 * both >= union)
                found = window[window <= home] if at_home else np.append(window, -1)
                rows += [row] * len(found)
                regions += found.tolist()
                homes += (found == home).tolist() if at_home else [False] * len(found)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([taken.column("doc_id"), taken.column("n"), taken.column("shingles"),
                                   pa.array(regions, pa.int64()), pa.array(homes, pa.bool_())],
                                  names=["doc_id", "n", "shingles", "region", "home"])
    return deal


def _join_piece(piece: pa.Table) -> pa.Table:
    """Spanning links between the home documents of one piece and the others."""
    ids = piece.column("doc_id").to_numpy()
    probe = piece.column("probe").to_numpy()
    sets = [x.values.to_numpy() for x in piece.column("shingles")]
    others = np.flatnonzero(~probe)
    known = _Overlaps([sets[i] for i in others])
    group = np.arange(len(others))
    a, b = [], []
    for i in np.flatnonzero(probe):
        both, union = known.similarity(sets[i])
        near = np.flatnonzero(100 * both >= SIMILARITY_PERCENT * union)
        groups, at = np.unique(group[near], return_index=True)
        a += [ids[i]] * len(groups)
        b += ids[others[near[at]]].tolist()
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _family_links(family: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Links within large families of near copies (doc_id, n, shingles), region by region."""
    links = []
    order = F.xxhash64("doc_id")
    while True:
        chosen = family.select("doc_id", "n").orderBy(order, "doc_id").limit(PIVOTS).collect()
        if not chosen:
            return links
        sizes = np.cumsum([row.n for row in chosen])
        chosen = [row.doc_id for row in chosen[:max(1, int(np.searchsorted(sizes, PIVOT_SHINGLES)))]]
        pivots = _apart([np.array(row.shingles, np.int64) for row in
                         family.where(F.col("doc_id").isin(chosen)).orderBy("doc_id").select("shingles").toLocalIterator()])
        dealt = scratch.save(family.mapInArrow(
            _regions(pivots), "doc_id long, n long, shingles array<long>, region long, home boolean"), "regions")
        inside = dealt.where("region >= 0")
        size = inside.groupBy("region").agg(F.ceil(F.sum("n") / PIECE_SHINGLES).alias("pieces"))
        own = F.pmod(order, F.col("pieces"))
        each = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        parts = inside.join(F.broadcast(size), "region")
        probes = parts.where("home").select("region", own.alias("i"), each.alias("j"), "doc_id", "shingles",
                                            F.lit(True).alias("probe"))
        others = parts.select("region", each.alias("i"), own.alias("j"), "doc_id", "shingles",
                              F.lit(False).alias("probe"))
        found = probes.unionByName(others).groupBy("region", "i", "j").applyInArrow(_join_piece, "a long, b long")
        links.append(scratch.save(found, "links"))
        family = dealt.where("region < 0").select("doc_id", "n", "shingles")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Per document its number of distinct shingles and the smallest document it is linked to.

    ``documents`` needs doc_id (long, unique) and text; other columns are ignored. Words
    end at ASCII white space and A-Z count as lower case. A text of one to four words is
    one shingle; a null, empty or blank text has none and links with nothing. Returns
    (doc_id, n_shingles, component_id), one row per document. Links are transitive:
    component_id is the smallest doc_id reachable over any number of links.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.save(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest1 long, digest2 long, sketch array<long>"), "sketches")
    same = ["n_shingles", "digest1", "digest2"]
    first = sketches.where("n_shingles > 0").groupBy(*same) \
        .agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("doc_id"))
    first = scratch.save(first, "first")

    (_, shared), (wide, shared_wide) = LEVELS
    pairs, common = _candidates(first.select("doc_id", F.col("n_shingles").alias("n"), "sketch"), shared, scratch)
    pairs = scratch.save(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), F.lit(False).alias("common"))
    wanted = scratch.save(ends.union(common.withColumn("common", F.lit(True))).groupBy("doc_id")
                          .agg(F.max("common").alias("common")), "wanted")
    # A semi join would be moved below the filter and shuffle all texts; the wanted ids are distinct.
    sets = scratch.save(probably_in(texts, wanted).join(wanted.hint("merge"), "doc_id").mapInArrow(
        _whole_sets, "doc_id long, common boolean, n long, shingles array<long>"), "sets")
    wider = sets.where("common").select("doc_id", "n", F.slice("shingles", 1, wide).alias("sketch"))
    more, family = _candidates(wider, shared_wide, scratch)
    pairs = pairs.union(more).groupBy("a", "b").agg(F.max("both").alias("both"))
    links = _joined(scratch.save(pairs, "pairs"), sets, scratch)
    for found in _family_links(scratch.save(sets.drop("common").join(family, "doc_id", "left_semi"), "family"), scratch):
        links = links.union(found)

    labels = connected_components(links, scratch).withColumnRenamed("id", "first_id")
    first = first.select(*same, F.col("doc_id").alias("first_id")).join(labels, "first_id", "left")
    on = [sketches[c] == first[c] for c in same]
    return scratch.result(sketches.join(first, on, "left").select(
        "doc_id", sketches.n_shingles, F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    ``documents`` needs doc_id and text. Every row counts as a document of its own, so
    doc_id may be null or repeated: rows without doc_id are compared like all others, and
    of copies that share a doc_id one stays. The smallest doc_id of a group is kept, null
    last. Texts without words are only copies of each other if they share their doc_id.
    """
    scratch = Scratch(documents.sparkSession)
    rows = scratch.numbered(documents, "rows")
    groups = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"), "_row")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = groups.join(rows.select("_row", "doc_id", order.alias("order")), "_row") \
        .groupBy(F.when(~by_id, F.col("component_id")), F.when(by_id, F.col("doc_id"))) \
        .agg(F.min("order").alias("first")).select("first._row")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(documents.columns)
