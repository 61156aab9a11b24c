"""Near-duplicate texts by BagMinHash signatures and exact multiset overlap.

A text is the multiset of its five-word shingles.  Each shingle runs Poisson
processes over its weight, one for each level of a doubling scale, and every point
falls into a random slot; a slot keeps its earliest point.  Two texts agree in a
slot with the probability of their weighted Jaccard similarity.  Only points before
the latest slot's time matter, so most shingles are done after one or two.

Bands of slots bring similar texts together in buckets.  There, every text is
compared to one leader, which links most groups of copies.  Texts of buckets that
stay apart meet again by their rarest shingles, of which texts that share a long
common passage but differ otherwise have none in common.  They are compared to some
leaders at a time, and only if no link joins them yet, until no pair is left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .words import mixed, text_bytes, text_slices, word_hashes

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: At a similarity of 0.8, 28 bands of 6 slots miss one pair in 5000.
BANDS, BAND_SLOTS = 28, 6
#: How many leaders a bucket of rare shingles has at first, and how many times as many in each further round.
FIRST_LEADERS, LEADERS_GROW = 16, 16
#: Shingles are counted by hash in this many counters, whatever the size of the corpus.
COUNTERS = 1 << 18
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: number of the text, hash and count.

    A text of fewer words than a shingle has one, of all its words.
    """
    words, upto = word_hashes(*text_bytes(texts))
    n = np.diff(upto, prepend=0)
    count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), count)
    first = np.arange(len(doc)) + (upto - n - np.cumsum(count) + count)[doc]
    key = np.zeros(len(doc), np.uint64)
    for j in range(SHINGLE_WORDS):
        key *= _STEP
        inside = first + j < upto[doc]
        key[inside] += words[(first + j)[inside]]
    key = mixed(key)
    _, at, weight = np.unique(key ^ mixed(doc.astype(np.uint64)), return_index=True, return_counts=True)
    return doc[at], key[at], weight


def bag_signatures(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, docs: int, slots: int) -> np.ndarray:
    """The time of the earliest point in each slot, for each text."""
    levels = [(doc, key, np.zeros(len(doc)), np.ones(len(doc)), weight)]
    low = 1
    while (more := weight > low).any():
        size = np.full(more.sum(), float(low))
        levels.append((doc[more], mixed(key[more] + np.uint64(low * int(_MIX) % (1 << 64))), size, size, weight[more]))
        low *= 2
    doc, state, low, width, weight = (np.concatenate(x) for x in zip(*levels))
    time, best = np.zeros(len(doc)), np.full(docs * slots, np.inf)
    while len(doc):
        state = mixed(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / width
        draw = mixed(state ^ _MIX)
        slot = doc * slots + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        # Of a level that the weight only reaches into, the points above the weight don't count.
        inside = low + width * ((draw >> np.uint64(32)) * 2.0 ** -32) < weight
        np.minimum.at(best, slot[inside], time[inside])
        on = time < best.reshape(docs, slots).max(1)[doc]
        doc, state, low, width, weight, time = (x[on] for x in (doc, state, low, width, weight, time))
    return best.reshape(docs, slots)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by a hash for each band of its signature; a text without words has none."""
    powers = np.array([pow(int(_STEP), j, 1 << 64) for j in range(BAND_SLOTS)], np.uint64)
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            part = batch.slice(piece.start, piece.stop - piece.start)
            times = bag_signatures(*weighted_shingles(part.column("text")), len(part), BANDS * BAND_SLOTS)
            values = times.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(part), BANDS, BAND_SLOTS)
            bands = mixed((values * powers).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _MIX).view(np.int64)
            some = np.isfinite(times[:, 0])
            ends = np.concatenate([[0], np.cumsum(some * BANDS)])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(bands[some].ravel()))], ["id", "key", "bands"])


def weighted_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """The overlap of two texts' shingle multisets: common by all."""
    out = []
    for piece in text_slices(left, right):
        (a, x, m), (b, y, n) = (weighted_shingles(side[piece]) for side in (left, right))
        pairs = piece.stop - piece.start
        _, i, j = np.intersect1d(x ^ mixed(a.astype(np.uint64)), y ^ mixed(b.astype(np.uint64)), True, True)
        common = np.bincount(a[i], np.minimum(m[i], n[j]), pairs)
        out.append(common / np.maximum(np.bincount(a, m, pairs) + np.bincount(b, n, pairs) - common, 1))
    return pa.array(np.concatenate(out) if out else np.zeros(0))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal or linked by shingle overlaps of `similarity` or more.

    Returns the id, class_id (the smallest id of the group) and kept (it is that id),
    one row for each row of `docs`.

    Equal texts are one group, empty ones too.  A null text, and a row with a null id,
    is in no group but kept.  Rows that repeat an id share its group, and all are kept
    if one is.  Words are runs of other than ASCII white space.  An empty table gives
    an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.md5(text_col).alias("key"))
    coded = materialize(rows.mapInArrow(_bands, "id long, key string, bands array<long>"), "signatures")
    texts = coded.where("key is not null and id is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    known = coded.select("id", "key").join(texts.select("key", "first"), "key", "left")
    grouped = known.join(_linked_texts(rows, texts, similarity).withColumnRenamed("id", "first"), "first", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return grouped.select(F.col("id").alias(id_col), group.alias("class_id"), F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"))


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of these texts fall into each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            _, key, _ = weighted_shingles(batch.column("text")[piece])
            counts += np.bincount((key % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["counter", "n"])


def rare_shingles(texts: pa.Array, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each text, enough that two similar texts share one.

    Returns the number of the text, a hash, the text's size, how many of its shingles are no rarer, and
    whether the shingle leads.  Of two texts with an overlap of `similarity` or more, a leading shingle of the
    smaller is among those of the larger, and from there on both have enough left for the overlap.
    Rarity is only roughly known, but any order that is the same for all texts gives right results.
    """
    doc, key, weight = weighted_shingles(texts)
    ends = np.cumsum(weight)
    repeat = np.arange(weight.sum()) - np.repeat(ends - weight, weight)
    doc, key = np.repeat(doc, weight), np.repeat(key, weight)
    order = np.lexsort((repeat, key, counts[(key % np.uint64(COUNTERS)).astype(np.int64)], doc))
    doc, key, repeat = doc[order], key[order], repeat[order]
    size = np.bincount(doc, minlength=len(texts))
    place, size = np.arange(len(doc)) - (np.cumsum(size) - size)[doc], size[doc]
    # The smallest overlaps with a text of any size, and with one that is no smaller.
    least, same = (np.ceil(share * size - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
    some = place <= size - least
    bucket = mixed(key + repeat.astype(np.uint64) * _MIX).view(np.int64)
    return tuple(x[some] for x in (doc, bucket, size, size - place, place <= size - same))


def _by_rare_shingle(texts: DataFrame, similarity: float) -> DataFrame:
    """A row for each text and each of its rare shingles, as bucket."""
    counts = np.zeros(COUNTERS, np.int64)
    found = texts.mapInArrow(_shingle_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                doc, *columns = rare_shingles(batch.column("text")[piece], counts, similarity)
                ids = batch.column("id")[piece].take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "bucket", "size", "rest", "leads"])
    return texts.mapInArrow(rows, "id long, bucket long, size long, rest long, leads boolean")


def _linked_texts(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The component of every text that is linked to another, by its first id."""
    placed = texts.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(placed.join(shared, "bucket"), "buckets")
    # The text that meets most others is most likely the one that they were copied from: it leads.
    central = members.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = members.join(central, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("b"))
    wanted = central.select("id").join(texts.select("key", F.col("first").alias("id")), "id")
    compared = materialize(rows.join(wanted, ["id", "key"]).dropDuplicates(["id", "key"]).select("id", "text"), "texts")
    overlap = F.arrow_udf(weighted_jaccard, "double")

    def linked(pairs: DataFrame) -> DataFrame:
        """The groups, as a and b, of the similar texts among `pairs` (x and y, each an id and its group)."""
        pairs = pairs.where("x.id <> y.id").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()
        sides = (pairs.join(compared.select(F.col("id").alias("a_id"), F.col("text").alias("left")), F.col("x.id") == F.col("a_id"))
                 .join(compared.select(F.col("id").alias("b_id"), F.col("text").alias("right")), F.col("y.id") == F.col("b_id")))
        return materialize(sides.where(overlap("left", "right") >= similarity).select(
            F.col("x.group").alias("a"), F.col("y.group").alias("b")), "links")

    def grouped(buckets: DataFrame) -> DataFrame:
        return buckets.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")

    text = lambda id_col, group_col: F.struct(F.col(id_col).alias("id"), F.col(group_col).alias("group"))
    first = members.join(leaders, "bucket").select(text("id", "id").alias("x"), text("b", "b").alias("y"))
    groups = connected_components(linked(first)).withColumnRenamed("node", "id")
    # Buckets whose texts are still apart are split by rare shingles, which texts with little but a common passage don't share.
    apart = grouped(members.where("n > 2")).groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    unsettled = members.join(apart, "bucket", "left_semi").select("id").distinct()
    rare = _by_rare_shingle(compared.join(unsettled, "id", "left_semi"), similarity)
    members, begin, end = materialize(rare, "rare_shingles"), 1, FIRST_LEADERS
    while True:
        # Leaders come in an order that is the same in all buckets, a share of each bucket at a time.
        turn = F.floor((F.xxhash64("id") / 2.0 ** 64 + 0.5) * F.col("n")) + 1
        buckets = grouped(members).groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), F.max("leads").alias("led")
        ).where("low <> high and led").select("bucket", "n")
        waiting = materialize(grouped(members).join(buckets.where(F.col("n") >= begin), "bucket").withColumn("turn", turn), "open")
        if waiting.isEmpty():
            return groups
        leaders = waiting.where(F.col("leads") & F.col("turn").between(begin, end)).select(
            "bucket", F.col("id").alias("b"), F.col("group").alias("theirs"), F.col("size").alias("b_size"), F.col("rest").alias("b_rest"))
        common = (F.col("size") + F.col("b_size")) * (similarity / (1 + similarity)) - 1e-6
        pairs = waiting.join(leaders, "bucket").where((F.col("group") != F.col("theirs")) & (F.least("rest", "b_rest") >= common))
        # Only links between groups are new; they join groups, and single texts to groups.
        joined = connected_components(linked(pairs.select(text("id", "group").alias("x"), text("b", "theirs").alias("y"))))
        roots = joined.select(F.col("node").alias("component"), F.col("component").alias("root"))
        groups = materialize(groups.join(roots, "component", "left").select("id", F.coalesce("root", "component").alias("component")).union(
            joined.join(groups, F.col("node") == F.col("id"), "left_anti").select("node", "component")), "groups")
        begin, end = end + 1, end * LEADERS_GROW
