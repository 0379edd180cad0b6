"""Near-duplicate documents by DartMinHash signatures and verified links.

Every shingle of a text owns a region of its weight.  Darts with hashed arrival times fall on the
regions; a dart also names one of ``COORDINATES`` coordinates, and the earliest dart of each
coordinate is the signature.  Only darts up to a time that suffices to fill all coordinates are
thrown, so the work per text is its length plus the size of the signature.  Two texts share a
coordinate with the probability of their weighted similarity.

Signatures are cut into bands.  In every bucket of equal bands the texts are compared with one
leader, not with each other.  The leader is the text with the most neighbours over all its
buckets, usually the original of a family of copies, so that this connects nearly all of them.
Strays, which are not connected with their bucket's leader, are then held against the whole
bucket: bitmaps of their shingles are compared in blocks, which rules out nearly all pairs that
are not similar and none that are.
Each link is verified on the full texts.

Texts without words are near duplicates of nothing.  Only ``doc_id`` and ``text`` are read; rows
with the same words always share a class, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.llm.runs import mixed, run_hashes, slices, text_bytes
from shelfmark.llm.shingles import layered, shingles, weighted_similarity, words
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

SIMILARITY = 0.8
#: 32 bands of 5 coordinates miss a link of similarity 0.8 with a probability of 3 in a million.
BANDS, ROWS = 32, 5
COORDINATES = BANDS * ROWS
#: 64-bit words in the bitmap of a text.
BITMAP = 64
#: Texts of either side in a block of comparisons.
BLOCK = 256


def layered_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weighted word shingles of texts, sorted within each text, and their offsets."""
    hashes, _, _, at = words(*text_bytes(column))
    values, offsets = shingles(hashes, at)
    return layered(values, offsets), offsets


def signatures(elements: np.ndarray, offsets: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Earliest dart of every coordinate: an array of texts by coordinates (no elements: zeros)."""
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), coordinates), np.uint64)
    # coordinates * (log(coordinates) + 4) darts leave a text with an empty coordinate in 2 of 100 cases
    late = coordinates * (np.log(coordinates) + 4) / np.maximum(sizes, 1)
    open_rows = np.flatnonzero(sizes)
    while len(open_rows):
        lengths = sizes[open_rows]
        row = np.repeat(np.arange(len(open_rows)), lengths)
        state = elements[np.concatenate([np.arange(offsets[r], offsets[r + 1]) for r in open_rows])]
        limit, time = late[open_rows][row], np.zeros(len(row))
        slots, times, darts = [], [], []
        while len(row):
            state = mixed(state)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            hit = time < limit
            row, state, limit, time = row[hit], state[hit], limit[hit], time[hit]
            dart = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            slots.append(row * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))
            times.append(time)
            darts.append(dart)
        slots, times, darts = map(np.concatenate, (slots, times, darts))
        order = np.argsort(-times, kind="stable")  # of equal slots, the last written is the earliest
        found = np.zeros(len(open_rows) * coordinates, np.uint64)
        found[slots[order]] = darts[order]
        found = found.reshape(-1, coordinates)
        full = (found > 0).all(axis=1)
        out[open_rows[full]] = found[full]
        open_rows = open_rows[~full]
        late[open_rows] *= 2
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, node, bands`` of every text with words.  ``node`` stands for all texts
    of one signature, which are copies but for case, marks and spacing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            elements, offsets = layered_shingles(batch.column("text"))
            darts = signatures(elements, offsets)
            filled = np.diff(offsets) > 0
            flat = darts[filled].reshape(-1)
            at = np.arange(0, len(flat) + 1, ROWS)
            bands = run_hashes(flat, at[:-1], at[1:]) + np.tile(np.arange(BANDS, dtype=np.uint64), int(filled.sum()))
            at = np.arange(0, len(flat) + 1, COORDINATES)
            node = run_hashes(flat, at[:-1], at[1:])
            kept = batch.filter(pa.array(filled))
            yield pa.record_batch(
                [kept.column("doc_id"), kept.column("text_hash"), pa.array(node.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)), bands.view(np.int64))],
                ["doc_id", "text_hash", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, node long, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``similarity`` of the full texts of nodes ``a`` and ``b`` to each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 1 << 20):
            (a, at_a), (b, at_b) = (layered_shingles(batch.column(c)) for c in ("text_a", "text_b"))
            found = [weighted_similarity(a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]) for i in range(batch.num_rows)]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, similarity double")


def bitmaps(texts: DataFrame) -> DataFrame:
    """``node, size, bits``: the number of shingles and a bitmap in which each of them flips a bit.

    Two bitmaps differ in no more bits than there are shingles in only one of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            elements, offsets = layered_shingles(batch.column("text"))
            sizes, bits = np.diff(offsets), np.zeros(batch.num_rows * BITMAP, np.uint64)
            word = np.repeat(np.arange(batch.num_rows) * BITMAP, sizes) + (elements >> np.uint64(6)).astype(np.int64) % BITMAP
            np.bitwise_xor.at(bits, word, np.uint64(1) << (elements & np.uint64(63)))
            at = pa.py_buffer(np.arange(0, 8 * len(bits) + 1, 8 * BITMAP, dtype=np.int32))
            bits = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, at, pa.py_buffer(bits)])
            yield pa.record_batch([batch.column("node"), pa.array(sizes, pa.int64()), bits], ["node", "size", "bits"])

    return texts.select("node", "text").mapInArrow(run, "node long, size long, bits binary")


def stray_pairs(known: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different components in one bucket whose bitmaps allow the ``similarity``.

    ``known`` has ``bucket, node, n, component, main``: the bucket's size and its leader's component.
    Only strays, whose component is not ``main``, are held against their bucket.  Both sides are
    dealt over blocks of bounded size, so a large bucket is shared by many tasks.
    """

    most_apart = (1 - similarity) / (1 + similarity) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets = batch.column("rows").flatten(), batch.column("rows").offsets.to_numpy()
            stray, node, component, size = (rows.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            bits = text_bytes(rows.field(4))[0].view(np.uint64).reshape(-1, BITMAP)
            found = [np.empty((2, 0), np.int64)]
            for start, end in zip(offsets - offsets[0], offsets[1:] - offsets[0], strict=False):
                one, two = start + np.flatnonzero(stray[start:end]), start + np.flatnonzero(~stray[start:end])
                for a in one:
                    others = two[component[two] != component[a]]
                    apart = np.bitwise_count(bits[others] ^ bits[a]).sum(axis=1, dtype=np.int64)
                    b = node[others[apart <= (size[others] + size[a]) * most_apart]]
                    found.append(np.stack([np.minimum(b, node[a]), np.maximum(b, node[a])]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    strays = known.filter("component <> main").groupBy("bucket").agg(F.count("*").alias("strays"))
    rows = materialize(known.join(strays, "bucket"))
    bits = materialize(bitmaps(texts.join(rows.select("node").distinct(), "node", "left_semi")))
    rows = rows.join(bits, "node")

    def side(stray: bool) -> DataFrame:
        own, other = ("strays", "n") if stray else ("n", "strays")
        blocks = {c: F.ceil(F.col(c) / BLOCK).cast("int") for c in (own, other)}
        return (rows.filter("component <> main" if stray else "true")
                .select("bucket", F.pmod(F.xxhash64("node"), blocks[own]).cast("int").alias(own),
                        F.explode(F.sequence(F.lit(0), blocks[other] - 1)).alias(other),
                        F.struct(F.lit(stray).alias("stray"), "node", "component", "size", "bits").alias("row")))

    blocks = side(True).unionByName(side(False)).groupBy("bucket", "strays", "n").agg(F.collect_list("row").alias("rows"))
    return blocks.select("rows").mapInArrow(run, "a long, b long").distinct()


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, class_id, links``: documents connected by links of at least ``similarity``.

    ``class_id`` is the smallest doc_id of the class; ``links`` counts the verified links that
    hold the document's words in it.  Documents without words are classes of their own.
    """
    rows = materialize(sketch(docs))
    nodes = rows.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("bands").alias("bands"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    active = materialize(buckets.join(shared, "bucket"))
    central = active.groupBy("node").agg(F.sum("n").alias("neighbours"))
    wanted = nodes.join(central, "node").select("node", "row.*")
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    texts = materialize(keyed.join(wanted, keyed["id"].eqNullSafe(wanted["doc_id"]) & (keyed["hash"] == wanted["text_hash"]))
                        .groupBy("node").agg(F.first("text").alias("text")))
    leaders = active.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("neighbours", "node")).alias("leader"))
    led = materialize(active.join(leaders, "bucket"))
    pairs = led.filter("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = materialize(verified(pairs, texts).filter(F.col("similarity") >= similarity).select("a", "b"))
    connected = materialize(components(links))
    known = (led.join(connected, "node", "left")
             .join(connected.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader", "left")
             .select("bucket", "node", "n", F.coalesce("component", "node").alias("component"), F.coalesce("main", "leader").alias("main")))
    across = stray_pairs(known, texts, similarity)
    links = links.unionByName(verified(across, texts).filter(F.col("similarity") >= similarity).select("a", "b"))
    links = materialize(links.distinct())
    ends = links.select(F.col("a").alias("node")).unionAll(links.select("b")).groupBy("node").agg(F.count("*").alias("links"))
    grouped = (nodes.select("node").join(components(links), "node", "left").join(ends, "node", "left")
               .select("node", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links")))
    placed = materialize(rows.select("doc_id", "text_hash", "node").join(grouped, "node"))
    first = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    wordless = keyed.join(rows, keyed["id"].eqNullSafe(rows["doc_id"]) & (keyed["hash"] == rows["text_hash"]), "left_anti")
    return (placed.join(first, "component").select("doc_id", "text_hash", "class_id", "links")
            .unionByName(wordless.select(F.col("id").alias("doc_id"), F.col("hash").alias("text_hash"),
                                         F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents of ``docs`` with the smallest id of their class, with all their columns."""
    found = classes(docs, similarity).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "text_hash")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and whether it is the one to keep."""
    found = classes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
