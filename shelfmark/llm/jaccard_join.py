"""All links between documents whose sets of word shingles are nearly equal, and what they connect.

A document is the set of its 3-word shingles: words are runs without white space, A-Z count as a-z,
and a text of one or two words has a single shingle.  Two documents link when their sets have a Jaccard
similarity of at least ``percent``.  The join is exact but for collisions of 64-bit hashes:

1. Equal sets become one node, so copies cost nothing further.
2. Sets are dealt into tiles by size.  Linked sets are close in size, so they meet in a tile, and they
   differ in at most ``d`` shingles there.  A tile cuts the shingles into ``d + 1`` parts by their hash;
   linked sets agree in at least one whole part.  Only nodes that share a part are compared.
3. Each node is compared with the node of its part that shares most parts with others, usually the
   original of a family of copies.  Nodes that this leaves outside the component of that node are held
   against all nodes of the part, in blocks.
4. Every comparison starts with bitmaps in which each shingle flips a bit.  Differing bits bound the
   common shingles from above; only pairs that may link have their sorted sets intersected.

No document is left out, whatever its length or the number of its copies.  A null or blank text has an
empty set and links with nothing.  Rows repeated with one id, and null ids, take part like others; a
component of null ids alone has a null ``component_id``.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.llm.runs import mixed, offsets_of, run_hashes, slices, spans, text_bytes
from shelfmark.llm.shingles import shingles
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

SIZE, PERCENT = 3, 90
#: Ratio of the largest to the smallest set that starts in a tile.
TILE_RATIO = 1.3
#: 64-bit words in a bitmap, and nodes in a block of comparisons.
BITMAP, BLOCK = 64, 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[32, *range(9, 14)]] = 0


def shingle_sets(column: pa.Array, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and their offsets."""
    data, offsets = text_bytes(column)
    # A zero after every text keeps its last word apart from the next text; no UTF-8 text has a byte 0xFF.
    lengths = np.diff(offsets)
    spaced = np.zeros(len(data) + len(lengths), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)] = np.where(data == 0, 0xFF, _LOWER[data])
    bounds = offsets + np.arange(len(offsets))
    inside = np.concatenate([[False], spaced > 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    values, at = shingles(run_hashes(spaced, starts, ends), np.searchsorted(starts, bounds), size)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh], offsets_of(np.bincount(row[fresh], minlength=len(at) - 1))


def tile_bounds(most: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each tile up to size ``most``, and the number of its parts."""
    edges, parts = [1], []
    while edges[-1] <= most:
        largest = max(edges[-1], int(edges[-1] * TILE_RATIO))
        both = largest + largest * 100 // percent
        parts.append(both * (100 - percent) // (100 + percent) + 1)
        edges.append(largest + 1)
    return np.array(edges), np.array(parts, np.int64)


def part_keys(elements: np.ndarray, offsets: np.ndarray, parts: np.ndarray, seeds: np.ndarray, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of every set and the sets they belong to; equal parts have equal keys.

    Sets that agree in an empty part only would meet too many others, so they are cut anew by other
    hashes and share one of those parts as well.
    """
    sizes, first = np.diff(offsets), offsets_of(parts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    part = (mixed(elements ^ seeds[row]) % parts[row].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(first[-1], np.uint64)
    np.add.at(sums, first[row] + part, mixed(elements))
    owner = np.repeat(np.arange(len(sizes)), parts)
    places = mixed(seeds[owner] + (np.arange(first[-1]) - first[owner]).astype(np.uint64))
    keys = mixed(sums ^ places)
    empty = np.ones(first[-1], bool)
    empty[first[row] + part] = False
    empty = np.flatnonzero(empty)
    if len(empty) and depth < 8:
        again = owner[empty]
        more, more_owner = part_keys(elements[spans(offsets[again], sizes[again])], offsets_of(sizes[again]), parts[again], places[empty], depth + 1)
        keys, owner = np.concatenate([np.delete(keys, empty), more]), np.concatenate([np.delete(owner, empty), again[more_owner]])
    return keys, owner


def tile_keys(elements: np.ndarray, offsets: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which sets meet all that they may link with, and the offsets of each set's keys."""
    sizes = np.diff(offsets)
    edges, parts = tile_bounds(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(edges, sizes, side="right") - 1
    # The largest partner of the tile below may reach into this one.
    reached = (own > 0) & (sizes <= (edges[np.maximum(own, 0)] - 1) * 100 // percent)
    rows = np.concatenate([np.flatnonzero(sizes), np.flatnonzero(reached)])
    tiles = np.concatenate([own[sizes > 0], own[reached] - 1])
    # With one part, linked sets are equal, and equal sets are one node.
    rows, tiles = rows[parts[tiles] > 1], tiles[parts[tiles] > 1]
    keys, owner = part_keys(elements[spans(offsets[rows], sizes[rows])], offsets_of(sizes[rows]), parts[tiles], mixed(tiles))
    order = np.argsort(rows[owner], kind="stable")
    return keys[order], offsets_of(np.bincount(rows[owner], minlength=len(sizes)))


def sketch(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, keys`` of every document; without words ``node`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            elements, offsets = shingle_sets(batch.column("text"))
            keys, at = tile_keys(elements, offsets, percent)
            sizes, node = np.diff(offsets), run_hashes(elements, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(node, mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(keys.view(np.int64)))],
                ["doc_id", "text_hash", "n_shingles", "node", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash long, n_shingles long, node long, keys array<long>")


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(8 * offsets), pa.py_buffer(values)]).cast(pa.binary())


def compared_sets(texts: DataFrame) -> DataFrame:
    """``node, size, bits, elements``: the number of shingles, their bitmap and their sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            elements, offsets = shingle_sets(batch.column("text"))
            sizes, bits = np.diff(offsets), np.zeros(batch.num_rows * BITMAP, np.uint64)
            word = np.repeat(np.arange(batch.num_rows) * BITMAP, sizes) + (elements >> np.uint64(6)).astype(np.int64) % BITMAP
            np.bitwise_xor.at(bits, word, np.uint64(1) << (elements & np.uint64(63)))
            yield pa.record_batch([batch.column("node"), pa.array(sizes, pa.int64()),
                                   _binary(bits, np.arange(batch.num_rows + 1) * BITMAP), _binary(elements, offsets)],
                                  ["node", "size", "bits", "elements"])

    return texts.select("node", "text").mapInArrow(run, "node long, size long, bits binary, elements binary")


def may_link(differing_bits: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may link, by the differing bits of their bitmaps and the sum of both sizes.

    Sets differ in at least as many shingles as bits, so ``(sizes - bits) / 2`` bounds what they share.
    """
    return 100 * (sizes - differing_bits) >= percent * (sizes + differing_bits)


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs of nodes ``a, b`` that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "elements_a", 1 << 22):
            bits_a, bits_b = (text_bytes(batch.column(c))[0].view(np.uint64).reshape(-1, BITMAP) for c in ("bits_a", "bits_b"))
            (a, at_a), (b, at_b) = (text_bytes(batch.column(c)) for c in ("elements_a", "elements_b"))
            a, b, at_a, at_b = a.view(np.uint64), b.view(np.uint64), at_a // 8, at_b // 8
            sizes = np.diff(at_a) + np.diff(at_b)
            links = may_link(np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64), sizes, percent)
            for i in np.flatnonzero(links):
                common = len(np.intersect1d(a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]], assume_unique=True))
                links[i] = 100 * common >= percent * (sizes[i] - common)
            yield batch.select(["a", "b"]).filter(pa.array(links))

    sides = [sets.select(F.col("node").alias(k), F.col("bits").alias(f"bits_{k}"), F.col("elements").alias(f"elements_{k}")) for k in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", "bits_a", "bits_b", "elements_a", "elements_b").mapInArrow(run, "a long, b long")


def stray_pairs(known: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``a, b`` of nodes in one part but different components that may link by their bitmaps.

    ``known`` has ``key, node, component, main``; nodes whose component is not ``main`` are held against
    all nodes of their part.  Both sides come in blocks of about ``BLOCK`` nodes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for k in range(batch.num_rows):
                one, two = (batch.column(c)[k].values for c in ("strays", "others"))
                (node, component, size, bits), (nodes, all_components, sizes, all_bits) = (
                    (*(side.field(i).to_numpy(zero_copy_only=False) for i in range(3)),
                     text_bytes(side.field(3))[0].view(np.uint64).reshape(-1, BITMAP)) for side in (one, two))
                for i in range(len(node)):
                    apart = np.bitwise_count(all_bits ^ bits[i]).sum(axis=1, dtype=np.int64)
                    other = nodes[may_link(apart, sizes + size[i], percent) & (all_components != component[i])]
                    found.append(np.stack([np.minimum(other, node[i]), np.maximum(other, node[i])]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    open_parts = known.filter("component <> main").groupBy("key").agg(F.count("*").alias("n_strays"))
    rows = materialize(known.join(open_parts, "key").join(sets.select("node", "size", "bits"), "node"))

    def blocks(side: DataFrame, count: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / BLOCK)).alias("block")
        return side.groupBy("key", block).agg(F.collect_list(F.struct("node", "component", "size", "bits")).alias(name)).drop("block")

    pairs = blocks(rows.filter("component <> main"), "n_strays", "strays").join(blocks(rows, "n", "others"), "key")
    return pairs.select("strays", "others").mapInArrow(run, "a long, b long").distinct()


def links_and_nodes(docs: DataFrame, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` that connect all linked nodes, and ``doc_id, n_shingles, node`` of every document."""
    rows = materialize(sketch(docs, percent))
    parts = rows.filter("node IS NOT NULL").select("node", F.explode("keys").alias("key"))
    shared = parts.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("key")
    met = materialize(parts.join(shared, "key").distinct())
    central = met.groupBy("node").agg(F.count("*").alias("parts"))
    leaders = met.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("parts", "node")).alias("leader"), F.count("*").alias("n"))
    led = materialize(met.join(leaders, "key"))

    chosen = rows.join(central.select("node"), "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).select("node", "row.*")
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    texts = keyed.join(chosen, keyed["id"].eqNullSafe(chosen["doc_id"]) & (keyed["hash"] == chosen["text_hash"])).select("node", "text")
    # A row repeated as a whole would give its node twice.
    sets = materialize(compared_sets(texts).dropDuplicates(["node"]))

    pairs = led.filter("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = materialize(linked(pairs, sets, percent))
    connected = materialize(components(links))
    known = (led.join(connected, "node", "left")
             .join(connected.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader", "left")
             .select("key", "node", "n", F.coalesce("component", "node").alias("component"), F.coalesce("main", "leader").alias("main")))
    more = materialize(linked(stray_pairs(known, sets, percent), sets, percent))
    return links.unionByName(more), rows.select("doc_id", "n_shingles", "node")


def linked_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document: the smallest id it is connected with."""
    links, rows = links_and_nodes(docs, percent)
    joined = rows.join(components(links), "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    first = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and its component of linked documents."""
    return linked_components(read_table(spark, data_dir, "documents"))
