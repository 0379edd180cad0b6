"""Find benchmark items inside documents, so that they can be kept out of training data.

Windows as long as a benchmark item slide over each text.  Every window that shares enough
shingles with the benchmark (no other can match) gets a SimHash fingerprint of its weighted word
shingles.
The 64 bits are cut into four blocks, each with a radius of its own.  A fingerprint within the whole
radius is within that of a block at least, so the blocks give all of them.  Those candidates are
decided by the exact weighted similarity of window and item.  Long texts are searched piece by piece.

An item of fewer than five words is found only in texts of exactly its words; items and texts
without words match nothing.  Repeated items are reported each.  Only ids and texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.runs import mixed, slices, text_bytes
from shelfmark.llm.shingles import layered, shingles, weighted_similarity, words
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

SIMILARITY = 0.8
#: Fingerprints of a pair with similarity 0.8 differ in 9 of 64 bits on average; over 23 differ
#: once in a million cases.
RADIUS = 23
#: Benchmark text that is sent to all tasks at once; a larger benchmark is searched in parts.
BLOCK_BYTES = 16 << 20

#: Radius of each block of 16 bits.  If all four were exceeded, so would be the whole radius.
BLOCK_RADIUS = [(RADIUS + 1 + k) // 4 - 1 for k in range(4)]
#: Windows of a text, and pairs of a window and an item, that are compared at a time.
WINDOWS, PAIRS = 1 << 15, 1 << 23


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the +1 / -1 votes of every shingle for the 64 bits."""
    votes = np.unpackbits(mixed(hashes).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """The 64 bits of each row of votes as four blocks of 16."""
    return np.packbits(votes > 0, axis=1).view(np.uint16)


class Items:
    """Benchmark items by length, with their fingerprints cut into blocks."""

    def __init__(self, ids: list, texts: list[str | None]):
        hashes, _, _, at = words(*text_bytes(pa.array(texts, pa.string())))
        self.ids, (flat, offsets) = ids, shingles(hashes, at)
        self.shingles = [flat[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        self.all = np.unique(flat)
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(s) for s in self.shingles} - {0}:
            own = np.array([k for k, s in enumerate(self.shingles) if len(s) == size])
            self.by_size[size] = own, _fingerprints(np.array([_sums(self.shingles[k])[-1] for k in own]))

    def near(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (window, item) of fingerprints within the radius, found by their blocks."""
        own, known = self.by_size[size]
        step = max(1, PAIRS // len(own))
        for a in range(0, len(prints), step):
            part = prints[a : a + step]
            candidates = np.zeros((len(part), len(own)), bool)
            for k, radius in enumerate(BLOCK_RADIUS):
                values, place = np.unique(part[:, k], return_inverse=True)  # windows side by side share blocks
                candidates |= (np.bitwise_count(values[:, None] ^ known[:, k]) <= radius)[place]
            window, item = np.nonzero(candidates)
            close = np.bitwise_count(part[window] ^ known[item]).sum(axis=1) <= RADIUS
            yield from zip((a + window[close]).tolist(), own[item[close]].tolist(), strict=True)

    def _close(self, text: np.ndarray, size: int, length: int, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (start, item) of the windows at ``starts`` and items with close fingerprints."""
        for own in np.split(starts, np.flatnonzero(np.diff(starts // WINDOWS)) + 1) if len(starts) else ():
            sums = _sums(text[own[0] : own[-1] + length])
            at = own - own[0]
            for w, k in self.near(size, _fingerprints(sums[at + length] - sums[at])):
                yield int(own[w]), k

    def find(self, text: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Per item in a text of the given shingles: its best ``similarity, start, end``."""
        best: dict[int, tuple[float, int, int]] = {}
        shared = np.concatenate([[0], np.cumsum(np.isin(text, self.all))])
        for size in self.by_size:
            length = min(size, len(text))
            least = int(np.ceil(similarity * (length + size) / (1 + similarity) - 1e-9))
            starts = np.flatnonzero(shared[length:] - shared[:-length] >= max(1, least))
            for start, k in self._close(text, size, length, starts):
                both = np.concatenate([text[start : start + length], self.shingles[k]])
                both = layered(both, np.array([0, length, len(both)]))
                found = weighted_similarity(both[:length], both[length:])
                if found >= similarity and found > best.get(k, (0,))[0]:
                    best[k] = found, start, start + length
        return best


def _search(docs: DataFrame, items: Items, kind: str, similarity: float) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(items)
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            hashes, first, last, at = words(data, bounds)
            flat, offsets = shingles(hashes, at)
            if not len(flat) or not len(known.all):
                continue
            hit = known.all[np.minimum(np.searchsorted(known.all, flat), len(known.all) - 1)] == flat
            rows, found = [], []
            for r in np.unique(np.searchsorted(offsets, np.flatnonzero(hit), side="right") - 1).tolist():
                for k, (share, a, b) in known.find(flat[offsets[r] : offsets[r + 1]], similarity).items():
                    start, end = first[at[r] + a], last[min(at[r] + b + 3, at[r + 1] - 1)]
                    before, inside = (len(data[x:y].tobytes().decode()) for x, y in ((bounds[r], start), (start, end)))
                    rows.append(r)
                    found.append((known.ids[k], share, before, before + inside))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            taken = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([taken, *(pa.array(c, t) for c, t in zip(columns, _types(kind), strict=True))],
                                  ["doc_id", "item_id", "similarity", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_kind}, item_id {kind}, similarity double, start int, end int")


def _types(kind: str) -> list[pa.DataType]:
    return [{"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind], pa.float64(), pa.int32(), pa.int32()]


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, start, end``: the best match of each item in each document
    that has one, with its place in characters."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, kind = size // BLOCK_BYTES + 1, benchmark.schema["item_id"].dataType.simpleString()
    found = []
    for part in range(parts):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        found.append(_search(docs, Items([r.item_id for r in own], [r.text for r in own]), kind, similarity))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without a benchmark item, with all their columns."""
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    found = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark, similarity)
    found = materialize(found.select("doc_id.*").distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["hash"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
