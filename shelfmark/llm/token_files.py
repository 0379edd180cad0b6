"""Token ids of a corpus in compact files, in the order of the documents.

A data set is a folder of Parquet files whose rows are chunks of whole documents.  The ids of a
chunk are cut into blocks of ``BLOCK``; a block's 32-bit ids are transposed into four byte planes,
so that the nearly constant high bytes lie together, and each plane is compressed with zstandard.
The columns beside the planes are the chunk index: shard, place of the chunk's first id in the
shard, and the documents with their lengths.  Spark commits the files, so a lost executor leaves
no half-written ones.

Documents are written by ascending id, null ids first, and rows with equal ids by text.  A null
or empty text consists of its end id alone.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.runs import Memory, by_run, offsets_of, slices, text_bytes, word_cuts
from shelfmark.session import checkpoint_root
from shelfmark.sources.tables import read_table

BLOCK = 1 << 16
_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
_SEPARATOR = "\x01"


def pack(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of all blocks of ``ids``, lowest bytes first."""
    import zstandard

    press = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[k : k + BLOCK].astype("<u4") for k in range(0, len(ids), BLOCK))
    return [press(np.ascontiguousarray(plane).tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, 4).T]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` has written."""
    import zstandard

    grow = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(grow(p), np.uint8) for p in planes[k : k + 4]], axis=1) for k in range(0, len(planes), 4)]
    return np.concatenate([b.reshape(-1).view("<u4") for b in blocks]) if blocks else np.empty(0, "<u4")


class WordCoder:
    """Ids of texts by a word-level tokenizer of the tokenizers library.

    Words are encoded once and remembered within this worker process.  Texts that hold the name of a
    special token go to the library as a whole, as such names count only in the original case.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole, self.plain = Tokenizer.from_str(definition.decode()), Tokenizer.from_str(definition.decode())
        self.plain.encode_special_tokens = True  # their names in lower-cased words are ordinary text
        self.names = [t.content for t in self.whole.get_added_tokens_decoder().values() if t.special]
        (self.mark,) = self._plain_ids(_SEPARATOR)
        self.words = Memory(self._encode_words, np.int32)

    def _plain_ids(self, text: str) -> list[int]:
        return self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [r.decode() for r in runs]
        alone = {k: self._plain_ids(w) for k, w in enumerate(words) if _SEPARATOR in w}
        for k in alone:
            words[k] = ""
        found, lengths = [], []
        # One call for many words: a separate token keeps them apart.
        for start in range(0, len(words), 20_000):
            ids = np.array(self._plain_ids(f" {_SEPARATOR} ".join(words[start : start + 20_000])), np.int32)
            marks = np.flatnonzero(ids == self.mark)
            lengths.append(np.diff(marks, prepend=-1, append=len(ids)) - 1)
            found.append(np.delete(ids, marks))
        found, lengths = np.concatenate(found), np.concatenate(lengths)
        if alone:
            at = np.repeat(offsets_of(lengths)[list(alone)], [len(x) for x in alone.values()])
            found = np.insert(found, at, np.concatenate([np.array(x, np.int32) for x in alone.values()]))
            lengths[list(alone)] = [len(x) for x in alone.values()]
        return found, lengths

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none), one after the other, and their offsets."""
        data, offsets = text_bytes(column)
        ids, ends = by_run(self.words, _LOWER[data], offsets, word_cuts(data), skip=32)
        named = np.zeros(len(column), bool)
        for name in self.names:
            named |= pc.fill_null(pc.match_substring(column, name), False).to_numpy(zero_copy_only=False)
        if named.any():
            rows = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            for i in np.flatnonzero(named).tolist():
                rows[i] = np.array(self.whole.encode(column[i].as_py(), add_special_tokens=False).ids, np.int32)
            ids, ends = np.concatenate(rows), offsets_of([len(r) for r in rows])
        return ids, ends


_coders: dict[int, WordCoder] = {}


def write(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every text with a word-level tokenizer definition that ignores case and white space,
    append ``end_id``, and write the ids below ``path`` in the order of ``doc_id``."""
    shared, key = docs.sparkSession.sparkContext.broadcast(tokenizer), hash(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _coders:
            _coders[key] = WordCoder(shared.value)
        shard, at = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, ends = _coders[key].encode(batch.column("text"))
            ids = np.insert(ids, ends[1:], end_id)
            lengths = np.diff(ends) + 1
            columns = {"shard": pa.array([shard], pa.int32()), "start": pa.array([at], pa.int64()),
                       "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                       "lengths": pa.array([lengths]), "planes": pa.array([pack(ids)], pa.list_(pa.binary()))}
            at += len(ids)
            yield pa.record_batch(list(columns.values()), list(columns))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(run, f"shard int, start long, doc_ids array<{kind}>, lengths array<long>, planes array<binary>")
     .write.option("compression", "none").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of a data set; ``start`` counts the ids of all documents before."""
    return _read(spark, path, "ids array<long>", lambda ids, at: pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), ids.astype(np.int64)))


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of a data set, from the ids as stored."""
    return _read(spark, path, "ids_crc32 long", lambda ids, at: pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:], strict=False)], pa.int64()))


def _read(spark: SparkSession, path: str, column: str, derive) -> DataFrame:
    chunks = spark.read.parquet(path)
    name, kind = column.split()[0], chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                lengths = row.column("lengths").flatten().to_numpy()
                at, ids = offsets_of(lengths), unpack(row.column("planes")[0].as_py())
                yield pa.record_batch([row.column("doc_ids").flatten(), pa.array(at[:-1] + row.column("start")[0].as_py()),
                                       pa.array(lengths), derive(ids, at), pa.array(np.repeat(row.column("shard").to_numpy(), len(lengths)))],
                                      ["doc_id", "start", "n_tokens", name, "shard"])

    # One row per shard: the ids in all shards before it.
    sizes = chunks.groupBy("shard").agg(F.max(F.col("start") + F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = chunks.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, {column}, shard int")
    return (docs.join(F.broadcast(sizes.select("shard", before.alias("before"))), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name))


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer definition of a few MB, read by the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and report each document's
    place, length and checksum."""
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    write(read_table(spark, data_dir, "documents"), path, read_tokenizer(), end_id=2)
    return checksums(spark, path)
