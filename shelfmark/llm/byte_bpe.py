"""Byte-level BPE encoding and decoding with a public rank file.

Each Spark partition encodes its own texts with DuckDB: the distinct words of a slice become
rows of token positions, which join the merge table; a recursive query contracts every word's
leftmost pair of lowest rank until no pair is left.  Decoding joins ids to the vocabulary and
aggregates the byte strings in order.  Both equal what the tiktoken library gives for the same
rank file and split pattern, without special tokens.

A null or empty text has no tokens and decodes to no bytes.  Repeated rows are encoded each for
itself.  Only the id and text columns are read, so further columns never clash.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.runs import KINDS, MARK, Memory, by_run, offsets_of, slices, text_bytes, word_cuts
from shelfmark.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Contractions in one recursive query; words that need more go into the next one, so the rows
#: that a query gathers stay in proportion to its words.
ROUNDS = 64

#: Words of more tokens than this have their pairs listed from an array: reading the n-th
#: character of a long string is slow.
LONG = 100

#: The pairs of neighbours of every word still in work, with their places.
PAIRS_SQL = f"""SELECT word, tokens, round, place, substr(tokens, place, 2) AS pair
    FROM (SELECT *, unnest(range(1, length(tokens))) AS place FROM steps WHERE round < {ROUNDS})"""
PAIRS_OF_LONG_SQL = f"""SELECT word, tokens, round, unnest(range(1, length(tokens))) AS place,
           unnest(list_transform(list_zip(chars, chars[2:]), lambda x: x[1] || x[2])) AS pair
    FROM (SELECT *, string_split(tokens, '') AS chars FROM steps WHERE round < {ROUNDS})"""

#: A word's state is a string with one character per token.  A merge whose token ``repeats``
#: safely (no lower-ranked merge can arise beside it) is applied to all its places at once,
#: which gives the same tokens as one place after the other and keeps very long words fast.
CONTRACT_SQL = """
WITH RECURSIVE steps(word, tokens, round) AS (
    SELECT word, tokens, 0 FROM words
    UNION ALL
    SELECT word,
           CASE WHEN repeats THEN replace(tokens, substr(tokens, place, 2), joined)
                ELSE left(tokens, place - 1) || joined || substr(tokens, place + 2) END,
           round + 1
    FROM (SELECT word, any_value(tokens) AS tokens, any_value(round) AS round,
                 min(rank::BIGINT << 32 | place) AS least,
                 (least & 4294967295)::INT AS place, (least >> 32)::INT AS rank
          FROM ({pairs}) JOIN merges USING (pair)
          GROUP BY word)
    JOIN joins USING (rank))
SELECT word, arg_max(tokens, round) AS tokens, max(round) AS rounds FROM steps GROUP BY word
"""

DECODE_SQL = """
SELECT run, array_to_string(list(piece ORDER BY place), '') AS piece
FROM tokens JOIN vocabulary USING (id) GROUP BY run
"""


class Codec:
    """Encoder and decoder of one rank file; holds a DuckDB connection of its own process.

    ``remembered`` bounds the bytes of words kept between batches, per direction.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 64 << 20):
        import duckdb
        import regex

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(pattern)
        self.encoded = Memory(self.encode_runs, np.int32, remembered)
        self.decoded = Memory(self._decode_runs, np.uint8, remembered)

        # The character of a token: that of its byte, or one beyond 512 without the surrogates.
        char = {t: chr(t[0]) if len(t) == 1 else chr(r + 512 + (0x800 if r + 512 >= 0xD800 else 0))
                for t, r in ranks.items()}
        self.ids = np.zeros(max(map(ord, char.values())) + 1, np.int32)
        self.ids[[ord(c) for c in char.values()]] = list(ranks.values())
        self.whole = {t.decode(): c for t, c in char.items() if _is_text(t)}
        self.leading = np.zeros(max(ranks.values()) + 1, bool)
        self.leading[[r for t, r in ranks.items() if t[0] == 32 or KINDS[t[0]] & MARK]] = True

        pairs, careful = [], set()
        for token, rank in ranks.items():
            cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
            cuts = [(a, b) for a, b in cuts if a in ranks and b in ranks]
            pairs += [(char[a] + char[b], rank) for a, b in cuts]
            careful.update(ranks[x] for cut in cuts for x in cut if ranks[x] > rank)
            if {a for a, b in cuts if a != b} & {b for a, b in cuts if a != b}:
                careful.add(rank)
        every = pa.array(ranks.values(), pa.int32())
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        for name, table in (
            ("merges", {"pair": [p for p, _ in pairs], "rank": pa.array([r for _, r in pairs], pa.int32())}),
            ("joins", {"rank": every, "joined": list(char.values()), "repeats": [r not in careful for r in ranks.values()]}),
            ("vocabulary", {"id": every, "piece": [t.decode("latin-1") for t in ranks]}),
        ):
            self.db.register("loaded", pa.table(table))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def contract(self, words: list[str]) -> dict[str, str]:
        """Tokens of each distinct word, as characters, by contraction of its lowest-ranked pairs."""
        out = {w: self.whole[w] for w in words if w in self.whole}
        rest = [w for w in words if w not in out]
        states = [w.encode().decode("latin-1") for w in rest]
        for pairs, lengths in ((PAIRS_SQL, range(LONG)), (PAIRS_OF_LONG_SQL, range(LONG, 1 << 62))):
            left = [(k, s) for k, s in enumerate(states) if len(s) in lengths]
            while left:
                keys, texts = zip(*left, strict=True)
                got = self._query(CONTRACT_SQL.format(pairs=pairs), "words", {"word": pa.array(keys, pa.int32()), "tokens": texts})
                got = list(zip(*(got[c].to_pylist() for c in ("word", "tokens", "rounds")), strict=True))
                out.update((rest[k], s) for k, s, rounds in got if rounds < ROUNDS)
                left = [(k, s) for k, s, rounds in got if rounds == ROUNDS]
        return out

    def encode_runs(self, runs: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Token ids of pieces of text: split by the pattern, then contract all distinct words."""
        texts = list(map(bytes.decode, runs))
        split = [(t,) if (t[1:] if t[0] == " " else t).isalpha() else self.pattern.findall(t) for t in texts]
        tokens = self.contract(list({w for words in split for w in words}))
        joined = ["".join([tokens[w] for w in words]) for words in split]
        return self.ids[np.frombuffer("".join(joined).encode("utf-32-le"), np.uint32)], list(map(len, joined))

    def _decode_runs(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of token runs: each id joins the vocabulary, pieces are aggregated in order."""
        got = self._query(DECODE_SQL, "tokens", {
            "run": np.repeat(np.arange(len(runs), dtype=np.int32), [len(x) // 4 for x in runs]),
            "place": np.arange(sum(map(len, runs)) // 4), "id": np.frombuffer(b"".join(runs), np.int32)})
        pieces = got.sort_by("run")["piece"]
        return (np.frombuffer("".join(pieces.to_pylist()).encode("latin-1"), np.uint8),
                pc.utf8_length(pieces).to_numpy())

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts ``data[offsets[i]:offsets[i + 1]]`` and the ids' offsets.

        Texts are cut where the split pattern surely starts a new word, so that only distinct
        pieces are split and encoded: at a space with other white space on at most one side,
        and between an ASCII letter and ASCII punctuation.
        """
        return by_run(self.encoded, data, offsets, word_cuts(data))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the token lists ``ids[offsets[i]:offsets[i + 1]]`` and their offsets.

        Lists are cut before tokens that start with a space or a mark; only distinct runs are decoded.
        """
        return by_run(self.decoded, ids, offsets, self.leading[ids])


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


_codecs: dict[str, Codec] = {}


def codec(rank_file: bytes) -> Codec:
    """The codec of this worker process, built once per rank file."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file (under 2 MB); read once by the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, ids``: the token ids of every text."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("key"), _lists(*codec(ranks.value).encode(*text_bytes(batch.column("text"))))],
                                  ["key", "ids"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``key, decoded``: the bytes of every list of token ids (null: none)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                lists = [np.array(x or (), np.int32) for x in batch.column("ids").to_pylist()]
                data, offsets = codec(ranks.value).decode(np.concatenate(lists), offsets_of([len(x) for x in lists]))
                pieces = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.record_batch([batch.column("key"), pa.array(pieces, pa.binary())], ["key", "decoded"])

    narrow = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, decoded binary").withColumnRenamed("key", key)


def round_trip(docs: DataFrame, rank_file: bytes, keep_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again, and report both in one pass.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by a space),
    ``decoded_sha256`` (of the decoded bytes) and ``intact`` (the bytes equal the text), with
    the ``ids`` themselves if ``keep_ids``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def sha(data) -> str:
        return hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks.value)
        decimal = np.array([str(i) for i in range(len(coder.leading))], object)
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            ids, at = coder.encode(data, offsets)
            decoded, ends = coder.decode(ids, at)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(at),
                "ids_sha256": [sha(" ".join(decimal[ids[a:b]]).encode()) for a, b in zip(at, at[1:], strict=False)],
                "decoded_sha256": [sha(decoded[a:b]) for a, b in zip(ends, ends[1:], strict=False)],
                "intact": [np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in
                           zip(ends, ends[1:], offsets, offsets[1:], strict=False)],
            }
            if keep_ids:
                columns["ids"] = _lists(ids, at)
            yield pa.record_batch([pa.array(c) if isinstance(c, (list, np.ndarray)) else c for c in columns.values()], list(columns))

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, intact boolean"
                                  + ", ids array<int>" * keep_ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids, and of the bytes decoded from them."""
    return round_trip(read_table(spark, data_dir, "documents"), read_ranks())
