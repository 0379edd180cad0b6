"""Language of texts, span by span.

The script of a word narrows the languages it can belong to.  Its byte n-grams then score the
remaining ones, and the Viterbi algorithm with a penalty for switching labels the words of a
text, so that passages in another language stand out as spans.  A text's language is that of most
of its letters; ``score`` is their share.

``lang`` is ``und`` with score 0 for a text that is null or has no letter, or if no language was
learned.  Ties go to the language that comes first in the alphabet.  Rows repeated are labelled
each for itself; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.runs import Memory, mixed, offsets_of, slices, spans, text_bytes
from shelfmark.llm.shingles import words
from shelfmark.sources.tables import read_table

#: Labelled texts to learn from, about, for each language.
SAMPLE = 500
#: Hashed n-gram features.
FEATURES = 1 << 16
#: Cost of changing the language between two words, in nats.
SWITCH = 6.0

#: First characters of the ranges in which one script, or none, is written.
SCRIPTS = [
    (0x0000, "common"), (0x0041, "latin"), (0x005B, "common"), (0x0061, "latin"), (0x007B, "common"), (0x00C0, "latin"),
    (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "common"),
    (0x3040, "kana"), (0x3130, "hangul"), (0x3190, "kana"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x1F000, "common"), (0x20000, "han"),
]
_FIRST = np.array([a for a, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


def features(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of words, all in one array, their count per word, and each word's script.

    Features are the byte sequences of two to four within a word and its two borders.
    """
    lengths = np.array([len(r) for r in runs]) + 2
    text = np.frombuffer(b"".join(b" " + r.lower() + b" " for r in runs) + b"   ", np.uint8).astype(np.uint32)
    pair = text[:-3] << 8 | text[1:-2]
    three = pair << 8 | text[2:-1]
    grams = np.stack([pair, three | 1 << 24, three << 8 ^ text[3:] * np.uint32(2654435761)], axis=1)
    inside = np.repeat(np.cumsum(lengths), lengths)[:, None] - np.arange(len(grams))[:, None] >= [2, 3, 4]
    numbers = (mixed(grams) % np.uint64(FEATURES)).astype(np.int64)[inside]
    counts = np.add.reduceat(inside.sum(axis=1), offsets_of(lengths)[:-1])
    first = np.array([ord(r.decode(errors="replace")[0]) for r in runs])
    return numbers, counts, _SCRIPT[np.searchsorted(_FIRST, first, side="right") - 1]


@dataclass
class Model:
    """Log-likelihoods of features per language, and the scripts in which each is written."""

    languages: list[str]
    likelihood: np.ndarray
    written: np.ndarray
    memory: Memory = field(init=False)

    def __post_init__(self):
        self.memory = Memory(self._score, np.float32)

    def __reduce__(self):
        return Model, (self.languages, self.likelihood, self.written)

    def _score(self, runs: list[bytes]) -> tuple[np.ndarray, list[int]]:
        numbers, counts, script = features(runs)
        scores = np.add.reduceat(self.likelihood[numbers], offsets_of(counts)[:-1], axis=0)
        possible = self.written[script]
        possible[~possible.any(axis=1)] = True
        return np.where(possible, scores, -1e4).astype(np.float32).reshape(-1), [len(self.languages)] * len(runs)

    def label(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The language of every word: the best path through each text's words."""
        n, count = len(self.languages), np.diff(offsets)
        scores = self.memory(data, starts, ends)[0].reshape(-1, n)
        # Longest texts first: step t then works on the first texts only.
        order = np.argsort(-count, kind="stable")
        active = len(count) - np.searchsorted(np.sort(count), np.arange(count.max(initial=0)), side="right")
        best = np.zeros((len(count), n), np.float32)
        came = np.empty(len(scores), np.int16)
        stayed = np.empty((len(scores), n), bool)
        at = offsets[:-1][order]
        for t, k in enumerate(active.tolist()):
            now, here = best[:k], at[:k] + t
            top = now.max(axis=1, keepdims=True)
            came[here] = now.argmax(axis=1)
            stayed[here] = now >= top - SWITCH
            now[:] = np.maximum(now - top, -SWITCH) + scores[here]
        labels = np.empty(len(scores), np.int16)
        current = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            k = int(active[t])
            here = at[:k] + t
            labels[here] = current[:k]
            current[:k] = np.where(stayed[here, current[:k]], current[:k], came[here])
        return labels


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Fit a model to about ``sample`` texts of each label, chosen by a hash of the text."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))]) if sizes else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            _, starts, ends, at = words(data, bounds)
            raw = data.tobytes()
            labels = np.array(batch.column("lang").to_pylist(), object)
            for label in set(labels):
                own = spans(at[:-1][labels == label], np.diff(at)[labels == label])
                if not len(own):
                    continue
                numbers, _, script = features([raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)])
                found = np.concatenate([np.bincount(numbers, minlength=FEATURES), np.bincount(script, minlength=len(_NAMES))])
                kept = np.flatnonzero(found)
                yield pa.record_batch([pa.array([label] * len(kept), pa.string()), pa.array(kept), pa.array(found[kept])],
                                      ["lang", "feature", "n"])

    if sizes:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = (rows.mapInArrow(count, "lang string, feature long, n long")
               .groupBy("feature").pivot("lang", sorted(sizes)).agg(F.sum("n")).toPandas() if sizes else None)
    table = np.zeros((FEATURES + len(_NAMES), len(sizes)))
    if sizes:
        table[counted["feature"]] = counted[sorted(sizes)].fillna(0)
    grams, scripts = table[:FEATURES] + 0.1, table[FEATURES:]
    likelihood = np.log(grams / grams.sum(axis=0)).astype(np.float32)
    return Model(sorted(sizes), likelihood, scripts > 0.001 * scripts.sum(axis=0))


def identify(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, lang, score, spans`` of every row; spans are places in characters with a language."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            _, starts, ends, at = words(data, bounds)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(model.languages)
            if not model.languages:
                starts, ends, at = starts[:0], ends[:0], at * 0
            labels = model.label(data, starts, ends, at)
            row = np.repeat(np.arange(batch.num_rows), np.diff(at))
            weight = np.zeros((batch.num_rows, len(names)))
            np.add.at(weight, (row, labels), np.where(data[starts] < 65, 1e-3, ends - starts))  # numbers hardly count
            chosen = np.where(lettered, weight[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = np.where(lettered, weight[np.arange(batch.num_rows), chosen]
                             / np.maximum(weight.sum(axis=1), 1e-9), 0.0)
            changed = np.ones(len(row), bool)
            changed[1:] = (row[1:] != row[:-1]) | (labels[1:] != labels[:-1])
            first = np.flatnonzero(changed)
            last = np.append(first[1:], len(row))[: len(first)] - 1
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            before = characters[bounds[row[first]]]
            found = pa.StructArray.from_arrays(
                [pa.array((characters[starts[first]] - before).astype(np.int32)),
                 pa.array((characters[ends[last]] - before).astype(np.int32)), pa.array(names[labels[first]], pa.string())],
                ["start", "end", "lang"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, at).astype(np.int32)), found)
            yield pa.record_batch([batch.column("key"), pa.array(names[chosen], pa.string()), pa.array(score), lists],
                                  ["key", "lang", "score", "spans"])

    schema = f"key {kind}, lang string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def held_out(key: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the fold that is kept for testing, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with a language, with all their columns; those without letters go."""
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    unknown = identify(docs.select(key.alias("key"), "text"), model, key="key").filter("lang = 'und'").select("key.*").distinct()
    return docs.join(unknown, docs["doc_id"].eqNullSafe(unknown["doc_id"]) & (F.xxhash64(docs["text"]) == unknown["hash"]), "left_anti")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
