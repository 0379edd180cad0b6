"""Language-model scores of texts: log10 probabilities by a small causal attention model.

A text's tokens are its words between white space, with A-Z as a-z, and one end.  The model reads
them as subword ids.  One layer of masked self-attention over the ids before a place predicts the
class of the next id; its share within the class is known from counts.  Windows overlap, so that
each id is scored once and always sees at least ``STRIDE`` ids before it, if there are so many.

All texts train the model.  Counts of ids and of their pairs are summed over the corpus.  The
weights start from a small sample; every partition then improves them on all its texts, and the
changes are averaged.

A word's probability is a mixture of the attention model's and of its frequency in the whole
corpus.  Counts of all words of the corpus also give each text's unigram score for comparison.
A null or empty text is an end alone.  Rows repeated count and are scored each for itself.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.byte_bpe import codec, read_ranks
from shelfmark.llm.runs import Memory, offsets_of, run_hashes, slices, spans, text_bytes
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

#: Texts, about, that give the weights from which all partitions start.
SAMPLE = 1000
STEPS, BATCH = 500, 64
STRIDE = 16
#: Step size while the weights are improved on all texts.
RATE = 0.002
CLASSES = 64
WIDTH, KEYS = 16, 8
#: Share of the attention model in a word's probability.
ATTENTION = 0.4
#: Words with at least this share of all tokens are sent to all tasks: a million at most, 16 MB.
FREQUENT = 1 / (1 << 20)

_END_WORD = np.uint64(0x51ED270B6A2F3C11)
_WORD = np.array([0 if b == 32 or 9 <= b <= 13 else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.int16)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes, the words' starts and ends in them, and the words' offsets per text."""
    folded = _WORD[data]
    inside = np.concatenate([[False], (folded > 0) | (data == 0), [False]])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]
    starts[edge] |= inside[1:][edge]
    ends[edge] |= inside[:-1][edge]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return folded.astype(np.uint8), starts, ends, np.searchsorted(starts, offsets)


@dataclass
class Model:
    """Tables by token row (frequent ids have a row of their own) and the class shares of ids."""

    row: np.ndarray
    klass: np.ndarray
    share: np.ndarray
    tables: dict[str, np.ndarray]

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 probability of every id given those before it in its text.  The last id of a
        text must be the end; it also stands before the first one."""
        t, out = self.tables, np.empty(len(ids))
        counts = np.diff(offsets)
        windows = -(-counts // STRIDE)
        text = np.repeat(np.arange(len(counts)), windows)
        first = spans(np.zeros(len(counts), np.int64), windows) * STRIDE
        place, ones = np.arange(-STRIDE, STRIDE), np.ones(CLASSES, np.float32)
        end = self.row[ids[-1]] if len(ids) else 0
        before = np.concatenate([[end], self.row[ids]])
        for a in range(0, len(text), 128):
            one, at = text[a : a + 128], first[a : a + 128]
            where = at[:, None] + place  # inputs: the id before each place
            known = where >= 0
            here = offsets[one][:, None] + np.clip(where, 0, counts[one][:, None] - 1)
            rows = np.where(where > 0, before[here], end)
            now = rows[:, STRIDE:]
            weight = t["query"][now] @ t["key"][rows].transpose(0, 2, 1) + t["lag"]
            weight[~known.all(axis=1), :, :STRIDE] -= 1e9
            np.exp(np.minimum(weight, 60, out=weight), out=weight)
            context = (weight @ t["value"][rows]) / weight.sum(axis=2, keepdims=True)
            real = where[:, STRIDE:] < counts[one][:, None]
            now, targets = now[real], here[:, STRIDE:][real]
            logits = np.maximum(t["direct"][now] + context[real], 0) @ t["out"]
            logits += t["pair"][now]
            chosen = logits[np.arange(len(targets)), self.klass[ids[targets]]]
            np.exp(np.minimum(logits, 60, out=logits), out=logits)
            out[targets] = (chosen - np.log(logits @ ones)) / np.log(10)
        return out + self.share[ids]


def _classes(beside: np.ndarray, common: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Group token rows by the rows beside them: k-means on their leading directions."""
    random = np.random.default_rng(7)
    beside /= np.maximum(beside.sum(axis=1, keepdims=True), 1)
    np.sqrt(beside, out=beside)
    _, _, directions = np.linalg.svd(beside[common], full_matrices=False)
    points = beside @ directions[:24].T
    centres = points[common[: CLASSES]].copy()
    weight = size**0.5 + 1e-3
    for _ in range(12):
        label = (((centres**2).sum(axis=1) - 2 * points @ centres.T)).argmin(axis=1)
        for k in range(len(centres)):
            own = label == k
            centres[k] = np.average(points[own], axis=0, weights=weight[own]) if own.any() else points[random.integers(len(points))]
    return (((centres**2).sum(axis=1) - 2 * points @ centres.T)).argmin(axis=1)


def first_weights(n: int) -> dict[str, np.ndarray]:
    """Random weights for ``n`` token rows."""
    random = np.random.default_rng(7)

    def normal(*shape, scale):
        return (random.standard_normal(shape) * scale).astype(np.float32)

    return {"embed": normal(n, WIDTH, scale=0.3), "query": normal(WIDTH, KEYS, scale=0.2), "key": normal(WIDTH, KEYS, scale=0.2),
            "value": normal(WIDTH, WIDTH, scale=0.2), "direct": normal(WIDTH, WIDTH, scale=0.2), "base": np.zeros(WIDTH, np.float32),
            "lag": np.zeros(2 * STRIDE, np.float32), "out": normal(WIDTH, CLASSES, scale=0.02)}


class Trainer:
    """Improves weights in place, by Adam; of the token rows' vectors only those in a batch."""

    def __init__(self, weights: dict[str, np.ndarray], pair: np.ndarray):
        self.weights, self.pair, self.steps = weights, pair, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        length = 2 * STRIDE
        lag = np.subtract.outer(np.arange(length), np.arange(length))
        self.future, self.lag = lag < 0, np.maximum(lag, 0)

    def step(self, tokens: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        """Learn the classes ``wanted`` after each place of windows of token rows."""
        p, flat, wanted = self.weights, tokens.reshape(-1), wanted.reshape(-1)
        x = p["embed"][flat]
        q, k, v = ((x @ p[name]).reshape(*tokens.shape, -1) for name in ("query", "key", "value"))
        weight = q @ k.transpose(0, 2, 1)
        weight += np.where(self.future, np.float32(-1e9), p["lag"][self.lag])
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        ones = np.ones((2 * STRIDE, 1), np.float32)
        weight /= weight @ ones
        hidden = x @ p["direct"]
        hidden += (weight @ v).reshape(hidden.shape)
        hidden += p["base"]
        np.maximum(hidden, 0, out=hidden)
        logits = hidden @ p["out"]
        logits += self.pair[flat]
        np.exp(np.minimum(logits, 60, out=logits), out=logits)
        logits *= 1 / (len(wanted) * (logits @ np.ones((CLASSES, 1), np.float32)))
        logits[np.arange(len(wanted)), wanted] -= np.float32(1 / len(wanted))
        # Backwards through the same steps.
        g = {"out": hidden.T @ logits}
        dflat = (logits @ p["out"].T) * (hidden > 0)
        dz = dflat.reshape(v.shape)
        dscore = dz @ v.transpose(0, 2, 1)
        dscore -= (weight * dscore) @ ones
        dscore *= weight
        dv, dq, dk = weight.transpose(0, 2, 1) @ dz, dscore @ k, dscore.transpose(0, 2, 1) @ q
        g["base"] = dflat.sum(axis=0)
        g["lag"] = np.bincount(self.lag.reshape(-1), weights=(dscore.sum(axis=0) * ~self.future).reshape(-1),
                               minlength=2 * STRIDE).astype(np.float32)
        dx = np.zeros_like(x)
        for name, d in (("direct", dz), ("value", dv), ("query", dq), ("key", dk)):
            d = d.reshape(len(flat), -1)
            g[name] = x.T @ d
            dx += d @ p[name].T
        order = np.argsort(flat.astype(np.min_scalar_type(len(p["embed"]))), kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        g["embed"] = np.add.reduceat(dx[order], first)
        self.steps += 1
        for name, d in g.items():
            at = flat[order[first]] if name == "embed" else slice(None)
            mean, square = self.mean[name][at], self.square[name][at]
            self.mean[name][at] = mean = mean + 0.1 * (d - mean)
            self.square[name][at] = square = square + 0.01 * (d * d - square)
            p[name][at] -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def _tables(p: dict[str, np.ndarray], pair: np.ndarray) -> dict[str, np.ndarray]:
    """What depends on a single token, computed once per token."""
    lags = STRIDE + np.subtract.outer(np.arange(STRIDE), np.arange(2 * STRIDE))
    tables = {name: p["embed"] @ p[name] for name in ("query", "key", "value", "direct")}
    tables["direct"] += p["base"]
    return tables | {"out": p["out"], "pair": pair,
                     "lag": np.where(lags >= 0, p["lag"][np.clip(lags, 0, 2 * STRIDE - 1)], -1e9).astype(np.float32)}


_subwords: dict[int, Memory] = {}


def subwords(rank_file: bytes) -> Memory:
    """Ids of words written after a space, remembered within this worker process."""
    coder = codec(rank_file)
    if id(coder) not in _subwords:
        _subwords[id(coder)] = Memory(lambda runs: coder.encode_runs([b" " + r for r in runs]), np.int32)
    return _subwords[id(coder)]


def _summed(counts: Iterator[tuple[np.ndarray, np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal keys, as many as fit in memory at a time."""
    held, rows = [], 0

    def total() -> pa.RecordBatch:
        keys, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pa.record_batch([pa.array(keys[starts].view(np.int64)), pa.array(np.add.reduceat(n[order], starts))], names)

    for keys, n in counts:
        held.append((keys, n))
        rows += len(keys)
        if rows > 4_000_000:
            yield total()
            held, rows = [], 0
    if held:
        yield total()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word, by its hash, and the end occur in the texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, "text"):
            data, starts, ends, _ = words(*text_bytes(batch.column("text")))
            hashes, n = np.unique(run_hashes(data, starts, ends), return_counts=True)
            yield np.append(hashes, _END_WORD), np.append(n, batch.num_rows)

    return (docs.select("text").mapInArrow(lambda batches: _summed(counts(batches), ["word", "n"]), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def closed_ids(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[np.ndarray]:
    """The ids of all texts, slice by slice, with the end id after every text."""
    encode, end = subwords(rank_file), len(codec(rank_file).leading)
    for batch in slices(batches, "text"):
        data, starts, ends, at = words(*text_bytes(batch.column("text")))
        ids, lengths = encode(data, starts, ends)
        yield np.insert(ids, offsets_of(lengths)[at[1:]], end)


def id_pairs(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``before, id, n``: how often each id follows another one; the end stands before a text."""
    end = len(codec(rank_file).leading)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids in closed_ids(batches, rank_file):
            yield np.unique(np.append(end, ids[:-1]).astype(np.int64) * (end + 1) + ids, return_counts=True)

    found = docs.select("text").mapInArrow(lambda batches: _summed(counts(batches), ["pair", "n"]), "pair long, n long")
    return found.groupBy("pair").agg(F.sum("n").alias("n")).select(
        F.expr(f"int(pair div {end + 1})").alias("before"), (F.col("pair") % (end + 1)).cast("int").alias("id"), "n")


def _beside(pairs: DataFrame, of: str, other: str, row: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How often the token rows of the ids in ``of`` meet each group of the ids in ``other``."""
    names = pairs.sparkSession.createDataFrame(pa.table({other: np.arange(len(group), dtype=np.int32), "group": group.astype(np.int32)}))
    found = pairs.join(F.broadcast(names), other).groupBy(of, "group").agg(F.sum("n").cast("double").alias("n")).toArrow()
    out = np.zeros((row.max() + 1, groups), np.float32)
    np.add.at(out, (row[found[of].to_numpy()], found["group"].to_numpy()), found["n"].to_numpy())
    return out


def _on_all_texts(docs: DataFrame, weights: dict[str, np.ndarray], pair: np.ndarray, row: np.ndarray, klass: np.ndarray,
                  rank_file: bytes) -> dict[str, np.ndarray]:
    """Improve the weights on every window of every text: each partition for itself, then averaged
    by the number of places, or of a token's occurrences, that each has seen."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, pair, row, klass, rank_file))
    length, n = 2 * STRIDE, len(pair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, pair, row, klass, ranks = shared.value
        trainer, seen = Trainer({k: v.copy() for k, v in start.items()}, pair), np.zeros(n)
        random = np.random.default_rng(7)
        for ids in closed_ids(batches, ranks):
            windows = -(-len(ids) // length)
            ids = np.resize(ids, windows * length)  # the last window is filled up from the first text
            tokens = row[np.append(len(row) - 1, ids[:-1])].reshape(windows, length)
            wanted = klass[ids].reshape(windows, length)
            seen += np.bincount(tokens.reshape(-1), minlength=n)
            order = random.permutation(windows)
            for part in np.array_split(order, -(-windows // (4 * BATCH))):
                trainer.step(tokens[part], wanted[part], RATE * min(1, (trainer.steps + 1) / 20))
        if trainer.steps:
            change = {k: (v - start[k]) * (seen[:, None] if k == "embed" else seen.sum()) for k, v in trainer.weights.items()}
            yield pa.record_batch([pa.array([pickle.dumps((seen, change))])], ["found"])

    def add(a: tuple | None, b: tuple | None) -> tuple | None:
        return a and b and (a[0] + b[0], {k: v + b[1][k] for k, v in a[1].items()}) or a or b

    found = docs.select("text").mapInArrow(run, "found binary").rdd.map(lambda r: pickle.loads(r.found)).treeAggregate(None, add, add, 3)
    if not found:
        return weights
    seen, change = found
    return {k: (v + change[k] / (np.maximum(seen, 1)[:, None] if k == "embed" else seen.sum())).astype(np.float32)
            for k, v in weights.items()}


def learn(docs: DataFrame, rank_file: bytes, sample: int = SAMPLE) -> Model:
    """Train the attention model on all texts.  About ``sample`` of them, chosen by a hash of the
    text, give the weights to start from."""
    end = len(codec(rank_file).leading)
    pairs = materialize(id_pairs(docs, rank_file))
    found = pairs.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(end + 1)
    seen[found["id"].to_numpy()] = found["n"].to_numpy()
    own = np.flatnonzero(seen >= 4)
    row = np.full(end + 1, len(own))
    row[own] = np.arange(len(own))
    size = np.bincount(row, weights=seen, minlength=len(own) + 1)

    common = np.argsort(-size, kind="stable")[:256]
    column = np.full(len(size), 256)
    column[common] = np.arange(len(common))
    sides = [_beside(pairs, a, b, row, column[row], 257) for a, b in (("id", "before"), ("before", "id"))]
    klass = _classes(np.concatenate(sides, axis=1), common, size)[row]
    inside = np.bincount(klass, weights=seen + 0.05, minlength=CLASSES)
    share = np.log10((seen + 0.05) / inside[klass])
    after = _beside(pairs, "before", "id", row, klass, CLASSES).astype(float)
    overall = (after.sum(axis=0) + 0.5) / (after.sum() + 0.5 * CLASSES)
    pair = np.log((after + 8 * overall) / (after.sum(axis=1, keepdims=True) + 8)).astype(np.float32)

    part = min(1.0, sample / max(1.0, seen[end]))
    texts = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 62)) < int(part * (1 << 62))).select("text").distinct().toArrow()
    ids = np.concatenate([[end], *closed_ids(iter(texts.to_batches()), rank_file)])
    trainer, random, length = Trainer(first_weights(len(size)), pair), np.random.default_rng(7), 2 * STRIDE
    for step in range(1, STEPS + 1 if len(ids) > length + 1 else 1):
        at = random.integers(0, len(ids) - 1 - length, BATCH)[:, None] + np.arange(length)
        trainer.step(row[ids[at]], klass[ids[at + 1]], 0.01 * min(1, step / 20) * (1 - step / (STEPS + 1)))
    weights = _on_all_texts(docs, trainer.weights, pair, row, klass, rank_file)
    return Model(row, klass, share, _tables(weights, pair))


def score(docs: DataFrame, counts: DataFrame, model: Model, rank_file: bytes) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text, with the word
    counts and the model learned from training texts."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1
    common = counts.filter(F.col("n") >= max(1, total * FREQUENT)).toPandas().sort_values("word", key=lambda x: x.astype("uint64"))
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, common["word"].to_numpy().view(np.uint64), common["n"].to_numpy(), rank_file))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, n, ranks = shared.value
        encode, end = subwords(ranks), len(model.row) - 1
        known, n = np.append(known, np.uint64(0xFFFFFFFFFFFFFFFF)), np.append(n, 0)
        for batch in slices(batches, "text"):
            data, starts, ends, at = words(*text_bytes(batch.column("text")))
            ids, lengths = encode(data, starts, ends)
            # An end after every text, as a word and as an id.
            hashes = np.insert(run_hashes(data, starts, ends), at[1:], _END_WORD)
            ids = np.insert(ids, offsets_of(lengths)[at[1:]], end)
            lengths, at = np.insert(lengths, at[1:], 1), at + np.arange(len(at))
            bounds = offsets_of(lengths)
            by_id = model.score(ids, bounds[at])
            place = np.searchsorted(known, hashes)
            count = np.where(known[place] == hashes, n[place], 0)
            by_model = np.maximum(np.add.reduceat(by_id, bounds[:-1]), -300)
            by_word = np.log10(ATTENTION * 10**by_model + (1 - ATTENTION) * (count + 1) / size)
            rare = pa.StructArray.from_arrays([pa.array(hashes[count == 0].view(np.int64)), pa.array(by_model[count == 0])],
                                              ["word", "by_model"])
            found = np.cumsum(np.append(0, count == 0))[at]
            columns = {
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(at)),
                "known": pa.array(np.diff(at) - np.diff(found)),
                "logs": pa.array(np.add.reduceat(np.log10(count + 1), at[:-1])),
                "score": pa.array(np.add.reduceat(by_word, at[:-1])),
                "rare": pa.ListArray.from_arrays(pa.array(found.astype(np.int32)), rare),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, known long, logs double, score double, rare array<struct<word:long,by_model:double>>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Words that are not common: their counts stay distributed and meet them in a join.
    by_model = ATTENTION * F.pow(F.lit(10.0), "by_model")
    gain = F.log10((by_model + (1 - ATTENTION) * (F.col("n") + 1) / size) / (by_model + (1 - ATTENTION) / size))
    rare = (scored.select("row", F.inline("rare")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.sum(gain).alias("gain")))
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", zero)).alias("score"))


def held_out(key: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that is kept for testing, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model learned from those not held out."""
    docs, ranks = read_table(spark, data_dir, "documents"), read_ranks()
    seen = docs.filter(~held_out())
    found = score(docs, materialize(word_counts(seen)), learn(seen, ranks), ranks)
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
