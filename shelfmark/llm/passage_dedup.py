"""Remove passages that earlier documents already have.

Texts are cut into lines and sentences.  Each unit is normalised to its words in lower case and
hashed; a digest's earliest occurrence, by ``doc_id`` and place, stays.  A later copy of a whole line
is removed however short it is.  Later sentences that follow each other in a text form a passage,
which is removed if it has at least ``MIN_WORDS`` words: a common sentence within a line is ordinary
language.

Units without words belong to the passage around them.  Rows repeated with the same id and text
count as one document.  A null text has no units.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.runs import mixed, run_hashes, slices, text_bytes
from shelfmark.llm.shingles import words
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

MIN_WORDS = 25


def units(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line, digest, place, start, end, words``: the sentences and, with ``line``
    true, the lines of each text that have words.  ``place`` numbers them; ``start`` and ``end`` are in
    characters.  A sentence ends with its line at the latest, and never has the digest of a line."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            hashes, first, _, at = words(data, offsets)
            if not len(hashes):
                continue
            white = np.append(data <= 32, True)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            edges = data == 10
            stops = np.isin(data, [33, 46, 63]) & white[1:]
            for a, b, c in map(str.encode, "。！？"):
                stops[2:] |= (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
            for line, ended in ((False, edges | stops), (True, edges)):
                cut = np.append(False, ended)
                cut[offsets] = True
                before = np.cumsum(cut)[first]
                starts = np.flatnonzero(np.diff(before, prepend=-1))
                ends = np.append(starts[1:], len(hashes))
                row = np.searchsorted(at, starts, side="right") - 1
                edge = np.append(first[starts], len(data))
                end = np.minimum(edge[1:], offsets[row + 1])
                from_ = characters[offsets[row]]
                place = np.arange(len(starts)) - np.searchsorted(row, row)
                digest = run_hashes(hashes, starts, ends)
                columns = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")]
                columns += [np.full(len(row), line), (mixed(digest) if line else digest).view(np.int64), place.astype(np.int32),
                            (characters[edge[:-1]] - from_).astype(np.int32), (characters[end] - from_).astype(np.int32),
                            (ends - starts).astype(np.int32)]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      ["doc_id", "text_hash", "line", "digest", "place", "start", "end", "words"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, line boolean, digest long, place int, start int, end int, words int")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_hash, start, end, words, first_doc_id``: passages to remove, and the
    document that has the earliest copy of their first unit."""
    rows = materialize(units(docs), compression="zstd")
    rank = F.struct("doc_id", "text_hash", "place")
    repeated = materialize(rows.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                           .filter("n > 1").select("digest", "first"))
    later = rows.join(repeated, "digest").filter(rank != F.col("first"))
    later = later.dropDuplicates(["doc_id", "text_hash", "line", "place"])
    text = Window.partitionBy("doc_id", "text_hash", "line").orderBy("place")
    run = F.when(F.col("line"), F.col("place")).otherwise(F.col("place") - F.row_number().over(text))
    found = (later.withColumn("run", run).groupBy("doc_id", "text_hash", "line", "run")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                  F.min_by("first.doc_id", "place").alias("first_doc_id"))
             .filter(F.col("line") | (F.col("words") >= min_words)))
    # The sentences of a repeated line are repeated too: a line is within a passage or apart from all.
    earlier = (Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"), "line")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0))).filter("end > covered")
            .drop("line", "run", "covered"))


def without(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, text, removed``: the rest of each text that loses passages.  ``removed`` lists
    them by their places in the original text, from which every kept part can be found again."""
    spans = (passages.groupBy(F.col("doc_id").alias("id"), "text_hash")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "words", "first_doc_id"))).alias("removed")))
    # What stays: from the end of each passage to the start of the next one.
    parts = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("removed.end")).alias("a"),
                     F.concat(F.col("removed.start"), F.array(F.char_length("text"))).alias("b")),
        lambda p: F.substring("text", p["a"] + 1, p["b"] - p["a"]))
    both = docs.select("doc_id", "text").join(
        spans, docs["doc_id"].eqNullSafe(spans["id"]) & (F.xxhash64(docs["text"]) == spans["text_hash"]))
    return both.select("doc_id", F.concat_ws("", parts).alias("text"), "removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats passages of earlier ones, without them."""
    docs = read_table(spark, data_dir, "documents")
    return without(docs, repeated_passages(docs))
