"""Similarity searches against plain comparisons of all pairs, and the whole pipeline.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import corpus_pipeline
from shelfmark.llm import decontamination, near_dedup


def words(rng, n):
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def edited(rng, text, edits):
    """The text with some words replaced, dropped or added."""
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + rng.randrange(2)] = words(rng, rng.randrange(2))
    return out


def grams(text):
    return [tuple(text[k : k + 5]) for k in range(max(1, len(text) - 4))]


def similarity(a, b):
    """Weighted Jaccard similarity of two lists of shingles."""
    a, b = Counter(a), Counter(b)
    return (a & b).total() / (a | b).total()


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [edited(rng, base, rng.randrange(6)) for base in (words(rng, rng.randrange(60, 250)) for _ in range(40)) for _ in range(5)]
    of, links = list(range(len(texts))), []
    shingles = [grams(t) for t in texts]
    for b in range(len(texts)):
        for a in range(b):
            if a // 5 == b // 5 and similarity(shingles[a], shingles[b]) >= 0.8:
                links.append((a, b))
                of = [min(of[a], of[b]) if x in (of[a], of[b]) else x for x in of]
    assert all(similarity(shingles[a], shingles[b]) < 0.5 for a, b in zip(range(0, 195), range(5, 200), strict=True))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.classes(docs).collect()}
    assert len(got) == len(texts) and len(links) > 100
    assert all(of[doc] == of[first] for doc, first in got.items())  # no class joins what isn't linked
    assert sum(got[a] == got[b] for a, b in links) >= 0.98 * len(links)


def test_benchmark_matches_equal_all_windows(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randrange(8, 60)) for _ in range(30)]
    docs = []
    for k in range(150):
        item = items[k % len(items)]
        docs.append(words(rng, rng.randrange(80)) + edited(rng, item, rng.randrange(4)) + words(rng, rng.randrange(80)))
    expected = set()
    for d, text in enumerate(docs):
        own = grams(text)
        for i, item in enumerate(items):
            sought = grams(item)
            size = min(len(sought), len(own))
            if set(own) & set(sought) and max(similarity(own[k : k + size], sought) for k in range(len(own) - size + 1)) >= 0.8:
                expected.add((d, i))
    found = decontamination.contaminated(
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(expected) > 50 and got <= expected
    assert len(got) >= 0.99 * len(expected)


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, tmp_path):
    rng = random.Random(7)
    item = " ".join(words(rng, 40))
    clean = {k: " ".join(words(rng, 120)) for k in range(20)}
    near = clean[3].split()
    near[60] = "changed"
    texts = clean | {30: clean[1], 31: " ".join(near), 32: f"{clean[4][:200]} {item} end", 33: "12 34", 34: None, 35: ""}
    rows = [(k, t, "en" if k % 2 else "de", "web", len(t or "")) for k, t in texts.items()]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the largest id stays, of near copies the smallest.
    assert set(got) == set(clean) - {1} | {30}
    for k, row in got.items():
        assert row.decoded_sha256 == hashlib.sha256(texts[k].encode()).hexdigest() and row.n_tokens > 0
