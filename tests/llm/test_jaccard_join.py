"""The shingle join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from shelfmark.llm import jaccard_join as join


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_all_pairs(docs):
    """doc_id -> (set size, smallest connected doc_id)."""
    sets = {i: shingle_set(text) for i, text in docs}
    found = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return {i: (len(sets[i]), found[i]) for i in sets}


def families(rng, n):
    """Texts of many sizes with edited copies around the threshold, also copies of copies."""
    docs = []
    while len(docs) < n:
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 8, 11, 12, 20, 30, 60, 100, 300]))]
        for _ in range(rng.randrange(1, 9)):
            docs.append((len(docs) * 7 % n, " ".join(words)))
            for _ in range(rng.randrange(0, 2 + len(words) // 80)):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [f"x{rng.randrange(999)}"]
    return docs[:n]


def test_components_equal_all_pairs(spark):
    docs = families(random.Random(3), 900)
    wanted = by_all_pairs(docs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           join.linked_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == wanted
    assert len({c for _, c in wanted.values()}) < 800


def test_linked_sets_share_a_key():
    rng = random.Random(5)
    docs = families(rng, 700)
    elements, offsets = join.shingle_sets(pa.array([t for _, t in docs]))
    keys, at = join.tile_keys(elements, offsets)
    keys = [set(keys[a:b].tolist()) for a, b in zip(at, at[1:], strict=False)]
    sets = [set(elements[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)]
    linked = [(i, j) for i in range(700) for j in range(i) if sets[i] != sets[j] and 10 * len(sets[i] & sets[j]) >= 9 * len(sets[i] | sets[j])]
    assert len(linked) > 100 and all(keys[i] & keys[j] for i, j in linked)
    unrelated = [(i, j) for i in range(700) for j in range(i) if not sets[i] & sets[j]]
    assert np.mean([bool(keys[i] & keys[j]) for i, j in unrelated]) < 0.001


def test_odd_rows(spark, odd_docs, no_docs):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in join.linked_components(odd_docs).collect())
    assert got == [(0, 5, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 4, 5), (5, 4, 5), (6, 4, 5), (7, 1, 7), (8, 1, 8)]
    assert join.linked_components(no_docs).count() == 0


def test_documents_equal_all_pairs(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join.linked_documents(spark, small_dir).collect()} == by_all_pairs(docs)
