"""Distributed jobs against the sequential model of the store rules."""

import os

import pytest

from shelfmark.plans import enrichment
from tests.model import discount, read_rows, replay


def _as_list(promos):
    return [(p["id"], p["value"]) for p in promos]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    promos = read_rows(os.path.join(d, "promo_events.parquet"))
    books = read_rows(os.path.join(d, "book_events.parquet"))
    return d, promos, books


def test_enrich_books_asof_matches_model(spark, case):
    d, promos, books = case
    expected, _ = replay(promos, books)
    got = {(r["partition"], r["offset"]): r for r in enrichment.enrich_books_asof(spark, d).collect()}
    assert set(got) == set(expected)
    for k, lst in expected.items():
        assert _as_list(got[k]["active_promos"]) == lst, k
        assert got[k]["discount"] == discount(lst)


def test_small_expansion_blocks_give_same_rows(spark, small_dir, monkeypatch):
    """Upserts covering many book positions are expanded block by block; shrinking the block
    makes every long-lived promotion cross many block boundaries."""
    import shelfmark.operators.asof as asof
    promos = read_rows(os.path.join(small_dir, "promo_events.parquet"))
    books = read_rows(os.path.join(small_dir, "book_events.parquet"))
    expected, _ = replay(promos, books)
    monkeypatch.setattr(asof, "EXPANSION_BLOCK", 3)
    got = {(r["partition"], r["offset"]): _as_list(r["active_promos"])
           for r in enrichment.enrich_books_asof(spark, small_dir).collect()}
    assert got == expected


def test_enrich_books_asof_matches_model_at_larger_scale(spark):
    """At the 0.1 scale the hot book's long-lived promotions span more than one expansion block."""
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    promos = read_rows(os.path.join(d, "promo_events.parquet"))
    books = read_rows(os.path.join(d, "book_events.parquet"))
    expected, _ = replay(promos, books)
    got = {(r["partition"], r["offset"]): (_as_list(r["active_promos"]), r["discount"])
           for r in enrichment.enrich_books_asof(spark, d).collect()}
    assert got == {k: (lst, discount(lst)) for k, lst in expected.items()}


def test_expired_promos_still_listed_matches_model(spark, small_dir):
    from tests.model import classify
    promos = read_rows(os.path.join(small_dir, "promo_events.parquet"))
    books = read_rows(os.path.join(small_dir, "book_events.parquet"))
    log = [(r["timestamp"], 0, r["partition"], r["offset"], r) for r in promos]
    log += [(r["timestamp"], 1, r["partition"], r["offset"], r) for r in books
            if r["payload"] is not None and r["payload"].get("bookId") is not None]
    log.sort(key=lambda x: x[:4])
    expected, lists = set(), {}
    for ts, kind, part, off, r in log:
        book = r["payload"]["bookId"].lower() if r["payload"] and r["payload"].get("bookId") else None
        if kind == 1:
            for pid, start, end in lists.get(book, []):
                if end is not None and end < ts:
                    expected.add((part, off, pid, "ended"))
                elif start is not None and start > ts:
                    expected.add((part, off, pid, "not_started"))
            continue
        action = classify(r)
        pid = r["payload"]["promoId"].lower() if action != "skip" and r["payload"].get("promoId") else None
        if action in ("upsert", "remove") and pid is not None:
            lists[book] = [e for e in lists.get(book, []) if e[0] != pid]
        if action == "upsert":
            lists[book].append((pid, r["payload"]["startDate"], r["payload"]["endDate"]))
    got = {(r["partition"], r["offset"], r["promo_id"], r["kind"])
           for r in enrichment.expired_promos_still_listed(spark, small_dir).collect()}
    assert got == expected


def test_incoming_discount_mismatch_matches_model(spark, small_dir):
    from collections import defaultdict
    promos = read_rows(os.path.join(small_dir, "promo_events.parquet"))
    books = read_rows(os.path.join(small_dir, "book_events.parquet"))
    enriched, _ = replay(promos, books)
    by_pos = {(r["partition"], r["offset"]): r for r in books}
    days = defaultdict(lambda: [0, 0, 0, 0])
    for pos, lst in enriched.items():
        p = by_pos[pos]["payload"]
        c = days[by_pos[pos]["timestamp"].date()]
        c[0] += 1
        if p["discount"] is not None:
            c[1] += 1
            c[2] += p["discount"] != discount(lst)
        if p["activePromos"] is not None:
            incoming = [((e["id"] or "").lower() or None, e["value"]) for e in p["activePromos"]]
            c[3] += incoming != lst
    got = {r["day"]: [r["enriched"], r["with_incoming"], r["mismatched"], r["list_mismatched"]]
           for r in enrichment.incoming_discount_mismatch(spark, small_dir).collect()}
    assert got == dict(days)


def test_partition_local_diff_matches_model(spark, small_dir):
    import copy
    promos = read_rows(os.path.join(small_dir, "promo_events.parquet"))
    books = read_rows(os.path.join(small_dir, "book_events.parquet"))
    glob, _ = replay(promos, books)

    def local_key(rows):
        out = []
        for r in rows:
            r = copy.deepcopy(r)
            if r["payload"] is not None and r["payload"].get("bookId") is not None:
                r["payload"]["bookId"] = f"{r['partition']}|{r['payload']['bookId'].lower()}"
            out.append(r)
        return out

    local, _ = replay(local_key(promos), local_key(books))
    expected = {k: (glob[k], local[k]) for k in glob if glob[k] != local[k]}
    got = {(r["partition"], r["offset"]): (_as_list(r["active_promos"]), _as_list(r["local_promos"]))
           for r in enrichment.partition_local_enrichment_diff(spark, small_dir).collect()}
    assert got == expected
