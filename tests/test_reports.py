"""Report jobs against brute-force computations over the small tables."""

import json
import os
from collections import defaultdict

from shelfmark.plans import reports
from tests.model import read_rows


def _norm_payload(p, book):
    if p is None:
        return None
    p = dict(p)
    p["bookId"] = p["bookId"].lower() if p.get("bookId") else p.get("bookId")
    if book:
        p["activePromos"] = None if p.get("activePromos") is None else [
            dict(e, id=e["id"].lower() if e.get("id") else e.get("id")) for e in p["activePromos"]]
    else:
        p["promoId"] = p["promoId"].lower() if p.get("promoId") else p.get("promoId")
    return json.dumps(p, sort_keys=True, default=str)


def test_duplicate_event_ids_brute_force(spark, small_dir):
    expected = {}
    for source, book in (("promo_events", False), ("book_events", True)):
        groups = defaultdict(list)
        for r in read_rows(os.path.join(small_dir, f"{source}.parquet")):
            if r["eventId"] is not None:
                groups[r["eventId"].lower()].append(r)
        for eid, rows in groups.items():
            if len(rows) >= 2:
                variants = {(r["eventType"], _norm_payload(r["payload"], book)) for r in rows}
                expected[(source, eid)] = (len(rows), len(variants) == 1)
    got = {(r["source"], r["event_id"]): (r["copies"], r["identical"])
           for r in reports.duplicate_event_ids(spark, small_dir).collect()}
    assert got == expected
