"""The current catalogue, endings of expired promotions, reconciliation and event rates against sequential replays."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import archive, catalogue, feeds
from tests.model import discount, read_rows, replay

AT = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)
FIELDS = ["title", "authors", "description", "coverImage", "category", "publisher", "publishedYear", "language", "pageCount",
          "price", "status", "timestamp"]


def naive(value):
    """Times as Spark returns them: without a zone, in local time."""
    return value.astimezone().replace(tzinfo=None) if isinstance(value, dt.datetime) and value.tzinfo else value


def accepted(decoded):
    return [r.asDict(True) for r in decoded.filter("reason IS NULL").collect()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalogue_equals_a_replay_of_all_sources(spark, folder, tmp_path, request):
    data = request.getfixturevalue(folder)
    book_rows = read_rows(os.path.join(data, "book_events.parquet"))
    stored = {(r["partition"], r["offset"]) for r in book_rows}
    events = defaultdict(list)
    for r in pq.read_table(os.path.join(data, "book_snapshot.parquet")).to_pylist():
        # Of ids that differ in case only the first one counts, so it has to come last.
        order = tuple(-ord(c) for c in r["book_id"])
        events[r["book_id"].lower()].append((0, order, [(r["payload"] or {}).get(f) for f in FIELDS], None))
    for r in book_rows:
        if r["payload"] and r["payload"]["bookId"]:
            place = (naive(r["timestamp"]), r["partition"], r["offset"])
            events[r["payload"]["bookId"].lower()].append((1, place, [r["payload"][f] for f in FIELDS], place[0]))
    for r in accepted(feeds.decoded_book_feed(spark, data)):
        if (r["partition"], r["offset"]) not in stored:
            place = (r["timestamp"], r["partition"], r["offset"])
            events[r["book_id"]].append((1, place, [r[c] for c in catalogue.FIELDS.values()], place[0]))

    seeds = {r.book_id: [tuple(p) for p in r.promos] for r in archive.snapshot(spark, data).collect()}
    promos = read_rows(os.path.join(data, "promo_events.parquet"))
    promos = [dict(r, timestamp=naive(r["timestamp"])) for r in promos]
    for r in accepted(feeds.decoded_promo_feed(spark, data)):
        payload = None if r["payload_is_null"] else {"bookId": r["book_id"], "promoId": r["promo_id"], "promoValue": r["promo_value"]}
        promos.append(r | {"eventType": r["event_type"], "payload": payload})
    _, lists = replay(promos, [], seeds)

    wanted = {}
    for book, found in events.items():
        _, _, fields, at = max(found, key=lambda e: e[:2])
        now = lists.get(book, [])
        best = None if any(v is None for _, v in now) else discount(now)
        wanted[book] = ([naive(f) for f in fields], now, best, at)
    rows = catalogue.current_catalogue(spark, data, str(tmp_path)).collect()
    got = {r.book_id: ([r[c] for c in catalogue.FIELDS.values()], [tuple(p) for p in r.active_promos], r.discount, r.last_event_at)
           for r in rows}
    assert len(rows) == len(got) and got == wanted
    written = spark.read.parquet(f"{tmp_path}/quarantine")
    assert written.count() == feeds.validate_events(spark, data).count() > 0
    assert written.filter("reason IS NULL").count() == 0
