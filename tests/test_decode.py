"""Decoding and validation of raw records: every reject reason and the lenient coercions.

All records here are made up for the tests, including the deliberately broken ones.
"""

import pytest

from shelfmark.plans import feeds, reports
from tests.builders import raw_row, uid, write_feeds

BOOK = uid("b000", 1)
PROMO = uid("a000", 1)


def promo_doc(**over):
    doc = {"eventId": uid("8000", 1), "eventType": "PROMO_ACTIVATED", "occurredAt": 1704067200.123456789,
           "payload": {"promoId": PROMO, "bookId": BOOK, "promoValue": 15,
                       "startDate": "2024-01-01T00:00:00Z", "endDate": None}}
    payload = over.pop("payload", {})
    doc.update(over)
    if payload is None:
        doc["payload"] = None
    else:
        doc["payload"].update(payload)
    return doc


CASES = [
    (raw_row(1, None), "null_event"),
    (raw_row(2, "null"), "null_event"),
    (raw_row(3, ""), "malformed_json"),
    (raw_row(4, "{'eventId': 'x'}"), "malformed_json"),
    (raw_row(5, "[1, 2]"), "malformed_json"),
    (raw_row(6, '{"eventId": "' + uid("8000", 1) + '", "payload": {"bookId": "x"'), "malformed_json"),
    (raw_row(7, dict(promo_doc(), source="backfill")), "unknown_field"),
    (raw_row(8, promo_doc(payload={"extra": 1})), "unknown_field"),
    (raw_row(9, promo_doc(payload={"bookId": "not-a-uuid"})), "bad_value"),
    (raw_row(10, promo_doc(payload={"promoValue": 3_000_000_000})), "bad_value"),
    (raw_row(11, promo_doc(payload={"promoValue": "abc"})), "bad_value"),
    (raw_row(12, promo_doc(occurredAt="2024-02-30T00:00:00Z")), "bad_value"),
    (raw_row(13, promo_doc(occurredAt="2024-01-01 00:00:00")), "bad_value"),
    (raw_row(14, promo_doc(payload=None)), "missing_book_id"),
    (raw_row(15, promo_doc(payload={"bookId": None})), "missing_book_id"),
    (raw_row(16, promo_doc(eventType=None)), "missing_event_type"),
    (raw_row(17, promo_doc(payload={"promoId": None})), "missing_promo_id"),
    (raw_row(18, promo_doc(payload={"promoValue": None})), "missing_promo_value"),
    (raw_row(19, promo_doc(eventType="PROMO_ENDED", payload={"promoId": None, "promoValue": None})), None),
    (raw_row(20, promo_doc(payload={"promoValue": "15"})), None),
    (raw_row(21, promo_doc(payload={"promoValue": 15.9})), None),
    (raw_row(22, promo_doc(payload={"promoValue": -15.9})), None),
    (raw_row(23, promo_doc(eventType="SOMETHING_ELSE")), None),
    (raw_row(24, promo_doc(payload={"bookId": BOOK.upper()})), None),
    (raw_row(25, promo_doc(occurredAt="2024-01-01T01:00:00+01:00")), None),
]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("feeds"))
    return write_feeds(d, [r for r, _ in CASES], [])


def test_reject_reasons(spark, feed_dir):
    got = {r["offset"]: r["reason"] for r in feeds.validate_events(spark, feed_dir).collect()}
    expected = {r["offset"]: reason for r, reason in CASES if reason}
    assert got == expected


def test_decoded_values(spark, feed_dir):
    rows = {r["offset"]: r for r in feeds.decode_promo_events(spark, feed_dir).collect()}
    undecodable = {"null_event", "malformed_json", "unknown_field", "bad_value"}
    assert set(rows) == {r["offset"] for r, reason in CASES if reason not in undecodable}
    assert rows[20]["promo_value"] == 15 and rows[21]["promo_value"] == 15 and rows[22]["promo_value"] == -15
    assert rows[24]["book_id"] == BOOK
    assert rows[14]["payload_is_null"] and rows[14]["book_id"] is None
    occurred = rows[20]["occurred_at"]
    assert occurred.microsecond == 123456
    assert rows[25]["occurred_at"].hour == 0


def test_value_coercions(spark, feed_dir):
    got = {(r["offset"], r["sent"], r["decoded"]) for r in reports.value_coercions(spark, feed_dir).collect()}
    assert got == {(20, '"15"', 15), (21, "15.9", 15), (22, "-15.9", -15)}


def test_book_round_trip(spark, small_dir, tmp_path):
    """Encoding the archived book events and decoding them again gives the rows back."""
    import pyarrow.parquet as pq
    from tests.builders import write_feeds as wf
    encoded = feeds.encode_book_events(spark, small_dir).collect()
    records = [raw_row(r["offset"], r["json"], partition=r["partition"]) for r in encoded]
    d = wf(str(tmp_path), [], records)
    decoded = {(r["partition"], r["offset"]): r for r in feeds.decode_book_events(spark, d).collect()}
    assert len(decoded) == len(encoded)
    source = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{small_dir}/book_events.parquet").to_pylist()}
    for pos, r in decoded.items():
        p = source[pos]["payload"]
        if p is None:
            assert r["payload_is_null"]
            continue
        assert r["title"] == p["title"] and r["description"] == p["description"]
        assert r["price"] == p["price"]
        assert [(x["id"], x["value"]) for x in r["active_promos"]] == \
            [((x["id"] or "").lower() or None, x["value"]) for x in (p["activePromos"] or [])]


def test_enriched_feed_value_is_complete_wire_json(spark, small_dir):
    import json as js
    import re
    from decimal import Decimal
    rows = feeds.enrich_book_feed(spark, small_dir).collect()
    assert rows
    decoded = {(r["partition"], r["offset"]): r for r in feeds.decode_book_events(spark, small_dir).collect()}
    fields = ["bookId", "title", "authors", "description", "coverImage", "category", "publisher", "publishedYear",
              "language", "pageCount", "price", "activePromos", "discount", "status", "timestamp"]
    for r in rows:
        doc = js.loads(r["value"], parse_float=Decimal)
        assert list(doc) == ["eventId", "eventType", "occurredAt", "payload"]
        p = doc["payload"]
        assert list(p) == fields
        assert p["bookId"] == r["book_id"] == r["book_id"].lower()
        assert p["discount"] == r["discount"]
        assert [(e["id"], e["value"]) for e in p["activePromos"]] == [(e["id"], e["value"]) for e in r["active_promos"]]
        src = decoded[(r["partition"], r["offset"])]
        assert (p["price"] is None and src["price"] is None) or Decimal(p["price"]) == src["price"]
        for instant in (doc["occurredAt"], p["timestamp"]):
            assert instant is None or re.fullmatch(r"-?\d+\.\d{9}", str(instant))
