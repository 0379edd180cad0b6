"""Small hand-built tables in the archive and raw-record layouts (all values made up for tests)."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)

PROMO_PAYLOAD = pa.struct([("promoId", pa.string()), ("bookId", pa.string()), ("promoValue", pa.int32()),
                           ("startDate", pa.timestamp("us", "UTC")), ("endDate", pa.timestamp("us", "UTC"))])
PROMO_INFO = pa.struct([("id", pa.string()), ("value", pa.int32())])
BOOK_PAYLOAD = pa.struct([("bookId", pa.string()), ("title", pa.string()), ("authors", pa.list_(pa.string())),
                          ("description", pa.string()), ("coverImage", pa.string()), ("category", pa.string()),
                          ("publisher", pa.string()), ("publishedYear", pa.int32()), ("language", pa.string()),
                          ("pageCount", pa.int32()), ("price", pa.decimal128(38, 18)),
                          ("activePromos", pa.list_(PROMO_INFO)), ("discount", pa.int32()), ("status", pa.string()),
                          ("timestamp", pa.timestamp("us", "UTC"))])


def _schema(payload):
    return pa.schema([("eventId", pa.string()), ("eventType", pa.string()), ("occurredAt", pa.timestamp("us", "UTC")),
                      ("payload", payload), ("key", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", "UTC"))])


def uid(prefix: str, n: int) -> str:
    return f"00000000-0000-4000-{prefix}-{n:012d}"


def promo_row(seq, event_type, book, promo, value=None, partition=0, ts=None):
    payload = None if book is None and promo is None else {
        "promoId": promo, "bookId": book, "promoValue": value, "startDate": None, "endDate": None}
    return {"eventId": uid("8000", seq), "eventType": event_type, "occurredAt": None, "payload": payload,
            "key": book, "partition": partition, "offset": seq,
            "timestamp": ts or BASE + dt.timedelta(seconds=seq)}


def book_row(seq, book, partition=0, ts=None, **fields):
    payload = None if book is None else {"bookId": book, "title": fields.get("title"), "authors": None,
                                         "description": None, "coverImage": None, "category": None,
                                         "publisher": None, "publishedYear": None, "language": None,
                                         "pageCount": None, "price": fields.get("price"), "activePromos": None,
                                         "discount": fields.get("discount"), "status": None, "timestamp": None}
    return {"eventId": uid("9000", seq), "eventType": "BOOK_UPDATED", "occurredAt": None, "payload": payload,
            "key": book, "partition": partition, "offset": seq,
            "timestamp": ts or BASE + dt.timedelta(seconds=seq)}


def write_archive(folder, promos, books, snapshot=None):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(promos, _schema(PROMO_PAYLOAD)), os.path.join(folder, "promo_events.parquet"))
    pq.write_table(pa.Table.from_pylist(books, _schema(BOOK_PAYLOAD)), os.path.join(folder, "book_events.parquet"))
    snap_schema = pa.schema([("book_id", pa.string()), ("promos_json", pa.string()),
                             ("taken_at", pa.timestamp("us", "UTC"))])
    pq.write_table(pa.Table.from_pylist(snapshot or [], snap_schema), os.path.join(folder, "promo_snapshot.parquet"))
    return folder


RAW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                 ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])
RAW_H = RAW.append(pa.field("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))))


def raw_row(offset, value, key=None, topic="t", partition=0, ts=None):
    if isinstance(value, (dict, list)):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    return {"key": key.encode() if isinstance(key, str) else key, "value": value, "topic": topic,
            "partition": partition, "offset": offset, "timestamp": ts or BASE + dt.timedelta(seconds=offset),
            "timestampType": 0}


def write_feeds(folder, promo_records, book_records):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(promo_records, RAW), os.path.join(folder, "promo_feed.parquet"))
    pq.write_table(pa.Table.from_pylist([dict(r, headers=None) for r in book_records], RAW_H),
                   os.path.join(folder, "book_feed.parquet"))
    return folder
