"""A plain-Python statement of the decoding rules of the raw topics, record by record."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
EVENT = {"eventId", "eventType", "occurredAt", "payload"}
PROMO = {"promoId", "bookId", "promoValue", "startDate", "endDate"}
BOOK = {"bookId", "title", "authors", "description", "coverImage", "category", "publisher", "publishedYear",
        "language", "pageCount", "price", "activePromos", "discount", "status", "timestamp"}


def _is_num(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _uuid_ok(v):
    return v is None or (isinstance(v, str) and bool(UUID.match(v)))


def _text_ok(v):
    return v is None or isinstance(v, (str, int, float, bool, Decimal))


def _int(v):
    if _is_num(v):
        d = Decimal(str(v))
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    i = int(d)
    return i if -2 ** 31 <= i <= 2 ** 31 - 1 else None


def _instant_ok(v):
    if v is None:
        return True
    if _is_num(v):
        return True
    if isinstance(v, str) and ISO.match(v):
        try:
            dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    return False


def _price_ok(v):
    if v is None or _is_num(v):
        return True
    if isinstance(v, str):
        try:
            return Decimal(v.strip()).is_finite()
        except InvalidOperation:
            return False
    return False


def reason(value: bytes | None, topic: str) -> str | None:
    if value is None:
        return "null_event"
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if doc is None:
        return "null_event"
    if not isinstance(doc, dict):
        return "malformed_json"
    fields = PROMO if topic == "promo" else BOOK
    p = doc.get("payload")
    if set(doc) - EVENT or (isinstance(p, dict) and set(p) - fields):
        return "unknown_field"
    promos = p.get("activePromos") if isinstance(p, dict) else None
    if isinstance(promos, list) and any(isinstance(e, dict) and set(e) - {"id", "value"} for e in promos):
        return "unknown_field"
    bad = (not _uuid_ok(doc.get("eventId")) or not _text_ok(doc.get("eventType"))
           or not _instant_ok(doc.get("occurredAt")) or not (p is None or isinstance(p, dict)))
    if isinstance(p, dict):
        bad = bad or not _uuid_ok(p.get("bookId"))
        if topic == "promo":
            bad = (bad or not _uuid_ok(p.get("promoId"))
                   or (p.get("promoValue") is not None and _int(p.get("promoValue")) is None)
                   or not _instant_ok(p.get("startDate")) or not _instant_ok(p.get("endDate")))
        else:
            for k in ("title", "description", "coverImage", "category", "publisher", "language", "status"):
                bad = bad or not _text_ok(p.get(k))
            for k in ("publishedYear", "pageCount", "discount"):
                bad = bad or (p.get(k) is not None and _int(p.get(k)) is None)
            a = p.get("authors")
            bad = bad or not (a is None or (isinstance(a, list) and all(
                x is None or (not isinstance(x, (dict, list))) for x in a)))
            bad = bad or not (promos is None or (isinstance(promos, list) and all(
                e is None or (isinstance(e, dict) and _uuid_ok(e.get("id"))
                              and (e.get("value") is None or _int(e.get("value")) is not None)) for e in promos)))
            bad = bad or not _price_ok(p.get("price")) or not _instant_ok(p.get("timestamp"))
    if bad:
        return "bad_value"
    if p is None or p.get("bookId") is None:
        return "missing_book_id"
    if topic == "promo":
        et = doc.get("eventType")
        if et is None:
            return "missing_event_type"
        if et in ("PROMO_ACTIVATED", "PROMO_UPDATED"):
            if p.get("promoId") is None:
                return "missing_promo_id"
            if p.get("promoValue") is None:
                return "missing_promo_value"
    return None


def instant(v):
    """Decoded instant (UTC, floored to microseconds) of an accepted value."""
    if v is None:
        return None
    if _is_num(v):
        micros = int((Decimal(str(v)) * 1_000_000).to_integral_value(rounding="ROUND_FLOOR"))
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    t = dt.datetime.fromisoformat(v.replace("Z", "+00:00")[:-6][:26] + v.replace("Z", "+00:00")[-6:])
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decoded_promo(value: bytes):
    doc = json.loads(bytes(value).decode("utf-8"), parse_float=Decimal)
    p = doc.get("payload") or {}
    low = (lambda x: x.lower() if isinstance(x, str) else None)
    return (low(doc.get("eventId")), doc.get("eventType") if doc.get("eventType") is None else str(doc.get("eventType")),
            instant(doc.get("occurredAt")), low(p.get("promoId")), low(p.get("bookId")),
            None if p.get("promoValue") is None else _int(p.get("promoValue")),
            instant(p.get("startDate")), instant(p.get("endDate")), doc.get("payload") is None)
