"""Decoding raw topic records (Kafka record shape) into typed events, with reject reasons.

A record is rejected with the first reason that applies, in this order:

``null_event``          null value (tombstone) or the JSON literal null
``malformed_json``      empty, not UTF-8 JSON, or not a JSON object
``unknown_field``       a field not declared at some level
``bad_value``           id not a UUID, unreadable instant, number not numeric or beyond 32 bits
``missing_book_id``     null payload or bookId
``missing_event_type``  promo with null eventType
``missing_promo_id``    promo upsert with null promoId
``missing_promo_value`` promo upsert with null promoValue

The first four mean the value does not decode at all; the typed tables hold
every record that decodes, and validation adds the last four.

``tolerant_reason`` is the reason when undeclared fields are ignored at every level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.functions import wire as W
from shelfmark.operators.changelog import UPSERT_TYPES

NULL_EVENT, MALFORMED, UNKNOWN_FIELD, BAD_VALUE = "null_event", "malformed_json", "unknown_field", "bad_value"
MISSING_BOOK_ID, MISSING_EVENT_TYPE = "missing_book_id", "missing_event_type"
MISSING_PROMO_ID, MISSING_PROMO_VALUE = "missing_promo_id", "missing_promo_value"
LIST_VALUE = "payload.activePromos.value"
UNDECODABLE = (NULL_EVENT, MALFORMED, UNKNOWN_FIELD, BAD_VALUE)
REASONS = UNDECODABLE + (MISSING_BOOK_ID, MISSING_EVENT_TYPE, MISSING_PROMO_ID, MISSING_PROMO_VALUE)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    # An array of candidates rather than one CASE: array constructors are compiled into
    # separate methods, which keeps generated code within the JVM's method size limit.
    candidates = F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks])
    return F.try_element_at(F.array_compact(candidates), F.lit(1))


def _reasons(checks: list[tuple[str, Column]]) -> tuple[Column, Column]:
    return _first_reason(checks), _first_reason([c for c in checks if c[0] != UNKNOWN_FIELD])


def _any(checks: list[Column]) -> Column:
    """True when any check is true (nulls count as false), compiled as split array elements."""
    return F.array_contains(F.array(*[F.coalesce(c, F.lit(False)) for c in checks]), True)


def _parsed(raw: DataFrame, payload_fields: list[str]):
    """Parse the value once, then fetch and type every envelope and payload field once."""
    txt = F.col("value").cast("string")
    d = raw.withColumn("_json", F.when(F.is_valid_utf8(txt), W.parse(txt)))
    paths = {"top": "$", "eventId": "$.eventId", "eventType": "$.eventType",
             "occurredAt": "$.occurredAt", "payload": "$.payload"}
    paths.update({f"p_{k}": f"$.payload.{k}" for k in payload_fields})
    return W.extract(d, "_json", paths, containers=("top", "payload"))


def _typed(d: DataFrame, f: dict, conversions: dict):
    """Convert each field once, in its own projection: ``name -> typed column``."""
    d = d.select("*", *[conv(f[n]).alias(f"{n}__x") for n, conv in conversions.items()])
    return d, {n: F.col(f"{n}__x") for n in conversions}


def _unreadable(f: dict, typed: dict, name: str) -> Column:
    return ~W.is_null(f[name]) & typed[name].isNull()


def _envelope_checks(f: dict, payload_fields: list[str], typed: dict):
    top, p = f["top"], f["payload"]
    null_event = F.col("value").isNull() | F.coalesce(top.t == "VOID", F.lit(False))
    malformed = ~W.is_object(top)
    unknown = ~W.only_keys(top, schemas.EVENT_FIELDS) | ~W.only_keys(p, payload_fields)
    bad = [~W.uuid_ok(f["eventId"]), ~W.text_ok(f["eventType"]), _unreadable(f, typed, "occurredAt"),
           ~(W.is_null(p) | W.is_object(p))]
    return null_event, malformed, unknown, bad


def _with_decodes(df: DataFrame) -> DataFrame:
    return df.withColumn("decodes", F.col("reason").isNull() | ~F.col("reason").isin(*UNDECODABLE))


def decode_promo_records(raw: DataFrame) -> DataFrame:
    """Raw promo records -> typed columns plus ``reason`` (null when accepted) and ``decodes``."""
    d, f = _parsed(raw, schemas.PROMO_PAYLOAD_FIELDS)
    d, typed = _typed(d, f, {"occurredAt": W.instant, "p_promoValue": W.lenient_int,
                             "p_startDate": W.instant, "p_endDate": W.instant})
    null_event, malformed, unknown, bad = _envelope_checks(f, schemas.PROMO_PAYLOAD_FIELDS, typed)
    bad = _any(bad + [~W.uuid_ok(f["p_promoId"]), ~W.uuid_ok(f["p_bookId"]),
                      _unreadable(f, typed, "p_promoValue"), _unreadable(f, typed, "p_startDate"),
                      _unreadable(f, typed, "p_endDate")])
    event_type = W.text(f["eventType"])
    payload_null = W.is_null(f["payload"])
    upsert = F.coalesce(event_type.isin(*UPSERT_TYPES), F.lit(False))
    reason, tolerant_reason = _reasons([
        (NULL_EVENT, null_event), (MALFORMED, malformed), (UNKNOWN_FIELD, unknown), (BAD_VALUE, bad),
        (MISSING_BOOK_ID, payload_null | W.is_null(f["p_bookId"])),
        (MISSING_EVENT_TYPE, event_type.isNull()),
        (MISSING_PROMO_ID, upsert & W.is_null(f["p_promoId"])),
        (MISSING_PROMO_VALUE, upsert & W.is_null(f["p_promoValue"])),
    ])
    return _with_decodes(d.select(
        W.uuid_text(f["eventId"]).alias("event_id"),
        event_type.alias("event_type"),
        typed["occurredAt"].alias("occurred_at"),
        W.uuid_text(f["p_promoId"]).alias("promo_id"),
        W.uuid_text(f["p_bookId"]).alias("book_id"),
        typed["p_promoValue"].alias("promo_value"),
        typed["p_startDate"].alias("start_date"),
        typed["p_endDate"].alias("end_date"),
        payload_null.alias("payload_is_null"),
        F.col("key").cast("string").alias("key"),
        "partition", "offset", "timestamp",
        reason.alias("reason"), tolerant_reason.alias("tolerant_reason"),
        F.col("key").alias("key_bytes"), "value", "topic",
        F.when(W.int_coerced(f["p_promoValue"]), F.to_json(f["p_promoValue"].v)).alias("_promo_value_sent"),
        F.when(W.is_string(f["p_bookId"]), F.try_variant_get(f["p_bookId"].v, "$", "string")).alias("_raw_book_id"),
    ))


_BOOK_TEXT = ["title", "description", "coverImage", "category", "publisher", "language", "status"]
_BOOK_INT = ["publishedYear", "pageCount", "discount"]


def decode_book_records(raw: DataFrame) -> DataFrame:
    """Raw book records -> decoded book columns plus ``reason`` and ``decodes``."""
    d, f = _parsed(raw, schemas.BOOK_PAYLOAD_FIELDS)
    d, typed = _typed(d, f, {"occurredAt": W.instant, "p_publishedYear": W.lenient_int,
                             "p_pageCount": W.lenient_int, "p_discount": W.lenient_int,
                             "p_price": W.price, "p_timestamp": W.instant})
    null_event, malformed, unknown, bad = _envelope_checks(f, schemas.BOOK_PAYLOAD_FIELDS, typed)
    d = d.withColumn("_promos", F.try_variant_get(f["p_activePromos"].v, "$", "array<variant>"))
    promos_arr = F.col("_promos")
    unknown = unknown | F.coalesce(
        F.exists(promos_arr, lambda e: ~W.only_keys(W.of(e), schemas.PROMO_INFO_FIELDS)), F.lit(False))
    # Authors must be an array of scalars; its type string (already computed) says so without
    # looking at the elements one by one.
    authors_t = f["p_authors"].t
    bad_authors = ~W.is_null(f["p_authors"]) & F.coalesce(
        ~authors_t.startswith("ARRAY<") | authors_t.contains("OBJECT<") | authors_t.startswith("ARRAY<ARRAY<"),
        F.lit(True))

    def bad_entry(e):
        j = W.of(e)
        return ~(W.is_null(j) | (W.is_object(j) & W.uuid_ok(W.of(F.try_variant_get(e, "$.id", "variant")))
                                 & W.lenient_int_ok(W.of(F.try_variant_get(e, "$.value", "variant")))))

    bad_promos = ~W.is_null(f["p_activePromos"]) & (
        ~W.is_array(f["p_activePromos"]) | F.coalesce(F.exists(promos_arr, bad_entry), F.lit(False)))
    bad = _any(bad + [~W.uuid_ok(f["p_bookId"]), bad_authors, bad_promos, _unreadable(f, typed, "p_price"),
                      _unreadable(f, typed, "p_timestamp")]
               + [~W.text_ok(f[f"p_{k}"]) for k in _BOOK_TEXT]
               + [_unreadable(f, typed, f"p_{k}") for k in _BOOK_INT])
    payload_null = W.is_null(f["payload"])
    reason, tolerant_reason = _reasons([
        (NULL_EVENT, null_event), (MALFORMED, malformed), (UNKNOWN_FIELD, unknown), (BAD_VALUE, bad),
        (MISSING_BOOK_ID, payload_null | W.is_null(f["p_bookId"])),
    ])
    promos = F.coalesce(F.transform(promos_arr, lambda e: F.when(~W.is_null(W.of(e)), F.struct(
        W.uuid_text(W.of(F.try_variant_get(e, "$.id", "variant"))).alias("id"),
        W.lenient_int(W.of(F.try_variant_get(e, "$.value", "variant"))).alias("value")))),
        F.array().cast(schemas.PROMO_LIST))
    cols = {
        "book_id": W.uuid_text(f["p_bookId"]),
        "title": W.text(f["p_title"]),
        "authors": F.try_variant_get(f["p_authors"].v, "$", "array<string>"),
        "description": W.text(f["p_description"]),
        "cover_image": W.text(f["p_coverImage"]),
        "category": W.text(f["p_category"]),
        "publisher": W.text(f["p_publisher"]),
        "published_year": typed["p_publishedYear"],
        "language": W.text(f["p_language"]),
        "page_count": typed["p_pageCount"],
        "price": typed["p_price"],
        "active_promos": promos,
        "discount": typed["p_discount"],
        "status": W.text(f["p_status"]),
        "payload_timestamp": typed["p_timestamp"],
    }
    coerced = F.array_compact(F.array(
        *[F.when(W.int_coerced(f[f"p_{k}"]), F.struct(F.lit(f"payload.{k}").alias("field"),
                                                      F.to_json(f[f"p_{k}"].v).alias("sent"),
                                                      typed[f"p_{k}"].alias("decoded")))
          for k in ("publishedYear", "pageCount", "discount")]))
    promo_coerced = F.transform(F.filter(F.coalesce(promos_arr, F.array().cast("array<variant>")),
                                         lambda e: W.int_coerced(W.of(F.try_variant_get(e, "$.value", "variant")))),
                                lambda e: F.struct(F.lit(LIST_VALUE).alias("field"),
                                                   F.to_json(F.try_variant_get(e, "$.value", "variant")).alias("sent"),
                                                   W.lenient_int(W.of(F.try_variant_get(e, "$.value", "variant"))).alias("decoded")))
    return _with_decodes(d.select(
        W.uuid_text(f["eventId"]).alias("event_id"),
        W.text(f["eventType"]).alias("event_type"),
        typed["occurredAt"].alias("occurred_at"),
        *[F.when(~payload_null, c).alias(n) for n, c in cols.items()],
        payload_null.alias("payload_is_null"),
        F.col("key").cast("string").alias("key"),
        "headers", "partition", "offset", "timestamp",
        reason.alias("reason"), tolerant_reason.alias("tolerant_reason"),
        F.col("key_bytes") if "key_bytes" in raw.columns else F.col("key").alias("key_bytes"), "value", "topic",
        F.concat(coerced, promo_coerced).alias("_coerced"),
        F.when(W.is_string(f["p_bookId"]), F.try_variant_get(f["p_bookId"].v, "$", "string")).alias("_raw_book_id"),
    ))


PROMO_DECODED_COLUMNS = ["event_id", "event_type", "occurred_at", "promo_id", "book_id", "promo_value",
                         "start_date", "end_date", "payload_is_null", "key", "partition", "offset", "timestamp"]
BOOK_DECODED_COLUMNS = ["event_id", "event_type", "occurred_at", "book_id", "title", "authors", "description",
                        "cover_image", "category", "publisher", "published_year", "language", "page_count",
                        "price", "active_promos", "discount", "status", "payload_timestamp", "payload_is_null",
                        "key", "headers", "partition", "offset", "timestamp"]
