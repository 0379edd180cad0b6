"""Spark schemas of the event topics, the raw records and the active-promo store."""

from pyspark.sql import types as T

PROMO_INFO = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.IntegerType()),
])
PROMO_LIST = T.ArrayType(PROMO_INFO)

PROMO_PAYLOAD = T.StructType([
    T.StructField("promoId", T.StringType()),
    T.StructField("bookId", T.StringType()),
    T.StructField("promoValue", T.IntegerType()),
    T.StructField("startDate", T.TimestampType()),
    T.StructField("endDate", T.TimestampType()),
])

BOOK_PAYLOAD = T.StructType([
    T.StructField("bookId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("coverImage", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("publishedYear", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("pageCount", T.IntegerType()),
    T.StructField("price", T.DecimalType(38, 18)),
    T.StructField("activePromos", PROMO_LIST),
    T.StructField("discount", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_META = [
    T.StructField("key", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]


def _event(payload):
    return T.StructType([
        T.StructField("eventId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("occurredAt", T.TimestampType()),
        T.StructField("payload", payload),
        *RECORD_META,
    ])


# Typed archives of the two topics (one row per archived record).
PROMO_EVENT = _event(PROMO_PAYLOAD)
BOOK_EVENT = _event(BOOK_PAYLOAD)

# Raw record, the shape of Spark's Kafka source; Parquet files of this shape
# stand in for topics.
RAW_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
HEADERS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))
RAW_RECORD_WITH_HEADERS = T.StructType(RAW_RECORD.fields + [T.StructField("headers", HEADERS)])

# Snapshot of the active-promo store: one JSON array per book.
PROMO_SNAPSHOT = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("promos_json", T.StringType()),
    T.StructField("taken_at", T.TimestampType()),
])

# Last published event of every book at the time of the snapshot.
BOOK_SNAPSHOT = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("occurredAt", T.TimestampType()),
    T.StructField("payload", BOOK_PAYLOAD),
    T.StructField("taken_at", T.TimestampType()),
])

# Field names of the wire format, in declaration order.
EVENT_FIELDS = ["eventId", "eventType", "occurredAt", "payload"]
PROMO_PAYLOAD_FIELDS = [f.name for f in PROMO_PAYLOAD.fields]
BOOK_PAYLOAD_FIELDS = [f.name for f in BOOK_PAYLOAD.fields]
PROMO_INFO_FIELDS = ["id", "value"]

# Snake-case column names of the decoded book payload, in declaration order.
BOOK_COLUMNS = {
    "bookId": "book_id", "title": "title", "authors": "authors", "description": "description",
    "coverImage": "cover_image", "category": "category", "publisher": "publisher",
    "publishedYear": "published_year", "language": "language", "pageCount": "page_count",
    "price": "price", "activePromos": "active_promos", "discount": "discount",
    "status": "status", "timestamp": "payload_timestamp",
}
