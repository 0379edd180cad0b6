"""Normalising the promotion changelog and the book log into narrow, ordered rows.

Action of a promotion row (the store's rules):

* ``upsert`` -- eventType exactly PROMO_ACTIVATED or PROMO_UPDATED: remove the id
  from the book's list, then append ``(id, value)``;
* ``remove`` -- eventType exactly PROMO_ENDED or PROMO_DELETED: remove the id
  (an absent or null id is a no-op);
* ``ignore`` -- any other type: the list is unchanged, but the book gets an entry;
* ``skip`` -- null payload, bookId or eventType, or an upsert without promoId or
  promoValue: the row changes nothing at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import BOOK_KIND, PROMO_KIND, canonical_id, log_order

UPSERT_TYPES = ("PROMO_ACTIVATED", "PROMO_UPDATED")
REMOVE_TYPES = ("PROMO_ENDED", "PROMO_DELETED")

UPSERT, REMOVE, IGNORE, SKIP = "upsert", "remove", "ignore", "skip"


def promo_action(event_type, book_id, promo_id, value, payload_present) -> Column:
    is_upsert = event_type.isin(*UPSERT_TYPES)
    return (F.when(~payload_present | book_id.isNull() | event_type.isNull(), F.lit(SKIP))
             .when(is_upsert & (promo_id.isNull() | value.isNull()), F.lit(SKIP))
             .when(is_upsert, F.lit(UPSERT))
             .when(event_type.isin(*REMOVE_TYPES), F.lit(REMOVE))
             .otherwise(F.lit(IGNORE)))


def promo_rows(events: DataFrame, extra: list | None = None) -> DataFrame:
    """Archive promo events -> ``book_id, promo_id, event_type, action, value, ts, partition,
    offset, ord`` (plus ``extra`` columns of the input), ids lower-cased."""
    payload = F.col("payload")
    book_id = canonical_id(payload["bookId"])
    promo_id = canonical_id(payload["promoId"])
    value = payload["promoValue"]
    return events.select(
        book_id.alias("book_id"),
        promo_id.alias("promo_id"),
        F.col("eventType").alias("event_type"),
        promo_action(F.col("eventType"), book_id, promo_id, value, payload.isNotNull()).alias("action"),
        value.alias("value"),
        F.col("timestamp").alias("ts"),
        "partition", "offset",
        log_order(F.col("timestamp"), PROMO_KIND, F.col("partition"), F.col("offset")).alias("ord"),
        *(extra or []),
    )


def list_changes(rows: DataFrame) -> DataFrame:
    """The rows that can change a list: upserts, and removals naming an id."""
    return rows.filter((F.col("action") == UPSERT) | ((F.col("action") == REMOVE) & F.col("promo_id").isNotNull()))


def touching(rows: DataFrame) -> DataFrame:
    """Rows that give their book an entry in the store (everything except skipped rows)."""
    return rows.filter(F.col("action") != SKIP)


def book_rows(events: DataFrame, extra: list | None = None) -> DataFrame:
    """Book events with a book id -> ``book_id, event_id, ts, partition, offset, ord`` (plus
    ``extra``).  Rows with a null payload have a null ``payload.bookId`` and are dropped."""
    return events.filter(F.col("payload.bookId").isNotNull()).select(
        canonical_id(F.col("payload.bookId")).alias("book_id"),
        F.col("eventId").alias("event_id"),
        F.col("timestamp").alias("ts"),
        "partition", "offset",
        log_order(F.col("timestamp"), BOOK_KIND, F.col("partition"), F.col("offset")).alias("ord"),
        *(extra or []),
    )
