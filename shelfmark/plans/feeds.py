"""Landing, validating and exporting the raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import BOOK_KIND, PROMO_KIND, log_order
from shelfmark.functions.promo_lists import best_discount, best_discount_or_null
from shelfmark.functions.wire import instant_json
from shelfmark.operators.asof import stamp_books
from shelfmark.operators.changelog import list_changes, promo_action
from shelfmark.schemas import BOOK_COLUMNS, PROMO_PAYLOAD_FIELDS
from shelfmark.operators.decode import (BOOK_DECODED_COLUMNS, PROMO_DECODED_COLUMNS, decode_book_records,
                                        decode_promo_records)
from shelfmark.plans.archive import seeded_changes
from shelfmark.session import materialize
from shelfmark.sources import tables
from shelfmark.sources.versions import write_version


#: What :func:`book_event_json` needs of a decoded book record, besides its book id, list and discount.
EVENT_FIELDS = ["event_id", "event_type", "occurred_at", "payload_is_null",
                *[c for c in BOOK_COLUMNS.values() if c not in ("book_id", "active_promos", "discount")]]


def landed(decoded: DataFrame, columns: list | None = None) -> DataFrame:
    """Write the decoded records (typed columns, reason, raw bytes) once and read them back.

    Decoding is a map-only pass; landing it means every report filters and aggregates typed
    columns, and Catalyst never pushes those filters back into the JSON checks.  ``columns``
    narrows what is written (and so what is computed).
    """
    if columns is not None:
        return materialize(decoded.select(*columns))
    return materialize(decoded.drop(*[c for c in decoded.columns if c.endswith(("__v", "__t", "__k", "__x"))]))


def decoded_promo_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every promo_feed record decoded, with ``reason`` (null when accepted) and ``decodes``."""
    return landed(decode_promo_records(tables.promo_feed(spark, data_dir)))


def decoded_book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book_feed record decoded, with ``reason`` (null when accepted) and ``decodes``."""
    return landed(decode_book_records(tables.book_feed(spark, data_dir)))


def decode_promo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion topic as a typed table: one row per record whose value decodes."""
    return decoded_promo_feed(spark, data_dir).filter("decodes").select(*PROMO_DECODED_COLUMNS)


def decode_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book topic as a typed table in the book event schema."""
    return decoded_book_feed(spark, data_dir).filter("decodes").select(*BOOK_DECODED_COLUMNS)


def quarantine(promo: DataFrame, book: DataFrame, reason: str = "reason") -> DataFrame:
    """The decoded records of both topics with a ``reason``, with their raw key and value bytes."""
    cols = ["topic", "partition", "offset", F.col(reason).alias("reason"), F.col("key_bytes").alias("key"), "value", "timestamp"]
    return promo.select(*cols).unionByName(book.select(*cols)).filter("reason IS NOT NULL")


def land_feeds(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write both decoded topics and the quarantine as tables below ``out``, each replaced as a whole.

    ``promos`` and ``books`` hold the records that decode, ``quarantine`` all that the enrichment cannot accept.
    """
    promo, book = decoded_promo_feed(spark, data_dir), decoded_book_feed(spark, data_dir)
    write_version(quarantine(promo, book), f"{out}/quarantine")
    write_version(promo.filter("decodes").select(*PROMO_DECODED_COLUMNS), f"{out}/promos")
    write_version(book.filter("decodes").select(*BOOK_DECODED_COLUMNS), f"{out}/books")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record of both topics that the enrichment cannot accept, with its first reason,
    raw key and value bytes and record timestamp (the quarantine)."""
    cols = ["topic", "partition", "offset", "reason", F.col("key_bytes").alias("key"), "value", "timestamp"]
    promo = landed(decode_promo_records(tables.promo_feed(spark, data_dir)), cols)
    book = landed(decode_book_records(tables.book_feed(spark, data_dir)), cols)
    return promo.unionByName(book).filter(F.col("reason").isNotNull())


def validate_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One row per rejected raw record with its first reason.  ``strict`` makes the job fail
    on a rejected record instead of listing it."""
    rejected = rejected_records(spark, data_dir).select("topic", "partition", "offset", "reason")
    if strict:
        rejected = rejected.withColumn("reason", F.raise_error(F.concat(
            F.lit("rejected record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("/"),
            F.col("offset").cast("string"), F.lit(": "), F.col("reason"))).cast("string"))
    return rejected



def feed_changes(promo: DataFrame, extra: tuple = ()) -> DataFrame:
    """Accepted promo feed records as classified log rows, with ``extra`` columns."""
    acc = promo.filter(F.col("reason").isNull())
    book_id, promo_id, value = F.col("book_id"), F.col("promo_id"), F.col("promo_value")
    return acc.select(
        book_id.alias("book_id"), promo_id.alias("promo_id"), F.col("event_type"),
        promo_action(F.col("event_type"), book_id, promo_id, value, ~F.col("payload_is_null")).alias("action"),
        value.alias("value"), F.col("timestamp").alias("ts"), "partition", "offset",
        log_order(F.col("timestamp"), PROMO_KIND, F.col("partition"), F.col("offset")).alias("ord"), *extra)


def feed_books(book: DataFrame, extra: list) -> DataFrame:
    acc = book.filter(F.col("reason").isNull())
    return acc.select("book_id", log_order(F.col("timestamp"), BOOK_KIND, F.col("partition"), F.col("offset"))
                      .alias("ord"), "partition", "offset", *extra)


def book_event_json(active_promos, discount) -> F.Column:
    """Output wire JSON of a decoded book record with ``activePromos`` and ``discount`` replaced:
    every declared field present, ids lower-case, instants as epoch seconds with nine decimals."""
    payload = F.struct(*[
        (active_promos if k == "activePromos" else discount if k == "discount"
         else instant_json(F.col(c)) if k == "timestamp" else F.col(c)).alias(k)
        for k, c in BOOK_COLUMNS.items()])
    return _event_json(payload)


def _event_json(payload) -> F.Column:
    return F.to_json(F.struct(F.col("event_id").alias("eventId"), F.col("event_type").alias("eventType"),
                              instant_json(F.col("occurred_at")).alias("occurredAt"),
                              F.when(~F.col("payload_is_null"), payload).alias("payload")),
                     {"ignoreNullFields": "false"})


def enrich_book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of both raw topics from their first offset: every accepted book record
    stamped with the promotions active at its position, with its output wire JSON."""
    changes = list_changes(feed_changes(decoded_promo_feed(spark, data_dir)))
    books = feed_books(decoded_book_feed(spark, data_dir), ["key_bytes", *EVENT_FIELDS])
    stamped = stamp_books(changes.select("book_id", "promo_id", "action", "value", "ord"), books) \
        .withColumn("discount", best_discount(F.col("active_promos")))
    return stamped.select("partition", "offset", F.col("key_bytes").alias("key"), "book_id", "active_promos", "discount",
                          book_event_json(F.col("active_promos"), F.col("discount")).alias("value"))


def continued_changes(spark: SparkSession, data_dir: str, promo: DataFrame, copies: bool = False) -> DataFrame:
    """List changes of the snapshot, the archive (with ``copies`` as stored) and the decoded promotion feed ``promo`` as one log."""
    cols = ["book_id", "promo_id", "action", "value", "ord"]
    return seeded_changes(spark, data_dir, copies=copies).select(*cols).unionByName(list_changes(feed_changes(promo)).select(*cols))


def enrich_feed_after_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new raw book records enriched with state from the snapshot, the archive and the new
    promotion records together (one log, in log order)."""
    changes = continued_changes(spark, data_dir, decoded_promo_feed(spark, data_dir), copies=True)
    books = feed_books(decoded_book_feed(spark, data_dir), ["topic"])
    stamped = stamp_books(changes, books, once=True)
    return stamped.select("partition", "offset", "book_id", "active_promos",
                          best_discount_or_null(F.col("active_promos")).alias("discount"))


def append_feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion archive after merging the decoded feed by topic position: archive rows
    win, repeated rows collapse, so a rerun adds nothing."""
    cols = ["eventId", "eventType", "occurredAt", "payload", "key", "partition", "offset", "timestamp"]
    archive = tables.once_per_position(tables.promo_events(spark, data_dir).select(*cols))
    feed = decoded_promo_feed(spark, data_dir).filter("decodes").select(
        F.col("event_id").alias("eventId"), F.col("event_type").alias("eventType"),
        F.col("occurred_at").alias("occurredAt"),
        F.when(~F.col("payload_is_null"), F.struct(
            F.col("promo_id").alias("promoId"), F.col("book_id").alias("bookId"),
            F.col("promo_value").alias("promoValue"), F.col("start_date").alias("startDate"),
            F.col("end_date").alias("endDate"))).alias("payload"),
        "key", "partition", "offset", "timestamp")
    new = feed.join(archive.select("partition", "offset"), ["partition", "offset"], "left_anti")
    return archive.unionByName(new.dropDuplicates(["partition", "offset"]))


def archived_event_json(**replaced) -> F.Column:
    """Wire JSON of an archived book event; ``replaced`` gives other values for fields of its payload."""
    p = F.col("payload")
    payload = F.struct(*[(replaced[k] if k in replaced else instant_json(p[k]) if k == "timestamp" else p[k]).alias(k)
                         for k in BOOK_COLUMNS])
    return F.to_json(F.struct(F.col("eventId"), F.col("eventType"), instant_json(F.col("occurredAt")).alias("occurredAt"),
                              F.when(p.isNotNull(), payload).alias("payload")), {"ignoreNullFields": "false"})


def encode_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived book events as wire JSON documents in the enrichment's output format."""
    ev = tables.once_per_position(tables.book_events(spark, data_dir))
    return ev.select("partition", "offset", archived_event_json().alias("json"))


def write_log(df: DataFrame, path: str) -> None:
    """Write an encoded log with one file group per topic partition, in offset order."""
    (df.repartition("partition").sortWithinPartitions("partition", "offset")
       .write.partitionBy("partition").parquet(path))


def promo_event_json(event_id, event_type, occurred_at, **replaced) -> F.Column:
    """Wire JSON of a promotion event with the fields of ``payload``, but for those ``replaced``."""
    p = F.col("payload")
    payload = F.struct(*[(replaced[k] if k in replaced else instant_json(p[k]) if k.endswith("Date") else p[k]).alias(k)
                         for k in PROMO_PAYLOAD_FIELDS])
    return F.to_json(F.struct(event_id.alias("eventId"), event_type.alias("eventType"), instant_json(occurred_at).alias("occurredAt"),
                              F.when(p.isNotNull(), payload).alias("payload")), {"ignoreNullFields": "false"})


def encode_promo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived promotion events as a replayable wire JSON log (partition, offset order)."""
    ev = tables.once_per_position(tables.promo_events(spark, data_dir))
    doc = promo_event_json(F.col("eventId"), F.col("eventType"), F.col("occurredAt"))
    return ev.select("partition", "offset", "key", doc.alias("json"))
