"""Monitoring reports over the archives and the raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import canonical_id, utc_day, utc_month
from shelfmark.operators.changelog import REMOVE_TYPES, UPSERT, UPSERT_TYPES
from shelfmark.operators.decode import LIST_VALUE
from shelfmark.operators.sequence import neighbours
from shelfmark.plans.archive import book_log, promo_log
from shelfmark.plans.feeds import decoded_book_feed, decoded_promo_feed, rejected_records
from shelfmark.sources import tables

# Offsets per slice when ordering a topic partition (see operators.sequence).
OFFSET_SLICE = 100_000


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per price change of a book (null counts as a value), with its validity interval."""
    books = book_log(spark, data_dir, {"price": "payload.price"})
    with_prev = neighbours(books, ["book_id"], [F.col("ord")], ["price"], nxt=None)
    changes = with_prev.filter(F.col("_prev").isNull() | ~F.col("_prev.price").eqNullSafe(F.col("price")))
    with_next = neighbours(changes.drop("_prev"), ["book_id"], [F.col("ord")], ["ts"], prev=None)
    return with_next.select("book_id", "partition", "offset", "price", F.col("ts").alias("valid_from"),
                            F.col("_next.ts").alias("valid_to"))


#: JSON text that keeps null fields and microseconds, for comparing payloads.
EXACT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _archive_rows(spark, data_dir):
    """Both archives, one row per position, with a 256-bit digest of the normalised payload
    (ids lower-cased) so that copies are compared without shuffling whole payloads."""
    def digest(payload_json):
        return F.sha2(F.coalesce(payload_json, F.lit("null")), 256)

    cols = ["eventId", "eventType", "payload", "partition", "offset", "timestamp"]
    p = tables.promo_events(spark, data_dir).select(*cols)
    p = p.select(F.lit("promo_events").alias("source"), "eventId", "eventType",
                 digest(F.to_json(F.col("payload").withField("promoId", F.lower("payload.promoId"))
                                  .withField("bookId", F.lower("payload.bookId")),
                                  EXACT_JSON)).alias("payload_norm"),
                 "partition", "offset", "timestamp")
    b = tables.book_events(spark, data_dir).select(*cols)
    b = b.select(F.lit("book_events").alias("source"), "eventId", "eventType",
                 digest(F.to_json(F.col("payload").withField("bookId", F.lower("payload.bookId")).withField(
                     "activePromos", F.transform("payload.activePromos", lambda x: x.withField("id", F.lower(x["id"])))),
                     EXACT_JSON)).alias("payload_norm"),
                 "partition", "offset", "timestamp")
    return tables.once_per_position(p).unionByName(tables.once_per_position(b))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids sent at two or more topic positions; ``identical`` tells exact re-sends from
    conflicting ones."""
    rows = _archive_rows(spark, data_dir).filter(F.col("eventId").isNotNull())
    g = rows.groupBy("source", F.lower("eventId").alias("event_id")).agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct(F.struct(F.coalesce("eventType", F.lit("\u0000null")), F.coalesce("payload_norm", F.lit("\u0000null"))))
         .alias("_variants"))
    return g.filter(F.col("copies") >= 2).select("source", "event_id", "copies", "first_seen", "last_seen",
                                                 (F.col("_variants") == 1).alias("identical"))


def _raw_positions(spark, data_dir):
    cols = ["topic", "partition", "offset", "timestamp"]
    return tables.promo_feed(spark, data_dir).select(*cols).unionByName(
        tables.book_feed(spark, data_dir).select(*cols))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose timestamp is earlier than that of some lower offset of their partition,
    with how late each is.  The running maximum is taken per (partition, offset slice) plus the
    maxima of the earlier slices, so no partition is sorted in one task."""
    raw = _raw_positions(spark, data_dir)
    keys = ["topic", "partition"]
    raw = raw.withColumn("_slice", F.floor(F.col("offset") / OFFSET_SLICE))
    local = raw.withColumn("_max_before", F.max("timestamp").over(
        Window.partitionBy(*keys, "_slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)))
    per_slice = raw.groupBy(*keys, "_slice").agg(F.max("timestamp").alias("_m"))
    earlier = per_slice.withColumn("_max_earlier", F.max("_m").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).drop("_m")
    j = local.join(earlier, [*keys, "_slice"])
    prior = F.greatest(F.col("_max_before"), F.col("_max_earlier"))
    return (j.filter(F.col("timestamp") < prior)
             .select("topic", "partition", "offset", "timestamp",
                     F.floor((F.unix_micros(prior) - F.unix_micros("timestamp")) / 1000).cast("long").alias("lateness_ms")))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes between consecutive stored offsets of each topic partition, archive and feed
    together."""
    def pos(df, topic):
        return df.select(F.lit(topic).alias("topic"), "partition", "offset")
    all_pos = (pos(tables.promo_events(spark, data_dir), "promo").unionByName(pos(tables.promo_feed(spark, data_dir), "promo"))
               .unionByName(pos(tables.book_events(spark, data_dir), "book"))
               .unionByName(pos(tables.book_feed(spark, data_dir), "book")).distinct())
    nxt = neighbours(all_pos, ["topic", "partition"], [F.col("offset")], ["offset"], prev=None,
                     slice_col=F.floor(F.col("offset") / OFFSET_SLICE))
    return (nxt.select("topic", "partition", F.col("offset").alias("after_offset"),
                       F.col("_next.offset").alias("next_offset"))
               .withColumn("missing", F.col("next_offset") - F.col("after_offset") - 1)
               .filter(F.col("missing") > 0))


def feed_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery lag of each raw topic: record timestamp minus occurredAt."""
    cols = ["topic", "timestamp", "occurred_at"]
    rows = decoded_promo_feed(spark, data_dir).filter("decodes").select(*cols).unionByName(
        decoded_book_feed(spark, data_dir).filter("decodes").select(*cols)).filter(F.col("occurred_at").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("occurred_at")) / F.lit(1000.0)
    return rows.withColumn("lag", lag).groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("records"), F.avg("lag").alias("mean_lag_ms"), F.max("lag").alias("max_lag_ms"),
        F.sum(F.when(F.col("lag") > 3_600_000, 1).otherwise(0)).cast("long").alias("over_1h"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("negative"))


def promo_id_across_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion ids used under more than one book (each book's copy is a separate promotion)."""
    rows = promo_log(spark, data_dir).filter(F.col("book_id").isNotNull() & F.col("promo_id").isNotNull())
    per_pair = rows.groupBy("promo_id", "book_id").agg(F.count("*").alias("n"))
    g = per_pair.groupBy("promo_id").agg(F.count("*").alias("book_count"),
                                         F.sort_array(F.collect_list("book_id")).alias("book_ids"),
                                         F.sum("n").alias("rows"))
    return g.filter(F.col("book_count") >= 2)


def hot_book_skew(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` books by archived rows, with their share of all rows."""
    p = promo_log(spark, data_dir).filter(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count("*").alias("promo_rows"))
    b = book_log(spark, data_dir).groupBy("book_id").agg(F.count("*").alias("book_rows"))
    both = p.join(b, "book_id", "full").na.fill(0, ["promo_rows", "book_rows"]) \
        .withColumn("_n", F.col("promo_rows") + F.col("book_rows"))
    order = [F.col("_n").desc(), F.col("book_id")]
    total = both.agg(F.sum("_n").alias("_total"))
    best = both.orderBy(*order).limit(top).crossJoin(F.broadcast(total))
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "book_id",
                       "promo_rows", "book_rows", (F.col("_n") / F.col("_total")).alias("share"))


def unknown_promo_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion event types the store ignores, with volumes."""
    rows = promo_log(spark, data_dir)
    known = F.col("event_type").isin(*(UPSERT_TYPES + REMOVE_TYPES))
    return rows.filter(~F.coalesce(known, F.lit(False))).groupBy("event_type").agg(
        F.count("*").alias("rows"), F.countDistinct("book_id").alias("books"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


#: The text of a JSON string or number after the name of its field.
_TEXT_OF = r'"{}"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}}\]\s]+)'


def _as_sent(name: str) -> Column:
    """The text of field ``name`` in a raw record; parsed numbers have lost trailing zeros and exponents."""
    return F.regexp_extract(F.col("value").cast("string"), _TEXT_OF.format(name), 1)


def value_coercions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw records whose integers were sent as text or with a fraction or exponent."""
    p = decoded_promo_feed(spark, data_dir).filter(F.col("decodes") & F.col("_promo_value_sent").isNotNull()) \
        .select("topic", "partition", "offset", F.lit("payload.promoValue").alias("field"),
                _as_sent("promoValue").alias("sent"), F.col("promo_value").alias("decoded"))
    b = decoded_book_feed(spark, data_dir).filter(F.col("decodes") & (F.size("_coerced") > 0))
    fields = ("publishedYear", "pageCount", "discount")
    single = b.select("topic", "partition", "offset", "value", F.explode("_coerced").alias("c")).filter(
        F.col("c.field") != LIST_VALUE)
    sent = F.coalesce(*[F.when(F.col("c.field") == f"payload.{k}", _as_sent(k)) for k in fields])
    single = single.select("topic", "partition", "offset", "c.field", sent.alias("sent"), "c.decoded")
    # The coerced values of the list, in order: those in quotes, with a point or with an exponent.
    entries = F.regexp_extract(F.col("value").cast("string"), r'"activePromos"\s*:\s*\[([^\]]*)\]', 1)
    texts = F.filter(F.regexp_extract_all(entries, F.lit(_TEXT_OF.format("value")), 1), lambda t: t.rlike('^"|[.eE]'))
    coerced = F.filter("_coerced", lambda c: c["field"] == LIST_VALUE)
    listed = b.select("topic", "partition", "offset", F.explode(F.arrays_zip(coerced.alias("c"), texts.alias("sent"))).alias("z"))
    return p.unionByName(single).unionByName(
        listed.select("topic", "partition", "offset", "z.c.field", "z.sent", "z.c.decoded"))


def promo_event_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume of promotion events by type and of book events."""
    p = promo_log(spark, data_dir).select(F.lit("promo").alias("topic"), "ts", "event_type", "book_id")
    b_all = tables.once_per_position(tables.book_events(spark, data_dir).select(
        "partition", "offset", "timestamp", "eventType", F.col("payload.bookId").alias("bid")))
    b = b_all.select(F.lit("book").alias("topic"), F.col("timestamp").alias("ts"),
                     F.col("eventType").alias("event_type"), canonical_id(F.col("bid")).alias("book_id"))
    return p.unionByName(b).groupBy("topic", utc_day(F.col("ts")).alias("day"), "event_type").agg(
        F.count("*").alias("events"), F.countDistinct("book_id").alias("books"))


def promo_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values set by applied activations and updates, per month."""
    ups = promo_log(spark, data_dir).filter(F.col("action") == UPSERT)
    g = ups.groupBy(utc_month(F.col("ts")).alias("month"), F.col("value").alias("promo_value")).agg(
        F.count("*").alias("upserts"), F.countDistinct("book_id").alias("books"))
    return g.withColumn("share", F.col("upserts") / F.sum("upserts").over(Window.partitionBy("month")))


def approx_distinct_books_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct books per day and topic (HyperLogLog++, 1% relative error)."""
    p = promo_log(spark, data_dir).filter(F.col("book_id").isNotNull()).select(
        F.lit("promo").alias("topic"), "ts", "book_id")
    b = book_log(spark, data_dir).select(F.lit("book").alias("topic"), "ts", "book_id")
    return p.unionByName(b).groupBy("topic", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("book_id", 0.01).cast("double").alias("books_est"), F.count("*").alias("rows"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rejected raw records per topic and reason, against all records of that day."""
    rej = rejected_records(spark, data_dir).groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "reason") \
        .agg(F.count("*").alias("rejected"))
    total = _raw_positions(spark, data_dir).groupBy("topic", utc_day(F.col("timestamp")).alias("day")) \
        .agg(F.count("*").alias("total"))
    return rej.join(total, ["topic", "day"]).withColumn("share", F.col("rejected") / F.col("total"))


def key_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw records whose record key is missing or names another book than the payload."""
    cols = ["topic", "partition", "offset", "key", "book_id", "reason", "_raw_book_id"]

    def prep(df):
        return df.filter(F.col("reason").isNull()).select(*cols)

    rows = prep(decoded_promo_feed(spark, data_dir)).unionByName(prep(decoded_book_feed(spark, data_dir)))
    kind = (F.when(F.col("key").isNull(), "null_key")
             .when(F.col("key") == F.col("_raw_book_id"), None)
             .when(F.lower(F.trim(F.col("key"))) == F.lower(F.trim(F.col("_raw_book_id"))), "case_only")
             .otherwise("other"))
    return rows.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "topic", "partition", "offset", "key", "book_id", "kind")


# DuckDB statements of the same results, formulated independently (used by the tests).
UNKNOWN_PROMO_TYPES_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1)
SELECT eventType AS event_type, count(*) AS "rows", count(DISTINCT lower(payload.bookId)) AS books,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM pe
WHERE eventType IS NULL OR eventType NOT IN ('PROMO_ACTIVATED', 'PROMO_UPDATED', 'PROMO_ENDED', 'PROMO_DELETED')
GROUP BY eventType
"""

OFFSET_GAPS_SQL = """
WITH pos AS (
  SELECT DISTINCT 'promo' AS topic, partition, "offset" FROM promo_events
  UNION SELECT DISTINCT 'promo', partition, "offset" FROM promo_feed
  UNION SELECT DISTINCT 'book', partition, "offset" FROM book_events
  UNION SELECT DISTINCT 'book', partition, "offset" FROM book_feed
), nxt AS (
  SELECT topic, partition, "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS next_offset
  FROM pos
)
SELECT topic, partition, after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM nxt WHERE next_offset - after_offset > 1
"""

LATE_RECORDS_SQL = """
WITH raw AS (
  SELECT topic, partition, "offset", "timestamp" FROM promo_feed
  UNION ALL SELECT topic, partition, "offset", "timestamp" FROM book_feed
), prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM raw
)
SELECT topic, partition, "offset", "timestamp",
       CAST(floor((epoch_us(before) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM prior WHERE "timestamp" < before
"""

PROMO_ID_ACROSS_BOOKS_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
r AS (SELECT lower(payload.promoId) AS promo_id, lower(payload.bookId) AS book_id FROM pe
      WHERE payload IS NOT NULL AND payload.promoId IS NOT NULL AND payload.bookId IS NOT NULL)
SELECT promo_id, count(DISTINCT book_id) AS book_count, list(DISTINCT book_id ORDER BY book_id) AS book_ids,
       count(*) AS "rows"
FROM r GROUP BY promo_id HAVING count(DISTINCT book_id) >= 2
"""

HOT_BOOK_SKEW_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
be AS (SELECT * FROM book_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
p AS (SELECT lower(payload.bookId) AS book_id, count(*) AS promo_rows FROM pe
      WHERE payload.bookId IS NOT NULL GROUP BY 1),
b AS (SELECT lower(payload.bookId) AS book_id, count(*) AS book_rows FROM be
      WHERE payload.bookId IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(p.book_id, b.book_id) AS book_id, coalesce(promo_rows, 0) AS promo_rows,
             coalesce(book_rows, 0) AS book_rows FROM p FULL JOIN b ON p.book_id = b.book_id)
SELECT CAST(row_number() OVER (ORDER BY promo_rows + book_rows DESC, book_id) AS INTEGER) AS rank, book_id,
       promo_rows, book_rows, (promo_rows + book_rows) / sum(promo_rows + book_rows) OVER () AS share
FROM j QUALIFY rank <= 20
"""

PROMO_EVENT_COUNTS_DAILY_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
be AS (SELECT * FROM book_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
r AS (SELECT 'promo' AS topic, CAST("timestamp" AS DATE) AS day, eventType AS event_type,
             lower(payload.bookId) AS book_id FROM pe
      UNION ALL
      SELECT 'book', CAST("timestamp" AS DATE), eventType, lower(payload.bookId) FROM be)
SELECT topic, day, event_type, count(*) AS events, count(DISTINCT book_id) AS books FROM r GROUP BY ALL
"""

PROMO_VALUE_DISTRIBUTION_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
u AS (SELECT CAST(date_trunc('month', CAST("timestamp" AS DATE)) AS DATE) AS month,
             payload.promoValue AS promo_value,
             lower(payload.bookId) AS book_id
      FROM pe WHERE eventType IN ('PROMO_ACTIVATED', 'PROMO_UPDATED') AND payload.bookId IS NOT NULL
        AND payload.promoId IS NOT NULL AND payload.promoValue IS NOT NULL)
SELECT month, promo_value, count(*) AS upserts, count(DISTINCT book_id) AS books,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM u GROUP BY month, promo_value
"""

BOOK_PRICE_HISTORY_SQL = """
WITH be AS (SELECT * FROM book_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
b AS (SELECT lower(payload.bookId) AS book_id, partition, "offset", payload.price AS price, "timestamp" AS ts,
             lag(payload.price) OVER w AS prev_price, row_number() OVER w AS n
      FROM be WHERE payload.bookId IS NOT NULL
      WINDOW w AS (PARTITION BY lower(payload.bookId) ORDER BY "timestamp", partition, "offset")),
c AS (SELECT * FROM b WHERE n = 1 OR prev_price IS DISTINCT FROM price)
SELECT book_id, partition, "offset", price, ts AS valid_from,
       lead(ts) OVER (PARTITION BY book_id ORDER BY ts, partition, "offset") AS valid_to
FROM c
"""
