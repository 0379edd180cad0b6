"""Point-in-time enrichment jobs over the archives."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import utc_day, utc_month
from shelfmark.functions.promo_lists import best_discount, best_discount_or_null, empty_list, has_null_value
from shelfmark.operators.asof import stamp_books
from shelfmark.operators.changelog import UPSERT, list_changes, touching
from shelfmark.operators.fold import last_changes
from shelfmark.operators.snapshot import seed_changes
from shelfmark.plans.archive import book_log, enriched_archive, last_enriched, promo_log, seeded_changes, snapshot
from shelfmark.session import materialize
from shelfmark.sources import tables
from shelfmark.sources.versions import newest_version, write_version

UTC = dt.timezone.utc

ENRICHED_COLUMNS = ["partition", "offset", "event_id", "book_id", "active_promos", "discount"]


def enrich_books_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived book row with a book id, stamped with the promotions active for its
    book at its own log position and the best discount (0 when none, may be negative)."""
    return enriched_archive(spark, data_dir).select(*ENRICHED_COLUMNS)


# Independent statement of the same result for DuckDB: for each book row, the last
# earlier list-changing row per promotion must be an upsert.  Quadratic per book,
# so only for small test tables.
ENRICH_BOOKS_ASOF_SQL = """
WITH pe AS (SELECT * FROM promo_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
be AS (SELECT * FROM book_events QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
changes AS (
  SELECT lower(payload.bookId) AS book_id, lower(payload.promoId) AS promo_id, eventType AS event_type,
         payload.promoValue AS promo_value, "timestamp" AS ts, partition AS pa, "offset" AS po
  FROM pe
  WHERE payload IS NOT NULL AND payload.bookId IS NOT NULL AND payload.promoId IS NOT NULL
    AND (eventType IN ('PROMO_ENDED', 'PROMO_DELETED')
         OR (eventType IN ('PROMO_ACTIVATED', 'PROMO_UPDATED') AND payload.promoValue IS NOT NULL))
),
books AS (
  SELECT partition, "offset", eventId AS event_id, lower(payload.bookId) AS book_id, "timestamp" AS ts
  FROM be WHERE payload IS NOT NULL AND payload.bookId IS NOT NULL
),
last_change AS (
  SELECT b.partition AS bp, b."offset" AS bo, c.*
  FROM books b JOIN changes c ON c.book_id = b.book_id AND c.ts <= b.ts
  QUALIFY row_number() OVER (PARTITION BY b.partition, b."offset", c.promo_id
                             ORDER BY c.ts DESC, c.pa DESC, c.po DESC) = 1
)
SELECT b.partition, b."offset", b.event_id, b.book_id,
       coalesce(list({'id': l.promo_id, 'value': l.promo_value} ORDER BY l.ts, l.pa, l.po)
                FILTER (WHERE l.event_type IN ('PROMO_ACTIVATED', 'PROMO_UPDATED')), []) AS active_promos,
       coalesce(max(l.promo_value) FILTER (WHERE l.event_type IN ('PROMO_ACTIVATED', 'PROMO_UPDATED')), 0) AS discount
FROM books b LEFT JOIN last_change l ON l.bp = b.partition AND l.bo = b."offset"
GROUP BY b.partition, b."offset", b.event_id, b.book_id
"""




def _from_snapshot(spark, data_dir, books=None, changes=None):
    if changes is None:
        changes = seeded_changes(spark, data_dir, copies=True)
    if books is None:
        books = book_log(spark, data_dir, copies=True)
    stamped = stamp_books(changes.select("book_id", "promo_id", "action", "value", "ord"), books, once=True)
    return stamped.withColumn("discount", best_discount_or_null(F.col("active_promos")))


def enrich_archive_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived book rows enriched with state that starts from the stored snapshot.  A list
    holding a null value (a snapshot defect) gives a null discount."""
    return _from_snapshot(spark, data_dir).select(*ENRICHED_COLUMNS)


def invalid_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of :func:`enrich_archive_from_snapshot` whose list holds a null value."""
    return _from_snapshot(spark, data_dir).filter(has_null_value(F.col("active_promos"))).select(*ENRICHED_COLUMNS)


def backfill_enrichment_window(spark: SparkSession, data_dir: str,
                               start: dt.datetime = dt.datetime(2025, 11, 1, tzinfo=UTC),
                               end: dt.datetime = dt.datetime(2025, 11, 8, tzinfo=UTC),
                               with_day: bool = False) -> DataFrame:
    """Enriched rows for book rows with start <= record timestamp < end only (``with_day`` adds
    the book row's record timestamp ``ts`` and its UTC ``day``, for :func:`overwrite_window`).

    History before the window is compacted to the promotions live at its start (their
    upserts keep their log position, so list order is kept); only changes inside the
    window are replayed against the window's book rows.  Snapshot entries precede every row of
    the log, whatever the window.
    """
    columns = ["book_id", "promo_id", "action", "value", "ord"]
    changes = list_changes(promo_log(spark, data_dir))
    earlier = changes.filter(F.col("ts") < F.lit(start)).select(columns)
    before = last_changes(seed_changes(snapshot(spark, data_dir)).select(columns).unionByName(earlier))
    inside = changes.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))).select(columns)
    window_changes = before.filter(F.col("action") == UPSERT).select(columns).unionByName(inside)
    books = book_log(spark, data_dir).filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    out = _from_snapshot(spark, data_dir, books=books, changes=window_changes)
    return out.select(*ENRICHED_COLUMNS, "ts", utc_day(F.col("ts")).alias("day")) if with_day else \
        out.select(*ENRICHED_COLUMNS)


def overwrite_window(df: DataFrame, table_path: str, start: dt.datetime, end: dt.datetime) -> None:
    """Replace the rows with start <= ``ts`` < end of a table partitioned by ``day``.

    Only the days of the window are rewritten, with their rows outside the window; all other days
    stay untouched.  The table must exist.  A day left without any row keeps its old rows, as
    there is nothing to write in their place; that needs book rows to vanish from the archive.
    """
    ts, day = F.col("ts"), F.col("day")
    kept = (df.sparkSession.read.schema(df.schema).parquet(table_path)
            .filter((day >= utc_day(F.lit(start))) & (day <= utc_day(F.lit(end))))
            .filter((ts < F.lit(start)) | (ts >= F.lit(end))))
    (materialize(kept.unionByName(df)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))


def lookup_active_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived book row stamped with its book's list in the stored snapshot (a static
    lookup; missing books get an empty list)."""
    snap = snapshot(spark, data_dir).select("book_id", "promos")
    books = book_log(spark, data_dir).select("partition", "offset", "book_id")
    j = books.join(snap, "book_id", "left").withColumn("active_promos", F.coalesce("promos", empty_list()))
    return j.select("partition", "offset", "book_id", "active_promos",
                    best_discount_or_null(F.col("active_promos")).alias("discount"))


def audit_enriched_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit entry per enrichment: promotion count and discount given to each book row."""
    e = enriched_archive(spark, data_dir)
    return e.select("partition", "offset", "event_id", "book_id", F.col("ts").alias("record_timestamp"),
                    F.size("active_promos").alias("promo_count"), "discount")


def append_audit(spark: SparkSession, data_dir: str, path: str) -> None:
    """Append the audit entries that the table at ``path`` does not have yet, so a rerun adds nothing twice."""
    entries = audit_enriched_books(spark, data_dir)
    if newest_version(spark, path) is not None:
        entries = entries.join(spark.read.parquet(path).select("partition", "offset"), ["partition", "offset"], "left_anti")
    write_version(entries, path)


BOOK_FIELDS = ["title", "authors", "description", "coverImage", "category", "publisher", "publishedYear",
               "language", "pageCount", "price", "activePromos", "discount", "status", "timestamp"]
SNAPSHOT_COLUMNS = ["book_id", "partition", "offset", "event_id", "event_type", "title", "authors", "description",
                    "cover_image", "category", "publisher", "published_year", "language", "page_count", "price",
                    "active_promos", "discount", "status", "payload_timestamp"]


def payloads_at(spark: SparkSession, data_dir: str, positions: DataFrame) -> DataFrame:
    """Stored payload fields (snake case) of the archived book rows at ``positions``
    (``partition, offset``).  Only those rows are shuffled -- the wide archive is never
    de-duplicated as a whole; copies of a row are identical, so one is kept after the join."""
    from shelfmark.schemas import BOOK_COLUMNS
    ev = tables.book_events(spark, data_dir)
    cols = [F.col(f"payload.{k}").alias(BOOK_COLUMNS[k]) for k in BOOK_FIELDS]
    wide = ev.select("partition", "offset", "timestamp", F.col("eventType").alias("event_type"), *cols)
    return wide.join(positions, ["partition", "offset"], "left_semi").dropDuplicates(["partition", "offset"])


def latest_book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last enriched row of every book with its catalogue data as stored."""
    latest = last_enriched(spark, data_dir).select("book_id", "partition", "offset", "event_id", "active_promos", "discount")
    payload = payloads_at(spark, data_dir, latest.select("partition", "offset")).drop("active_promos", "discount")
    return latest.join(payload, ["partition", "offset"]).select(*SNAPSHOT_COLUMNS)


def partition_local_enrichment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows whose list would differ if state were kept per topic partition and book
    (a consumer that does not repartition by book) instead of per book."""
    everywhere = F.lit(-1)
    changes = list_changes(promo_log(spark, data_dir, copies=True)).select(
        "book_id", "promo_id", "action", "value", "ord", F.explode(F.array(everywhere, "partition")).alias("scope"))
    both = stamp_books(changes, book_log(spark, data_dir, copies=True), once=True,
                       lists={"active_promos": everywhere, "local_promos": F.col("partition")})
    return both.filter(F.col("active_promos") != F.col("local_promos")).select(
        "partition", "offset", "book_id", "active_promos", "local_promos", best_discount(F.col("active_promos")).alias("discount"),
        best_discount(F.col("local_promos")).alias("local_discount"))


def incoming_discount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how often the discount and list carried by incoming book rows disagree with
    the enrichment's."""
    e = enriched_archive(spark, data_dir, book_extra={"d_in": "payload.discount",
                                                      "promos_in": "payload.activePromos"})
    incoming = F.transform(F.col("promos_in"), lambda x: F.struct(F.lower(x["id"]).alias("id"),
                                                                 x["value"].alias("value")))
    rows = e.select(utc_day(F.col("ts")).alias("day"), "discount", "d_in", "active_promos",
                    incoming.alias("incoming"))
    return rows.groupBy("day").agg(
        F.count("*").alias("enriched"),
        F.count("d_in").alias("with_incoming"),
        F.sum(F.when(F.col("d_in").isNotNull() & (F.col("d_in") != F.col("discount")), 1).otherwise(0))
         .cast("long").alias("mismatched"),
        F.sum(F.when(F.col("incoming").isNotNull() & (F.col("incoming") != F.col("active_promos")), 1)
               .otherwise(0)).cast("long").alias("list_mismatched"))


def expired_promos_still_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions stamped on a book row although the dates of the upsert that put them in the
    list say they had ended (or not yet started) at that moment.  The enrichment itself
    ignores dates."""
    rows = promo_log(spark, data_dir, extra=[F.col("payload.startDate").alias("start_date"),
                                             F.col("payload.endDate").alias("end_date")], copies=True)
    changes = list_changes(rows)
    stamped = stamp_books(changes.select("book_id", "promo_id", "action", "value", "ord", "start_date", "end_date"),
                          book_log(spark, data_dir, copies=True), carry=["start_date", "end_date"], once=True)
    listed = stamped.select("partition", "offset", "book_id", "ts", F.explode("active_promos").alias("p"))
    kind = (F.when(F.col("p.end_date") < F.col("ts"), F.lit("ended"))
             .when(F.col("p.start_date") > F.col("ts"), F.lit("not_started")))
    return (listed.withColumn("kind", kind).filter(F.col("kind").isNotNull())
                  .select("partition", "offset", "book_id", F.col("p.id").alias("promo_id"),
                          F.col("p.start_date").alias("start_date"), F.col("p.end_date").alias("end_date"), "kind"))


def _enriched_with(spark, data_dir, fields: dict) -> DataFrame:
    return enriched_archive(spark, data_dir, book_extra=fields)


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each discount value was given to book rows over the whole archive."""
    e = enriched_archive(spark, data_dir)
    g = e.groupBy("discount").agg(F.count("*").alias("events"), F.countDistinct("book_id").alias("books"))
    return g.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy()))


def enrichment_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of book rows that received a promotion, and the mean discount given."""
    e = enriched_archive(spark, data_dir)
    g = e.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("events"),
        F.sum(F.when(F.size("active_promos") > 0, 1).otherwise(0)).cast("long").alias("promoted"),
        F.avg("discount").alias("mean_discount"),
        F.avg(F.size("active_promos")).alias("mean_promos"))
    return g.select("day", "events", "promoted", (F.col("promoted") / F.col("events")).alias("coverage"),
                    "mean_discount", "mean_promos")


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount and promotion coverage of book rows per category and month."""
    e = _enriched_with(spark, data_dir, {"category": "payload.category"})
    cat = F.lower(F.trim(F.col("category")))
    g = e.groupBy(utc_month(F.col("ts")).alias("month"),
                  F.when(cat != "", cat).alias("category")).agg(
        F.count("*").alias("events"),
        F.sum(F.when(F.size("active_promos") > 0, 1).otherwise(0)).cast("long").alias("promoted"),
        F.avg("discount").alias("mean_discount"), F.max("discount").alias("max_discount"))
    return g


def discount_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: distinct books, books ever promoted, book rows and their mean discount."""
    e = _enriched_with(spark, data_dir, {"publisher": "payload.publisher"})
    return e.groupBy(F.trim(F.col("publisher")).alias("publisher")).agg(
        F.countDistinct("book_id").alias("books"),
        F.countDistinct(F.when(F.size("active_promos") > 0, F.col("book_id"))).alias("promoted_books"),
        F.count("*").alias("events"), F.avg("discount").alias("mean_discount"))


def books_never_promoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose archived book rows were all stamped with an empty list."""
    e = _enriched_with(spark, data_dir, {"title": "payload.title"})
    per_book = e.groupBy("book_id").agg(
        F.count("*").alias("events"), F.max(F.size("active_promos")).alias("_most"),
        F.max_by("title", F.col("ord")).alias("last_title"))
    history = touching(promo_log(spark, data_dir)).select("book_id").distinct() \
        .withColumn("has_promo_history", F.lit(True))
    return (per_book.filter(F.col("_most") == 0).join(history, "book_id", "left")
                    .select("book_id", "events", F.coalesce("has_promo_history", F.lit(False)).alias("has_promo_history"),
                            "last_title"))


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of the discount given (rank error
    well under 1%), with exact counts."""
    e = enriched_archive(spark, data_dir)
    q = F.percentile_approx("discount", [0.5, 0.9, 0.99], 10000)
    g = e.groupBy(utc_day(F.col("ts")).alias("day")).agg(F.count("*").alias("events"), q.alias("_q"))
    return g.select("day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# DuckDB statements of derived results, built on the independent statement above.
AUDIT_ENRICHED_BOOKS_SQL = f"""
WITH e AS ({ENRICH_BOOKS_ASOF_SQL}),
be AS (SELECT partition, "offset", min("timestamp") AS ts FROM book_events GROUP BY ALL)
SELECT e.partition, e."offset", e.event_id, e.book_id, be.ts AS record_timestamp,
       CAST(len(e.active_promos) AS INTEGER) AS promo_count, e.discount
FROM e JOIN be ON be.partition = e.partition AND be."offset" = e."offset"
"""

DISCOUNT_DISTRIBUTION_SQL = f"""
WITH e AS ({ENRICH_BOOKS_ASOF_SQL})
SELECT discount, count(*) AS events, count(DISTINCT book_id) AS books,
       count(*) / sum(count(*)) OVER () AS share
FROM e GROUP BY discount
"""

ENRICHMENT_COVERAGE_DAILY_SQL = f"""
WITH e AS ({ENRICH_BOOKS_ASOF_SQL}),
be AS (SELECT partition, "offset", min("timestamp") AS ts FROM book_events GROUP BY ALL),
d AS (SELECT CAST(be.ts AS DATE) AS day, e.* FROM e JOIN be USING (partition, "offset"))
SELECT day, count(*) AS events, count(*) FILTER (WHERE len(active_promos) > 0) AS promoted,
       (count(*) FILTER (WHERE len(active_promos) > 0)) / count(*) AS coverage,
       avg(discount) AS mean_discount, avg(len(active_promos)) AS mean_promos
FROM d GROUP BY day
"""

DISCOUNT_BY_PUBLISHER_SQL = f"""
WITH e AS ({ENRICH_BOOKS_ASOF_SQL}),
be AS (SELECT partition, "offset", min(payload.publisher) AS publisher FROM book_events GROUP BY ALL),
d AS (SELECT trim(be.publisher) AS publisher, e.* FROM e JOIN be USING (partition, "offset"))
SELECT publisher, count(DISTINCT book_id) AS books,
       count(DISTINCT book_id) FILTER (WHERE len(active_promos) > 0) AS promoted_books,
       count(*) AS events, avg(discount) AS mean_discount
FROM d GROUP BY publisher
"""
