"""Building blocks over the typed archives shared by many jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.promo_lists import best_discount
from shelfmark.operators.asof import stamp_books
from shelfmark.operators.changelog import book_rows, list_changes, promo_rows
from shelfmark.operators.snapshot import parse_snapshot, seed_changes
from shelfmark.sources import tables


def promo_log(spark: SparkSession, data_dir: str, extra: list | None = None, copies: bool = False) -> DataFrame:
    """Classified promo rows of the archive, one per topic position; with ``copies``, as often as they are stored."""
    cols = ["eventType", "payload", "partition", "offset", "timestamp"]
    events = tables.promo_events(spark, data_dir).select(*cols)
    return promo_rows(events if copies else tables.once_per_position(events), extra)


def book_log(spark: SparkSession, data_dir: str, extra: dict | None = None, copies: bool = False) -> DataFrame:
    """Book rows of the archive with a book id, one per topic position; with ``copies``, as often as they are stored.

    ``extra`` maps output names to further columns to carry (``{"title": "payload.title"}``).
    """
    extra = extra or {}
    events = tables.book_events(spark, data_dir)
    narrow = events.select("eventId", F.struct(F.col("payload.bookId").alias("bookId")).alias("payload"),
                           "partition", "offset", "timestamp",
                           *[F.col(c).alias(n) for n, c in extra.items()])
    return book_rows(narrow if copies else tables.once_per_position(narrow), list(extra))


def enriched_archive(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
                     book_extra: dict | None = None) -> DataFrame:
    """Archive book rows stamped with ``active_promos`` and ``discount``.

    ``changes`` defaults to the archive's own promotion changes starting from empty lists.  Copies of
    archived records are left to the as-of join, which needs no shuffle of its own to remove them.
    """
    if changes is None:
        changes = list_changes(promo_log(spark, data_dir, copies=True))
    books = book_log(spark, data_dir, book_extra, copies=True)
    stamped = stamp_books(changes.select("book_id", "promo_id", "action", "value", "ord"), books, once=True)
    return stamped.withColumn("discount", best_discount(F.col("active_promos")))


def last_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row of :func:`enriched_archive` that is the last of its book in log order.

    These rows are picked by their places, so that no lists are sorted or compared for it.
    """
    last = book_log(spark, data_dir).groupBy("book_id").agg(F.max("ord").alias("ord"))
    return enriched_archive(spark, data_dir).join(last, ["book_id", "ord"], "left_semi")


def snapshot(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The stored active-promo snapshot, decoded: ``book_id, promos, promo_count, taken_at``.

    Undecodable entries fail the job when ``strict``; otherwise they are set aside.
    """
    parsed = parse_snapshot(tables.promo_snapshot(spark, data_dir))
    if strict:
        message = F.concat(F.lit("undecodable snapshot entry for book "), F.coalesce("book_id", F.lit("null")))
        return parsed.withColumn("promos", F.when(F.col("valid"), F.col("promos")).otherwise(F.raise_error(message)))
    return parsed.filter("valid")


def seeded_changes(spark: SparkSession, data_dir: str, rows: DataFrame | None = None, copies: bool = False) -> DataFrame:
    """Snapshot entries followed by the archive's list changes (or ``rows``' list changes), with ``copies`` as stored."""
    if rows is None:
        rows = promo_log(spark, data_dir, copies=copies)
    cols = ["book_id", "promo_id", "event_type", "action", "value", "ts", "partition", "offset", "ord"]
    return seed_changes(snapshot(spark, data_dir)).select(*cols).unionByName(list_changes(rows).select(*cols))


def latest_book_rows(spark: SparkSession, data_dir: str, fields: list[str], books: DataFrame) -> DataFrame:
    """Per book of ``books``, ``fields`` of its latest archived book row in log order (by aggregation)."""
    books = book_log(spark, data_dir, {f: f"payload.{f}" for f in fields}).join(books, "book_id", "left_semi")
    latest = books.groupBy("book_id").agg(F.max_by(F.struct(*fields), F.col("ord")).alias("_l"))
    return latest.select("book_id", *[F.col(f"_l.{f}").alias(f) for f in fields])
