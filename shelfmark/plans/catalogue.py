"""The catalogue as it stands now: one row per book, after snapshots, archives and new feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import canonical_id
from shelfmark.functions.promo_lists import best_discount_or_null, empty_list
from shelfmark.operators.fold import live_lists
from shelfmark.plans.archive import book_log
from shelfmark.plans.enrichment import payloads_at
from shelfmark.plans.feeds import continued_changes, decoded_book_feed, decoded_promo_feed, quarantine
from shelfmark.schemas import BOOK_COLUMNS
from shelfmark.session import job_folder, materialize
from shelfmark.sources import tables
from shelfmark.sources.versions import read_version, write_version

#: Catalogue data of a book event: its payload without the id and what the promotions decide.
FIELDS = {k: c for k, c in BOOK_COLUMNS.items() if c not in ("book_id", "active_promos", "discount")}
COLUMNS = ["book_id", *[c for c in BOOK_COLUMNS.values() if c != "book_id"], "last_event_at"]


def latest_events(spark: SparkSession, data_dir: str, feed: DataFrame) -> DataFrame:
    """``book_id``, catalogue data and ``last_event_at`` of every book's latest event.

    ``feed`` is the decoded book feed.  Latest events are found by their places alone; only their own payloads
    are then read.  The book snapshot counts for books without a later event.
    """
    accepted = feed.filter("reason IS NULL")
    new = accepted.select("book_id", "timestamp", "partition", "offset").join(
        tables.book_events(spark, data_dir).select("partition", "offset"), ["partition", "offset"], "left_anti")
    place = F.struct("ts", "partition", "offset", "in_feed")
    places = (book_log(spark, data_dir).select("book_id", "ts", "partition", "offset", F.lit(False).alias("in_feed"))
              .unionByName(new.select("book_id", F.col("timestamp").alias("ts"), "partition", "offset", F.lit(True).alias("in_feed"))))
    last = materialize(places.groupBy("book_id").agg(F.max(place).alias("last")).select("book_id", "last.*"))

    at = ["partition", "offset"]
    archived, fresh = (last.filter(F.col("in_feed") == in_feed).select("book_id", *at, F.col("ts").alias("last_event_at"))
                       for in_feed in (False, True))
    columns = ["book_id", *FIELDS.values(), "last_event_at"]
    found = (payloads_at(spark, data_dir, archived.select(*at)).join(archived, at).select(*columns)
             .unionByName(accepted.drop("book_id").join(fresh, at).select(*columns)))

    before = tables.book_snapshot(spark, data_dir).select(canonical_id("book_id").alias("book_id"), F.col("book_id").alias("as_stored"), "payload")
    before = before.join(last, "book_id", "left_anti").groupBy("book_id").agg(F.min_by(F.struct("payload"), "as_stored").alias("first"))
    return found.unionByName(before.select("book_id", *[F.col(f"first.payload.{k}").alias(c) for k, c in FIELDS.items()],
                                           F.lit(None).cast("timestamp").alias("last_event_at")))


def current_catalogue(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every book's latest catalogue data with the promotions and the best discount that hold now.

    Promotions that changed after a book's latest event count.  A list with a null value gives a null discount.
    Below ``out`` (by default a new folder of this run) the table ``catalogue`` is replaced as a whole, and so is
    ``quarantine``, the feed records that cannot be accepted, with their reason.
    """
    out = out or job_folder(spark, "catalogue")
    promo, book = decoded_promo_feed(spark, data_dir), decoded_book_feed(spark, data_dir)
    write_version(quarantine(promo, book), f"{out}/quarantine")
    lists = live_lists(continued_changes(spark, data_dir, promo))
    promos = F.coalesce("promos", empty_list())
    books = latest_events(spark, data_dir, book).join(lists, "book_id", "left").withColumn("active_promos", promos)
    write_version(books.withColumn("discount", best_discount_or_null(F.col("active_promos"))).select(*COLUMNS), f"{out}/catalogue")
    return read_version(spark, f"{out}/catalogue")
