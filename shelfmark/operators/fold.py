"""Folding a promotion changelog into the active-promo store (one ordered list per book).

The list of a book holds every promotion whose last change is an upsert, in the
order of those upserts.  So the fold is an aggregation -- ``max_by`` per
(book, promo), combined map-side -- followed by one ``collect_list`` per book,
never a replay of the log in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.promo_lists import empty_list, ordered_promos
from shelfmark.operators.changelog import UPSERT


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change per (book, promo): ``book_id, promo_id, action, value, ord`` and extras."""
    extra = [c for c in changes.columns if c not in ("book_id", "promo_id")]
    latest = changes.groupBy("book_id", "promo_id").agg(
        F.max_by(F.struct(*extra), F.col("ord")).alias("_last"))
    return latest.select("book_id", "promo_id", "_last.*")


def live_lists(changes: DataFrame) -> DataFrame:
    """``book_id, promos`` for books with at least one live promotion."""
    live = last_changes(changes.select("book_id", "promo_id", "action", "value", "ord")) \
        .filter(F.col("action") == UPSERT)
    return live.groupBy("book_id").agg(
        ordered_promos(F.collect_list(F.struct("ord", F.col("promo_id").alias("id"), "value"))).alias("promos"))


def fold_store(changes: DataFrame, books: DataFrame) -> DataFrame:
    """One row per book of ``books`` (distinct ``book_id``), with its final ``promos`` (maybe empty)."""
    lists = live_lists(changes)
    return (books.join(lists, "book_id", "left")
                 .withColumn("promos", F.coalesce(F.col("promos"), empty_list())))
