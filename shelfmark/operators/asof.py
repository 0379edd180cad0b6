"""Point-in-time (as-of) enrichment of book rows with the promotion lists of their book.

Each book row gets the list that the promotion changes before it (in log order)
leave for its book.  An ordinary as-of join returns one earlier row; here every
promotion version whose interval contains the book row belongs to the answer:

1. Number the book rows of each book (``i = 0, 1, ...``) and give every change
   the count ``n`` of book rows of its book before it.
2. The next change of the same book and promotion ends a version, so an upsert covers
   book rows ``n .. end - 1``, where ``end`` is the ``n`` of that change or the book's total.
3. Cut the book rows of each book into blocks, and collect the versions that cover
   any row of a block, sorted by the upsert's position in its book's log.  The longer
   the versions of a book last, the longer its blocks are, so a version is in a few only.
4. Join each row to the versions of its block and keep those that cover it.

Lists are long where a book has many promotions, and a book with many promotions
also has many rows.  So a list is only put together where its row already is: what
is shuffled are rows, and versions once per block.  A job that stores its result can store
these two tables (:func:`book_blocks`) and put the lists together on reading (:func:`with_lists`).

The numbering uses :func:`shelfmark.operators.sequence.running_count`, which
splits hot books over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.operators.changelog import UPSERT
from shelfmark.operators.sequence import running_count
from shelfmark.session import materialize

# Rows of one book, at least, that share the versions they are stamped from.  Longer blocks shuffle
# fewer versions, shorter ones have fewer versions to look through for each row.
EXPANSION_BLOCK = 128
# Blocks that a version lasts for, on average, in books where that makes blocks longer.
BLOCKS_PER_VERSION = 4


def stamp_books(changes: DataFrame, books: DataFrame, carry: list[str] | None = None,
                lists: dict[str, Column] | None = None, once: bool = False) -> DataFrame:
    """Stamp every row of ``books`` with ``active_promos``.

    ``changes``: ``book_id, promo_id, action ('upsert'|'remove'), value, ord`` -- only
    rows that can change a list.  ``books``: ``book_id, ord`` plus any columns to
    carry.  ``ord`` must be a total order shared by both inputs (a book row with the same
    ``ord`` as a change counts as after it).  Returns the columns of ``books`` plus
    ``active_promos`` (ordered by most recent upsert).  ``carry`` names further columns of
    ``changes`` to keep in every list entry, after ``id`` and ``value``.

    To stamp several lists at once, give every change an integer ``scope``, and in ``lists`` the scope
    of each list by its name, as an expression over ``books``.  A change counts only within its scope.

    With ``once``, both inputs may hold copies of a row, as archives do; each row counts, and comes out, once.
    """
    rows, versions = book_blocks(changes, books, carry, scoped=lists is not None, once=once)
    return with_lists(rows, versions, lists)


def book_blocks(changes: DataFrame, books: DataFrame, carry: list[str] | None = None,
                scoped: bool = False, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of ``books`` by blocks, and the promotion versions of each block, for :func:`with_lists`.

    Takes what :func:`stamp_books` takes; ``scoped`` tells that changes have a ``scope``.  Both tables grow
    with the rows of ``changes`` and ``books``, not with the length of the lists.
    """
    carry = carry or []
    if not scoped:
        changes = changes.withColumn("scope", F.lit(0))
    carry_struct = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(0).alias("_none"))
    carried = [c for c in books.columns if c != "book_id"]
    row_type = "struct<" + ",".join(f"`{c}`:{books.schema[c].dataType.simpleString()}" for c in carried) + ">"
    promo_side = changes.select(
        "book_id", "ord", F.lit(False).alias("_is_book"),
        "promo_id", "scope", "action", "value", F.lit(None).cast(row_type).alias("_row"),
        carry_struct.alias("_carry"))
    book_side = books.select(
        "book_id", "ord", F.lit(True).alias("_is_book"),
        F.lit(None).cast("string").alias("promo_id"), F.lit(None).cast("int").alias("scope"), F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("int").alias("value"), F.struct(*carried).alias("_row"),
        F.lit(None).cast(changes.select(carry_struct.alias("c")).schema["c"].dataType).alias("_carry"))
    # At equal ``ord`` a change comes before a probe placed right after it.  ``_n``: book rows
    # of the book before the row; ``_pos``: rows of the book before it.
    counted = materialize(running_count(
        promo_side.unionByName(book_side), ["book_id"], [F.col("ord"), F.col("_is_book")], "_n", weight=F.col("_is_book"),
        total="_books", also={"_pos": None}, once=once).drop("ord"))

    # An entry without an id, as a snapshot may hold, is never replaced or removed.
    following = F.lead("_n").over(Window.partitionBy("book_id", "promo_id", "scope").orderBy("_pos"))
    entry = F.struct(F.col("promo_id").alias("id"), "value", *[F.col("_carry")[c].alias(c) for c in carry])
    spans = materialize(counted.filter(~F.col("_is_book"))
                        .select("book_id", "promo_id", "scope", "action", "value", "_n", "_books", "_pos", "_carry", following.alias("_next"))
                        .withColumn("_end", F.when(F.col("promo_id").isNotNull() & F.col("_next").isNotNull(), F.col("_next"))
                                             .otherwise(F.col("_books")))
                        .filter((F.col("action") == UPSERT) & (F.col("_end") > F.col("_n")))
                        .select("book_id", F.struct("_pos", "_n", "_end", "scope", entry.alias("entry")).alias("_version")))
    # Only books with many rows have longer blocks, so this table is small.
    lasting = F.avg(F.col("_version._end") - F.col("_version._n"))
    lengths = F.broadcast(spans.groupBy("book_id").agg(F.floor(lasting / F.lit(BLOCKS_PER_VERSION)).alias("_length"))
                               .filter(F.col("_length") > EXPANSION_BLOCK))

    def block(i: Column) -> Column:
        return F.floor(i / F.coalesce("_length", F.lit(EXPANSION_BLOCK)))

    rows = (counted.filter("_is_book").join(lengths, "book_id", "left")
                   .select("book_id", block(F.col("_n")).alias("_block"), F.col("_n").alias("_i"), "_row"))
    blocks = F.sequence(block(F.col("_version._n")), block(F.col("_version._end") - 1))
    versions = (spans.join(lengths, "book_id", "left").select("book_id", F.explode(blocks).alias("_block"), "_version")
                     .groupBy("book_id", "_block").agg(F.sort_array(F.collect_list("_version")).alias("_versions")))
    return rows, versions


def with_lists(rows: DataFrame, versions: DataFrame, lists: dict[str, Column] | None = None) -> DataFrame:
    """Put the promotion lists of :func:`stamp_books` together from the tables of :func:`book_blocks`.

    Tables of several runs can be read together if both have the number of the run as ``batch``.
    """
    run = [c for c in ("batch",) if c in versions.columns]
    stamped = rows.join(versions, [*run, "book_id", "_block"], "left").select("book_id", "_row.*", "_i", "_versions")
    none = F.array().cast(ArrayType(versions.schema["_versions"].dataType.elementType["entry"].dataType))

    def active(scope: Column) -> Column:
        covers = F.filter("_versions", lambda v: (v["_n"] <= F.col("_i")) & (v["_end"] > F.col("_i")) & (v["scope"] == scope))
        return F.coalesce(covers["entry"], none)

    lists = lists or {"active_promos": F.lit(0)}
    return stamped.select("book_id", *rows.schema["_row"].dataType.names, *[active(scope).alias(name) for name, scope in lists.items()])
