"""Exact de-duplication of documents that holds when one text has a third of all rows.

A Misra-Gries sketch finds the digests that may be frequent.  Their exact groups are counted,
which combines within each task, and broadcast: rows of frequent texts are settled where they are
read.  Only the other digests, whose groups are small, are shuffled.  All steps are DataFrame
functions.

Texts are equal when identical; a null text counts as empty.  Of equal texts the row with the
largest ``doc_id`` stays (a null id only if the group has no other).  Rows repeated with the same
id and text all count in ``group_size`` and are all marked as kept; ``drop_duplicates`` leaves one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

#: The sketch is kept in this many parts by digest, so that its merging is shared among tasks.
PARTS = 64
#: Per part: counters of the sketch, and the most digests taken from it.  A digest with over
#: 3.5 / COUNTERS of a part's rows is surely found.  PARTS * WINNERS rows (300 kB) are broadcast.
COUNTERS, WINNERS = 512, 50


def digest_of(docs: DataFrame) -> Column:
    return F.sha2(F.coalesce(docs["text"], F.lit("")), 256)


def frequent(rows: DataFrame, column: str) -> DataFrame:
    """Values of a text column that may be frequent: ``column``, at most ``PARTS * WINNERS`` rows."""
    part = F.pmod(F.xxhash64(column), F.lit(PARTS)).alias("part")
    found = rows.groupBy(part).agg(F.expr(f"approx_top_k({column}, {WINNERS}, {COUNTERS})").alias("top"))
    return found.select(F.explode("top").alias("top")).filter("top.count > 1").select(F.col("top.item").alias(column))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = materialize(docs.select("doc_id", digest_of(docs).alias("text_sha256")))
    group = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    candidates = F.broadcast(frequent(rows, "text_sha256"))
    winners = materialize(rows.join(candidates, "text_sha256", "left_semi").groupBy("text_sha256").agg(*group))
    settled = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(winners), "text_sha256", "left_anti")
              .select("text_sha256", "doc_id", F.max("doc_id").over(same).alias("keep_id"),
                      F.count("*").over(same).alias("group_size")))
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one of rows repeated as a whole."""
    groups = materialize(duplicate_groups(docs).filter("kept").select("keep_id", "text_sha256")
                         .groupBy("keep_id", "text_sha256").agg(F.count("*").alias("copies")))

    def of(wanted: DataFrame) -> DataFrame:
        return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["keep_id"])
                         & (digest_of(docs) == wanted["text_sha256"]), "left_semi")

    once = of(groups.filter("copies = 1"))
    repeated = of(groups.filter("copies > 1"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


#: The same groups for DuckDB over a view ``documents``.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
