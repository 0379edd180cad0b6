"""How quality filters of a corpus overlap, and what each removes in every order of applying them.

Five filters look at whole texts (null counts as empty; a word is a run without white space):

A  fewer than 50 words
B  fewer than 65 distinct words in 100
C  more than 5 capitals A-Z in 100 characters
D  one of the characters # $ % & * |
E  the text of a document with a smaller ``doc_id``

A to D are decided where a text is read.  For E, texts whose hash occurs more than once are joined
with the first document of each text (left semi join on hash, exact text and smaller id).  The ids
that fail E are then united with the other failures, and only the counts of each combination of
failures go on: their number does not grow with the corpus, so all 120 orders are cheap.

Every row counts as a document, repeated ones too.  A null ``doc_id`` is neither smaller nor larger
than another, so it never fails E; a null ``source`` counts as an empty one.  An empty table gives no
rows.  Documents without a label are neither good nor toxic; of repeated labels any 1 counts.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
FEWEST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 50, 65, 5


def own_failures(text: Column, words: Column) -> Column:
    """Letters of the filters A to D that a text fails; ``words`` is the array of its words."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]", ""))
    return F.concat_ws(
        "", F.when(F.size(words) < FEWEST_WORDS, "A"),
        F.when(100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * F.size(words), "B"),
        F.when(100 * capitals > CAPITAL_PERCENT * F.length(text), "C"),
        F.when(text.rlike("[#$%&*|]"), "D"))


def later_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``doc_id, part, hash`` of the documents whose text a document with a smaller id has.

    ``docs`` has ``doc_id, part, hash, text``; only texts with one of the ``hashes`` are compared.
    """
    # The texts are shuffled once whatever the number of hashes, so the work grows evenly.
    texts = materialize(docs.join(hashes.hint("merge"), "hash", "left_semi"))
    # Written, so that the join reads plain shuffles and adaptive execution can split a frequent text.
    first = materialize(texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1"))
    same = (texts["hash"] == first["hash"]) & (texts["text"] == first["text"]) & (first["first_id"] < texts["doc_id"])
    return texts.join(first, same, "left_semi").select("doc_id", "part", "hash")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, documents, good, toxic``: documents of each source by the filters they fail."""
    text = F.coalesce(docs["text"], F.lit(""))
    texts = docs.select("doc_id", F.coalesce(docs["source"], F.lit("")).alias("part"), F.xxhash64(text).alias("hash"),
                        text.alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    own = materialize(texts.select("doc_id", "part", "hash", "text", words.alias("words"))
                      .select("doc_id", "part", "hash", own_failures(F.col("text"), F.col("words")).alias("own")))
    repeated = own.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    copies = later_copies(texts, repeated)
    failed = own.select("doc_id", "part", "hash", "own", F.lit(None).cast("string").alias("copy"), F.lit(1).alias("n")).unionByName(
        copies.select("doc_id", "part", "hash", F.lit(None).cast("string").alias("own"), F.lit("E").alias("copy"), F.lit(0).alias("n")))
    # Rows with the same id, source and text fail the same filters.
    found = failed.groupBy("doc_id", "part", "hash").agg(
        F.concat_ws("", F.max("own"), F.max("copy")).alias("fails"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    return found.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic"))


def audit(counts: DataFrame) -> DataFrame:
    """What every filter does in every order: one row per ``part, filter_order, step``.

    ``shapley`` is the filter's removals summed over all orders: a document that fails k filters is
    removed by each of them in one order of k.
    """
    steps = (counts.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("earlier", F.expr("substring(filter_order, 1, step - 1)"))
             .withColumn("gone", F.expr("translate(fails, earlier, '') <> fails"))
             .withColumn("fails_here", F.expr("contains(fails, filter)")))

    def total(condition: str, value: str = "documents") -> Column:
        return F.sum(F.when(F.expr(condition), F.expr(value)).otherwise(0)).cast("long")

    removed = "fails_here AND NOT gone"
    return steps.groupBy("part", "filter_order", "step").agg(
        total("NOT fails_here AND NOT gone").alias("kept"), total(removed).alias("removed"),
        total("fails_here AND gone").alias("redundant"), total("fails = filter").alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        total("fails_here", f"documents * {len(ORDERS)} div length(fails)").alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source, with their quality and toxicity labels."""
    return audit(failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


#: The same audit for DuckDB over views ``documents`` and ``labels``.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w FROM texts),
failed AS (
  SELECT doc_id, part, [
    len(w) < 50, 100 * len(list_distinct(w)) < 65 * len(w),
    100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text), regexp_matches(text, '[#$%&*|]'),
    coalesce(min(doc_id) OVER (PARTITION BY text) < doc_id, false)] AS f
  FROM words),
marks AS (SELECT doc_id, max(quality = 1) AS good, max(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
docs AS (SELECT f.*, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic FROM failed f LEFT JOIN marks USING (doc_id)),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS k),
orders AS (SELECT [a.k, b.k, c.k, d.k, e.k] AS o FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.k, b.k, c.k, d.k, e.k])) = 5),
runs AS (SELECT docs.*, o, list_position(list_transform(o, lambda k: f[k]), true) AS place FROM docs, orders),
steps AS (SELECT *, s.k AS step, f[o[s.k]] AS here FROM runs, letters s),
counted AS (
  SELECT part, o, step, count(*) FILTER (WHERE place IS NULL OR place > step) AS kept, count(*) FILTER (WHERE place = step) AS removed,
         count(*) FILTER (WHERE here AND place < step) AS redundant,
         count(*) FILTER (WHERE here AND len(list_filter(f, lambda x: x)) = 1) AS unique_fails,
         count(*) FILTER (WHERE place = step AND good) AS good_lost, count(*) FILTER (WHERE place = step AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT part, array_to_string(list_transform(o, lambda k: substring('ABCDE', k, 1)), '') AS filter_order, step,
       kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, o[step])::BIGINT AS shapley
FROM counted
"""
