"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read
again as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.round_trip(docs, byte_bpe.read_ranks(), keep_ids=True)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
