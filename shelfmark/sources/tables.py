"""Batch readers.  Every job takes the folder of its tables as an argument."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def promo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive of the promotion topic, as stored (copies of a record included)."""
    return read_table(spark, data_dir, "promo_events", schemas.PROMO_EVENT)


def book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive of the book topic, as stored (copies of a record included)."""
    return read_table(spark, data_dir, "book_events", schemas.BOOK_EVENT)


def promo_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the promotion topic in the Kafka record shape."""
    return read_table(spark, data_dir, "promo_feed", schemas.RAW_RECORD)


def book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the book topic, with headers."""
    return read_table(spark, data_dir, "book_feed", schemas.RAW_RECORD_WITH_HEADERS)


def promo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "promo_snapshot", schemas.PROMO_SNAPSHOT)


def book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_snapshot", schemas.BOOK_SNAPSHOT)


def once_per_position(df: DataFrame) -> DataFrame:
    """An archived record may be stored twice; rows equal in (partition, offset) are copies.

    Copies agree in every column, so a ``distinct`` over the narrowed projection (which
    must keep ``partition`` and ``offset``) removes exactly them.  Narrow first: the
    de-duplicating shuffle then carries only the needed columns, and it is a hash
    aggregation with map-side combining.
    """
    return df.distinct()
