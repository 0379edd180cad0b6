"""Scalar column helpers: canonical ids, UTC calendar fields and the log order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

PROMO_KIND = 0   # promo records sort before book records at equal timestamps
BOOK_KIND = 1

LOG_STAGE = 1    # rows of the logs
SEED_STAGE = 0   # entries of a starting snapshot, before every log row

MICROS_PER_DAY = 86_400_000_000


def canonical_id(c) -> Column:
    """Ids compare without case; the canonical form is lower case."""
    return F.lower(c)


def is_uuid(c) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    return F.trunc(utc_day(ts), "month")


def utc_day_start(day) -> Column:
    """Start of a UTC date as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def log_order(ts, kind, partition, offset, stage=LOG_STAGE) -> Column:
    """Total order of the logs: record timestamp, promo before book, partition, offset.

    ``stage`` puts the entries of a starting snapshot before every log row.
    """
    return F.struct(
        F.lit(stage).cast("int").alias("stage"),
        ts.alias("ts"),
        (F.lit(kind) if isinstance(kind, int) else kind).cast("int").alias("kind"),
        partition.cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
    )
