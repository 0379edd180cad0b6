"""Jobs that start from the stored snapshot, against the sequential model."""

import json
import os

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import enrichment
from tests.model import read_rows


def _seeds(d):
    seeds = {}
    for r in pq.read_table(os.path.join(d, "promo_snapshot.parquet")).to_pylist():
        lst = json.loads(r["promos_json"]) if r["promos_json"] is not None else []
        seeds[r["book_id"].lower()] = [((e["id"] or "").lower() or None, e["value"]) for e in lst]
    return seeds


def _lst(promos):
    return [(p["id"], p["value"]) for p in promos]


@pytest.mark.parametrize("start, end", [("2025-11-01", "2025-11-08"), ("2025-09-25", "2025-10-03")])
def test_backfill_window_equals_full_rows(spark, small_dir, start, end):
    import datetime as dt
    start, end = (dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) for day in (start, end))
    full = {(r["partition"], r["offset"]): (r["book_id"], _lst(r["active_promos"]), r["discount"])
            for r in enrichment.enrich_archive_from_snapshot(spark, small_dir).collect()}
    books = {(r["partition"], r["offset"]): r["timestamp"]
             for r in read_rows(os.path.join(small_dir, "book_events.parquet"))}
    inside = {k: v for k, v in full.items() if start <= books[k] < end}
    got = {(r["partition"], r["offset"]): (r["book_id"], _lst(r["active_promos"]), r["discount"])
           for r in enrichment.backfill_enrichment_window(spark, small_dir, start, end).collect()}
    assert inside and got == inside


def test_backfill_overwrites_only_its_window(spark, small_dir, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    table = str(tmp_path / "enriched")
    day = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)
    full = enrichment.backfill_enrichment_window(spark, small_dir, day, day + dt.timedelta(days=30), with_day=True)
    full.withColumn("discount", F.lit(-999)).write.partitionBy("day").parquet(table)
    start, end = day + dt.timedelta(hours=126), day + dt.timedelta(hours=450)
    window = enrichment.backfill_enrichment_window(spark, small_dir, start, end, with_day=True)
    enrichment.overwrite_window(window, table, start, end)
    rows = spark.read.parquet(table).collect()
    inside = {(r["partition"], r["offset"]) for r in window.collect()}
    assert 0 < len(inside) < len(rows) == full.count()
    assert all((r["discount"] != -999) == ((r["partition"], r["offset"]) in inside) for r in rows)


def test_strict_validation_fails(spark, small_dir):
    import pytest
    from shelfmark.plans import feeds
    with pytest.raises(Exception):
        feeds.validate_events(spark, small_dir, strict=True).collect()
