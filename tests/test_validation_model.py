"""Validation of the raw topics against a plain-Python statement of the decoding rules."""

import os

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import feeds
from tests.wire_model import reason


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_python_rules(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for name, topic in (("promo_feed", "promo"), ("book_feed", "book")):
        for r in pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist():
            why = reason(r["value"], topic)
            if why:
                expected[(r["topic"], r["partition"], r["offset"])] = why
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in feeds.validate_events(spark, d).collect()}
    diff = {k: (got.get(k), expected.get(k)) for k in set(got) | set(expected) if got.get(k) != expected.get(k)}
    assert not diff, list(diff.items())[:10]


def test_decoded_promo_values_match_python_rules(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from tests.wire_model import decoded_promo
    raw = {(r["partition"], r["offset"]): r["value"] for r in pq.read_table(os.path.join(d, "promo_feed.parquet")).to_pylist()}
    cols = ["event_id", "event_type", "occurred_at", "promo_id", "book_id", "promo_value", "start_date", "end_date",
            "payload_is_null"]
    for r in feeds.decode_promo_events(spark, d).collect():
        want = decoded_promo(raw[(r["partition"], r["offset"])])
        assert tuple(r[c] for c in cols) == want, (r["partition"], r["offset"])
