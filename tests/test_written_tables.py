"""Tables that jobs write besides their result, read back."""

import json

from shelfmark.plans import enrichment, reports
from tests.builders import raw_row, uid, write_feeds


def rows(df):
    return sorted(map(repr, df.collect()))


def test_audit_entries_are_appended_once(spark, small_dir, tmp_path):
    wanted = rows(enrichment.audit_enriched_books(spark, small_dir))
    for _ in range(2):
        enrichment.append_audit(spark, small_dir, f"{tmp_path}/audit")
        assert rows(spark.read.parquet(f"{tmp_path}/audit").drop("version")) == wanted


def test_coerced_integers_as_sent(spark, tmp_path):
    """Made-up records with integers as text, with a fraction or with an exponent."""
    book, promo = uid("8000", 1), uid("8000", 2)
    template = json.dumps({"eventType": "PROMO_ACTIVATED", "payload": {"bookId": book, "promoId": promo, "promoValue": "?"}})
    promos = [raw_row(i, template.replace('"?"', text)) for i, text in enumerate(["15.0", "1E3", '"15"', "15", "2.50"])]
    entries = ", ".join(f'{{"id": "{promo}", "value": {v}}}' for v in ("7", "7.0", "null", '"8"', "1e1"))
    books = [raw_row(9, f'{{"payload": {{"bookId": "{book}", "description": "\\"pageCount\\": 3.5", "pageCount": 12.0, "discount": "4", '
                        f'"activePromos": [{entries}]}}}}')]
    got = reports.value_coercions(spark, write_feeds(str(tmp_path), promos, books)).collect()
    assert sorted((r.offset, r.field, r.sent, r.decoded) for r in got) == [
        (0, "payload.promoValue", "15.0", 15), (1, "payload.promoValue", "1E3", 1000), (2, "payload.promoValue", '"15"', 15),
        (4, "payload.promoValue", "2.50", 2), (9, "payload.activePromos.value", '"8"', 8), (9, "payload.activePromos.value", "1e1", 10),
        (9, "payload.activePromos.value", "7.0", 7), (9, "payload.discount", '"4"', 4), (9, "payload.pageCount", "12.0", 12)]
