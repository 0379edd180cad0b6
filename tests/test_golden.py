"""The hand-derived golden sequence of the store rules."""

from shelfmark.plans import enrichment
from tests.builders import book_row, promo_row, uid, write_archive

B1, B2, B3, B4 = (uid("b000", i) for i in range(1, 5))
P1, P2, P3, P9 = (uid("a000", i) for i in (1, 2, 3, 9))


def golden_log():
    p, b = promo_row, book_row
    promos = [p(2, "PROMO_ACTIVATED", B1, P1, 10), p(3, "PROMO_ACTIVATED", B1, P2, 25),
              p(5, "PROMO_UPDATED", B1, P1, 30), p(7, "PROMO_UPDATED", B1, P1, 5),
              p(9, "PROMO_CREATED", B1, P2, 90), p(10, "promo_ended", B1, P2),
              p(12, "PROMO_ENDED", B1, P2), p(13, "PROMO_DELETED", B1, P9), p(15, "PROMO_DELETED", B1, P1),
              p(17, "PROMO_UPDATED", B1, P2, 40), p(18, "PROMO_ACTIVATED", B2.upper(), P2, -5),
              p(19, "PROMO_ACTIVATED", B2, P3, -2), p(22, "PROMO_ACTIVATED", B2, P2, -5),
              p(24, "PROMO_CREATED", B3, P1, 50)]
    books = [b(1, B1), b(4, B1), b(6, B1), b(8, B1), b(11, B1), b(14, B1), b(16, B1), b(20, B1),
             b(21, B2), b(23, B2), b(25, B4)]
    return promos, books


EXPECTED = {
    1: ([], 0), 4: ([(P1, 10), (P2, 25)], 25), 6: ([(P2, 25), (P1, 30)], 30), 8: ([(P2, 25), (P1, 5)], 25),
    11: ([(P2, 25), (P1, 5)], 25), 14: ([(P1, 5)], 5), 16: ([], 0), 20: ([(P2, 40)], 40),
    21: ([(P2, -5), (P3, -2)], -2), 23: ([(P3, -2), (P2, -5)], -2), 25: ([], 0),
}


def _lst(promos):
    return [(x["id"], x["value"]) for x in promos]


def test_golden_enrichment(spark, tmp_path):
    d = write_archive(str(tmp_path), *golden_log())
    rows = {r["offset"]: r for r in enrichment.enrich_books_asof(spark, d).collect()}
    assert {k: (_lst(r["active_promos"]), r["discount"]) for k, r in rows.items()} == EXPECTED


def test_equal_timestamps_promo_before_book(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2025, 10, 2, tzinfo=dt.timezone.utc)
    promos = [promo_row(5, "PROMO_ACTIVATED", B1, P1, 7, ts=t)]
    books = [book_row(1, B1, ts=t), book_row(2, B1, ts=t - dt.timedelta(microseconds=1))]
    d = write_archive(str(tmp_path), promos, books)
    rows = {r["offset"]: _lst(r["active_promos"]) for r in enrichment.enrich_books_asof(spark, d).collect()}
    assert rows == {1: [(P1, 7)], 2: []}


def test_copies_of_a_record_count_once_and_resends_count_again(spark, tmp_path):
    promos = [promo_row(2, "PROMO_ACTIVATED", B1, P1, 10)]
    books = [book_row(3, B1), book_row(3, B1), dict(book_row(4, B1), eventId=uid("9000", 3))]
    d = write_archive(str(tmp_path), promos, books)
    rows = enrichment.enrich_books_asof(spark, d).collect()
    assert sorted(r["offset"] for r in rows) == [3, 4]
