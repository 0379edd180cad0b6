"""The filter audit against an independent statement in SQL."""

import duckdb

from shelfmark.llm import filter_audit


def rows(result):
    return sorted(map(tuple, result))


def by_sql(**tables):
    con = duckdb.connect()
    for name, source in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    return rows(con.sql(filter_audit.FILTER_INTERACTIONS_SQL).fetchall())


def test_audit_equals_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        wanted = by_sql(documents=f"'{folder}/documents.parquet'", labels=f"'{folder}/labels.parquet'")
        assert rows(filter_audit.filter_interactions(spark, folder).collect()) == wanted


def test_copies_null_ids_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1, None), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {(r.part, r.fails): (r.documents, r.good, r.toxic) for r in filter_audit.failure_counts(odd_docs, labels).collect()}
    # The texts of ids 1 and 2 are both empty; ids 5 (twice) and 6 share a text.
    assert sum(n for n, _, _ in counts.values()) == odd_docs.count()
    assert sum(n for (_, fails), (n, _, _) in counts.items() if "E" in fails) == 2
    assert sum(good for _, good, _ in counts.values()) == sum(toxic for _, _, toxic in counts.values()) == 2
    assert filter_audit.audit(filter_audit.failure_counts(no_docs, labels)).count() == 0
