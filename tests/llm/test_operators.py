"""Corpus operators against brute force, other libraries and exact round trips."""

import base64
import os
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa

from shelfmark.llm import (attention_lm, byte_bpe, decontamination, exact_dedup, html_extraction, language_id, license_scan,
                           near_dedup, passage_dedup, shingles, token_files)
from shelfmark.llm.runs import text_bytes


def text(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_byte_bpe_equals_the_library_and_decodes():
    import tiktoken

    raw = byte_bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["\0", "a", "aa", "b", "\n", " ", "  ", "'s", "é", "日", "　", "\x85", "7", "the", "!", "😀", ". "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + ["", None, "a" * 5000]
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    coder = byte_bpe.codec(raw)
    ids, at = coder.encode(data, offsets)
    decoded, ends = coder.decode(ids, at)
    for k, wanted in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == library.encode_ordinary(wanted or "")
        assert decoded[ends[k]:ends[k + 1]].tobytes() == (wanted or "").encode()


def test_exact_groups_equal_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    got = exact_dedup.duplicate_documents(spark, odd_dir).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, con.sql(exact_dedup.DUPLICATE_DOCUMENTS_SQL).fetchall()))


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(1)
    first = text(rng, 200).split()
    near = first[:100] + ["changed"] + first[101:]
    rows = [(1, " ".join(first)), (2, " ".join(near)), (3, text(rng, 200)), (4, " ".join(first[:100]) + " " + text(rng, 100))]
    got = {r.doc_id: r.class_id for r in near_dedup.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_benchmark_items_and_their_places(spark):
    rng = random.Random(2)
    item, clean = text(rng, 40), text(rng, 300)
    edited = " ".join(["other", *item.split()[1:]])
    docs = spark.createDataFrame([(1, f"é {clean} {item} end"), (2, clean), (3, f"{edited} {clean}")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()}
    assert set(found) == {1, 3}
    assert f"é {clean} {item} end"[found[1].start:found[1].end] == item


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(4)
    passage = ". ".join(text(rng, 12) for _ in range(5)) + "."
    rows = [(1, f"Start one. {passage} End one."), (2, f"Start two. {passage} End two.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    (left,) = passage_dedup.without(docs, passage_dedup.repeated_passages(docs)).collect()
    assert left.doc_id == 2 and left.text == "Start two. End two."
    assert rows[1][1][left.removed[0].start:left.removed[0].end].strip() == passage


def test_short_repeated_lines_go_and_short_sentences_stay(spark):
    rows = [(1, "Subscribe to our letter. It is free.\nOne text. See you soon.\n"),
            (2, "Another text. See you soon.\nSubscribe to our letter. It is free.\nThe end."), (3, "It is free.\nThe end.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in passage_dedup.without(docs, passage_dedup.repeated_passages(docs)).collect()}
    assert left == {2: "Another text. See you soon.\nThe end.", 3: "It is free.\n"}


def test_words_of_scripts_without_spaces():
    texts = ["日本語、テスト。ab “cd” é€f", "ไทย x", "語", "語a語", None, "𠀀😀b\u3000c…"]
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    hashes, starts, ends, at = shingles.words(data, offsets)
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
    assert [found[a:b] for a, b in zip(at, at[1:], strict=False)] == [
        [*"日本語テスト", "ab", "cd", "é€f"], [*"ไทย", "x"], ["語"], ["語", "a", "語"], [], ["𠀀", "😀b", "c"]]
    assert hashes[2] == hashes[at[2]]


def test_repeated_passages_and_items_within_chinese_lines(spark):
    rng = random.Random(5)
    one, two, three, four = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40)) + "。" for _ in range(4))
    docs = spark.createDataFrame([(1, one + two), (2, three + two + four)], "doc_id long, text string")
    (left,) = passage_dedup.without(docs, passage_dedup.repeated_passages(docs)).collect()
    assert (left.doc_id, left.text) == (2, three + four)
    items = spark.createDataFrame([(1, four)], "item_id int, text string")
    assert {r.doc_id for r in decontamination.contaminated(docs, items).collect()} == {2}


def test_language_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    got = language_id.document_languages(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    tested = got.filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in tested]) > 0.97


def test_main_text_without_what_surrounds_it():
    p = "<p>A long story, with words &amp; commas, begins here. It goes on.</p>"
    story = "A long story, with words & commas, begins here. It goes on."
    page = (f"<title>t</title><nav><a>Home</a></nav><article><h1>Title</h1>{p}{p}</article><div class='ad'>Buy</div>"
            "<section id=comments><p>Nice, really.</p></section><footer>End</footer><script>var x='<p>';</script>")
    assert html_extraction.main_text(page) == f"Title {story} {story}"
    assert html_extraction.main_text(None) == html_extraction.main_text("<script>x") == ""


def test_main_text_inside_elements_with_names_of_foreign_ones():
    p = "<p>A long story, with words, begins here. It goes on, and on.</p>"
    story = "A long story, with words, begins here. It goes on, and on."
    menu, notes = "<ul class=menu><li>Home</li><li>News</li></ul>", f"<div class=comments><article>{p}</article></div>"
    for name in ("content no-sidebar", "with-sidebar", "widget", "promo"):
        assert html_extraction.main_text(f"{menu}<div class='{name}'><article>{p}{p}</article></div>{notes}") == f"{story} {story}"
        assert html_extraction.main_text(f"{menu}<div class='{name}'>{p}{p}</div>") == f"{story} {story}"
    assert html_extraction.main_text(f"<div class=text>{p}</div>{notes}") == story


def test_main_text_keeps_content_beside_the_largest_element():
    p = "<p>A long story, with words, begins here. It goes on, and on.</p>"
    story = "A long story, with words, begins here. It goes on, and on."
    page = f"<ul><li>Home</li><li>News</li></ul><div><div class=intro><h2>First</h2>{p}<ul><li>a</li></ul></div><div class=text>{p * 3}</div></div>"
    assert html_extraction.main_text(page) == " ".join(["First", story, "a", story, story, story])


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x/f", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/f", None), ("g", "text"), ("a/own", "code\nLicensed under CC BY-NC 4.0.")]
    got = {r.path: (r.license, r.inherited_from) for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/x/f": ("MIT", "a"), "a/b/COPYING": ("Apache-2.0", None),
                   "a/b/c/f": ("Apache-2.0", "a/b"), "g": (None, None), "a/own": ("CC-BY-NC-4.0", None)}


def test_token_files_hold_the_library_ids(spark, odd_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(token_files.read_tokenizer().decode())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    at = 0
    for r in sorted(token_files.tokenized_documents(spark, odd_dir).collect(), key=lambda r: r.start):
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_word_ids_of_special_names_and_control_characters():
    from tokenizers import Tokenizer

    definition = token_files.read_tokenizer()
    library = Tokenizer.from_str(definition.decode())
    rng = random.Random(6)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "\x01", "Word", " ", "  ", "it's", "é", "12", "!?", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)] + [None, "\x01", "a \x01 b"]
    ids, ends = token_files.WordCoder(definition).encode(pa.array(texts, pa.string()))
    for k, wanted in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == library.encode(wanted or "", add_special_tokens=False).ids, wanted


def test_model_beats_word_counts_on_held_out_documents(spark, odd_dir):
    tested = attention_lm.document_scores(spark, odd_dir).filter("held_out").collect()
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)


def test_model_learns_from_texts_outside_the_first_sample(spark):
    rows = [(k, "one small bird sings while two old cats sleep " * 5) for k in range(300)]
    docs, ranks = spark.createDataFrame(rows, "doc_id long, text string"), byte_bpe.read_ranks()
    model = attention_lm.learn(docs, ranks, sample=0)
    (ids,) = attention_lm.closed_ids(iter([pa.record_batch([pa.array([rows[0][1]])], ["text"])]), ranks)
    mixed = np.append(np.random.default_rng(1).permutation(ids[:-1]), ids[-1])
    known, unknown = (model.score(x, np.array([0, len(x)])).mean() for x in (ids, mixed))
    assert known > -0.1 and unknown < known - 1
    assert not np.allclose(model.tables["out"], attention_lm.first_weights(len(model.tables["pair"]))["out"])


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    ranks, items = byte_bpe.read_ranks(), spark.createDataFrame([(1, "word " * 20), (2, None)], "item_id int, text string")
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert byte_bpe.round_trip(docs, ranks).filter("intact").count() == n
        assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == n
        assert exact_dedup.duplicate_groups(docs).count() == n
        assert exact_dedup.drop_duplicates(docs).count() == (7 if n else 0)
        assert near_dedup.classes(docs).count() == n
        assert language_id.identify(docs, language_id.learn(docs)).filter("lang = 'und'").count() == (4 if n else 0)
        assert {r.doc_id for r in decontamination.contaminated(docs, items).collect()} == ({7} if n else set())
        passage_dedup.without(docs, passage_dedup.repeated_passages(docs)).collect()
        token_files.write(docs, f"{tmp_path}/{n}", token_files.read_tokenizer(), 2)
        assert token_files.read(spark, f"{tmp_path}/{n}").count() == n
        counts = attention_lm.word_counts(docs)
        assert attention_lm.score(docs, counts, attention_lm.learn(docs, ranks), ranks).count() == n
