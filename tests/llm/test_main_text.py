"""What the ratios of tag paths decide inside an article.  The pages are made up for the tests."""

import numpy as np

from shelfmark.llm import html_extraction
from shelfmark.llm.html_extraction import main_text

PROSE = [f"In year {k}, the harbour was widened again, and ships of every size, old and new, came in; trade grew." for k in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PROSE)
MENU = "<ul>" + "".join(f"<li><a href=/{w}>{w}</a></li>" for w in ["Sport", "Money", "Travel", "Food", "Music"]) + "</ul>"


def test_link_lists_inside_an_article_are_menus_by_their_ratio(monkeypatch):
    page = f"<article><h1>Harbour</h1>{MENU}{BODY}</article>"
    assert main_text(page) == " ".join(["Harbour", *PROSE])
    monkeypatch.setattr(html_extraction, "content_scores", lambda found: np.ones(len(found)))
    assert "Sport Money" in main_text(page)


def test_plain_lists_and_single_links_stay():
    page = f"<article>{BODY}<ul><li>flour</li><li>salt</li><li>water</li></ul><p><a href=/x>Watch the film</a></p><p>{PROSE[0]}</p></article>"
    assert main_text(page) == " ".join([*PROSE, "flour salt water Watch the film", PROSE[0]])


def test_names_with_another_meaning_are_settled_by_the_ratio():
    assert main_text(f"<article>{BODY}<p class=related-work>{PROSE[2]}</p></article>") == " ".join([*PROSE, PROSE[2]])
    for name in ("related-posts", "comment-thread", "cookie-banner", "ad"):
        assert main_text(f"<article>{BODY}<div class={name}><p>{PROSE[2]}</p></div></article>") == " ".join(PROSE)


def test_images_do_not_split_words():
    assert main_text("<article><p>ab<img src=x>cd, and more.</p></article>") == "abcd, and more."


def test_odd_tables(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "", "y"), (3, "v", "<p>Only one line.", "z"), (None, None, "<br>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in html_extraction.extract(pages).collect())
    assert got == [(0, "", 0), (1, "", 0), (1, "", 0), (2, "", 0), (3, "Only one line.", 14)]
    assert html_extraction.extract(pages.limit(0)).count() == 0
