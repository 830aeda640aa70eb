"""Pages with layout classes and several templates, and texts without letters or labels; all made up for the tests."""

import pytest

from roadmart.llm import html_text, language

BODY = "The river rose in the night and the bridge was closed. People waited on both banks until noon. "


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "post comments-open", "overflow-hidden", "with-ads sidebar-layout"])
def test_layout_classes_keep_their_article(wrapper):
    page = f'<body><div class="{wrapper}"><article><p>{BODY}</p></article></div><div class="sidebar"><p>{BODY}</p></div></body>'
    found = html_text.blocks(page)
    assert html_text.text_of(found, []) == BODY.strip()


@pytest.mark.parametrize("part", ["comments", "comment-list", "site-footer", "nav-menu", "cookie-notice"])
def test_other_parts_stay_out(part):
    assert html_text.text_of(html_text.blocks(f'<body><div class="{part}"><p>{BODY}</p></div><p>x</p></body>'), []) == "x"


def test_each_template_of_a_host_has_its_path(spark):
    rows = []
    for i in range(45):
        kind = ("sports", "news", "local", "rare")[i % 3 if i < 44 else 3]
        article = f'<article class="{kind}"><h1>Title {i}</h1><p>{BODY * (i % 4 + 1)}</p></article>'
        rows.append((i, f"http://a.example/{i}", f'<body><div class="brand">The Daily Example</div>{article}<div class="legal">All rights.</div></body>'))
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i} {(BODY * (i % 4 + 1)).strip()}" for i in range(45)}


def test_numerals_are_no_letters_and_labels_may_be_missing(spark):
    docs = spark.createDataFrame([(1, "²½ 12", "en"), (2, "hello there", "en"), (3, None, None)], "doc_id long, text string, lang string")
    network = language.fit_language(docs)
    got = {r.doc_id: r.lang_pred for r in language.identify_language(docs, network).collect()}
    assert got == {1: "und", 2: "en", 3: "und"}
    none = language.fit_language(docs.where("lang is null"))
    assert {(r.lang_pred, r.lang_score) for r in language.identify_language(docs, none).collect()} == {("und", 0.0)}
