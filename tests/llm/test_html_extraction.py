"""Tests for HTML block parsing, minimum cut and main text extraction. All pages are synthetic."""

import html
import random
import re
from itertools import product

import pytest

from presslake.llm import queries
from presslake.llm.html_blocks import parse_blocks
from presslake.llm.html_extraction import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from presslake.llm.min_cut import min_cut_source_side
from presslake.llm.tables import read_corpus_table
from tests.llm.support import random_sentence, read_rows, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE = (random_sentence(seed, 40) for seed in range(3))
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "Help")
)


@pytest.fixture(scope="module")
def trained(spark, sample):
    pages_df = read_corpus_table(spark, sample, "pages")
    return train_block_classifier(pages_df.filter("page_id % 2 = 0"))


@pytest.fixture(params=["prior", "trained"])
def classifier(request, trained):
    return trained if request.param == "trained" else BlockClassifier()


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-9, 9) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 6)) for _ in range(14)]

    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if label != (weight > 0)
        )
        pairwise_cost = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return unary_cost + pairwise_cost, sum(labels)

    assert compute_cost(min_cut_source_side(terminal_weights, edges)) == min(
        map(compute_cost, product([False, True], repeat=9))
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a &amp;amp; <b>b</b>c&#33;\n\t d&nbsp;e </p>", ["a &amp; bc! d e"]),
        (
            "<p><b>open<br><p>next<div>inner</div>tail",
            ["open", "next", "inner", "tail"],
        ),
        ("one<br>line<br> <br/>two", ["one line", "two"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ("<p hidden>x<p style='display: none'>y<p>z<button>Go</button>", ["z"]),
        ("</div></b>1 < 2 <![if x]>", ["1 < 2"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ],
)
def test_parses_markup_into_blocks(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


def test_removes_boilerplate_and_keeps_full_article(classifier):
    page = f"""<html><head><title>Site</title></head><body class="has-sidebar">
        <header><h1>The Site</h1><ul>{MENU}</ul></header><div id="cookieBar"><p>{ONE}</p></div>
        <main><article><header><h1>Headline</h1><p>By someone</p></header><p>{TWO}</p>
        <div class="ad-slot">{ONE}</div><p>Yes</p><div class="ad-slot">{ONE}</div>
        <ul><li>salt<li>pepper</ul><table><tr><td>1<td>2</table>
        <p>See <a href="/x">this report</a> too.</p><p>{THREE}</p><ul>{MENU}</ul>
        <section id="comments"><article><h2>Reader</h2><p>{ONE}</p></article></section>
        <form><h3>Write to us</h3><p>{ONE}</p></form></article></main>
        <aside><article><p>{ONE}</p></article></aside><p>Some notice.</p><footer>{ONE}</footer>"""
    assert main_text(page, classifier).split("\n") == [
        "Headline",
        TWO,
        "Yes",
        "salt",
        "pepper",
        "1",
        "2",
        "See this report too.",
        THREE,
    ]


def test_smoothing_keeps_block_with_negative_log_odds(classifier):
    page = f"""<div><ul>{MENU}</ul></div>
        <div><p>{ONE}</p><div>x</div><p>{TWO}</p><p>{THREE}</p></div>
        <div><div>{random_sentence(9, 12)[:-1]}</div><ul>{MENU}</ul></div>"""
    blocks = parse_blocks(page)
    assert (
        dict(zip((block.text for block in blocks), classifier.log_odds(blocks)))["x"]
        < 0
    )
    assert main_text(page, classifier).split("\n") == [ONE, "x", TWO, THREE]


@pytest.mark.parametrize("wrapper", ["<div>", "<main>", '<form><div id="content">'])
def test_locates_article_by_headline_without_semantic_class_names(classifier, wrapper):
    replies = "".join(
        f"<div><b>Reader</b><p>{random_sentence(seed, 15)}</p></div>" for seed in (7, 8)
    )
    page = f"""{wrapper}<div class="a1"><ul>{MENU}</ul></div><div class="a2">{random_sentence(6, 15)}</div>
        <div class="a3"><h1>Headline</h1><p>{ONE}</p><h2>More</h2><p>{TWO}</p></div>
        <div class="a4">{replies}</div>"""
    assert main_text(page, classifier).split("\n") == ["Headline", ONE, "More", TWO]


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="layout sidebar-right"><article>',
        '<div><article class="post share-enabled">',
    ],
)
def test_layout_class_does_not_mark_article_as_boilerplate(classifier, opening):
    page = f"""<nav>{MENU}</nav>{opening}<h1>Headline</h1><p>{ONE}</p>
        <div class="ad">{TWO}</div></article><div class="sidebar"><p>{THREE}</p></div></div>"""
    assert main_text(page, classifier).split("\n") == ["Headline", ONE]


def test_ignores_teaser_with_headline(classifier):
    teaser = f"<article><h1>Teaser</h1><p>{TWO}</p></article>"
    page = f'<div class="related">{teaser}</div><article><h2>Headline</h2><p>{ONE}</p></article>'
    assert main_text(page, classifier).split("\n") == ["Headline", ONE]
    assert main_text(f"<aside>{teaser}</aside>", classifier) == ""


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    pages = read_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert sorted(collect_sorted_rows(queries.main_texts(spark, sample))) == sorted(
        expected
    )


def test_extracts_held_out_pages_without_semantic_markup(sample, trained):
    held_out = [
        page
        for page_id, page in read_rows(sample, "pages", "page_id", "html")
        if page_id % 2
    ]
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in held_out
    ]
    is_correct = [
        main_text(stripped, trained) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, held_out)
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_handles_edge_case_pages(spark):
    paragraphs = [random_sentence(n, 5) for n in range(20_000)]
    pages = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU}</nav>", ""),
        (4, "u", f"<p>{ONE}", ONE),
        (4, "u", f"<p>{ONE}", ONE),
        (5, "u", "<div>" * 50_000 + f"<p>{TWO}" + "</i>" * 50_000, TWO),
        (
            None,
            "u",
            "<article><p>" + "<div class=ad>x</div><p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(make_df(spark, [p[:3] for p in pages], PAGE_SCHEMA))
    )
    assert collect_sorted_rows(extracted_df) == [
        (*id_and_url, text, len(text)) for *id_and_url, _, text in pages
    ]


def test_empty_input_keeps_prior_weights_and_returns_no_rows(spark):
    empty_df = make_df(spark, [], PAGE_SCHEMA)
    assert train_block_classifier(empty_df).weights == PRIOR_WEIGHTS
    assert collect_sorted_rows(extract_main_text(empty_df)) == []


def test_training_keeps_prior_weights_with_only_boilerplate_labels(spark):
    pages_df = make_df(
        spark, [(1, "u", f"<p>{ONE}</p><footer><p>{TWO}</p></footer>")], PAGE_SCHEMA
    )
    assert train_block_classifier(pages_df).weights == PRIOR_WEIGHTS
