"""Tests for main-text extraction on the sample pages, unseen layouts and synthetic pages."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from foliograph.llm import queries
from foliograph.llm.boosting import fit_trees, log_odds
from foliograph.llm.dom import Forest
from foliograph.llm.html_extract import (
    select_content_nodes,
    generate_layout_examples,
    main_text,
    train_extractor,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say that the old dam, built in 1931, held better than anyone had expected."
ARTICLE_TEXT = f"Flood in the valley\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
READER_COMMENT = (
    "I have lived here for forty years, and I have never seen anything like it. Stay safe, everyone. "
    * 3
)

HTML_BY_LAYOUT = {
    "semantic": f"""<!doctype html><html><head><title>Daily</title></head><body>
        <div id="cookie-notice"><p>We use cookies to improve your visit.</p><button>OK</button></div>
        <header><h1><a href="/">The Daily</a></h1><nav><a href="/a">News</a> <a href="/b">Sport</a></nav></header>
        <main><article><header><h1>Flood in the valley</h1><div class="byline">By A. Writer</div></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>Buy boots now, while stocks last.</p></div><p>{SECOND_PARAGRAPH}</p>
        <section id="comments"><h3>2 comments</h3><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></section></article></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><form><label>Mail</label><input></form>
        <footer>All rights reserved.</footer></body></html>""",
    "classes": f"""<body class="has-sidebar"><div class="topNav"><ul><li><a>Home<li><a>News</ul></div>
        <div class="container"><div class="post"><h2>Flood in the valley</h2><div class="entry-content">
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class="share"><a>Share</a></div></div>
        <ol class="comment-list"><li><div class="comment-body"><p>{READER_COMMENT}</p></div></ol>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><div class="site-footer"><p>Imprint, privacy.</p></div>""",
    "nested": f"""<article><h1><a href="/flood">Flood in the valley</a></h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>
        <section><article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></article>""",
    "unnamed": f"""<div><a>Home</a> | <a>News</a> | <a>Sport</a></div>
        <div><h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><ul><li><a>Another story of the day</a></li><li><a>And one more</a></li></ul></div><div>(c) Daily</div>""",
}


@pytest.fixture(scope="module")
def trees(spark) -> list:
    return train_extractor(generate_layout_examples(spark))


def extract_texts(spark, trees: list, pages: list) -> list[str]:
    df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", list(enumerate(pages)))
    )
    return [
        text for _, text in sorted(df.select("page_id", main_text(trees)).collect())
    ]


def test_query_extracts_article_from_every_sample_page(spark, medium_dir):
    expected = []
    for page in stored(medium_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, medium_dir), expected)


def test_exact_match_rate_is_high_on_unseen_layouts(spark, trees):
    holdout = generate_layout_examples(spark, 400, first=10_000)
    assert holdout.filter(main_text(trees) == holdout.main_text).count() >= 0.92 * 400


def test_removes_boilerplate_across_layouts(spark, trees):
    assert dict(
        zip(
            HTML_BY_LAYOUT,
            extract_texts(spark, trees, list(HTML_BY_LAYOUT.values())),
            strict=True,
        )
    ) == dict.fromkeys(HTML_BY_LAYOUT, ARTICLE_TEXT)


def test_handles_edge_case_pages(spark, trees):
    cases = {
        None: "",
        "": "",
        "<html><head><title>Only a title</title></head></html>": "",
        "<nav><a href='/'>Home</a></nav><footer>All rights reserved.</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}": "\n".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
        f"{'<div>' * 5_000}<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
    }
    assert extract_texts(spark, trees, [*cases, FIRST_PARAGRAPH]) == [
        *cases.values(),
        FIRST_PARAGRAPH,
    ]
    assert extract_texts(spark, trees, []) == []


def test_extracts_no_text_without_training_examples(spark):
    untrained = train_extractor(
        make_df(spark, "html string, main_text string", [(None, "x")])
    )
    assert extract_texts(spark, untrained, [FIRST_PARAGRAPH]) == [""]


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x20AC;&nbsp;&unknown; 1 < 2",
            ["<p> &amp; é€ &unknown; 1 < 2"],
        ),
        (
            '<script>var t="</p>";</script><STYLE>p{}</STYLE>a<!-- <p>no</p> -->b<script>never closed',
            ["ab"],
        ),
        (
            """<a title="x > y" href='>'>link</a><p hidden>no</p><i style="display: none">no</i>""",
            ["link"],
        ),
        (
            "<select><option>no</select><svg/>yes<svg><text>no</text></svg></div></b><p",
            ["yes"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table>e",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_html_parsing_matches_browser_behavior(page, runs):
    forest = Forest()
    forest.add_page(page)
    assert list(forest.texts.values()) == runs


def test_decoding_finds_optimal_consistent_selection():
    rng = Random(1)
    for _ in range(200):
        parents = [0] + [rng.randrange(node) for node in range(1, 8)]
        scores = [rng.gauss(0, 1) for _ in parents]

        def is_consistent(mask: tuple) -> bool:
            required_parents = {parents[node] for node in range(1, 8) if mask[node]}
            return all(
                mask[parent] == (parent in required_parents) for parent in parents
            )

        valid_masks = filter(is_consistent, product([False, True], repeat=8))
        assert select_content_nodes(parents, scores) == list(
            max(valid_masks, key=lambda mask: np.dot(mask, scores))
        )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((6, 4_000), np.float32)
    labels = (features[0] > 0.5) != (features[3] > 0.3)
    trees = fit_trees(features[:, :3_000], labels[:3_000], n_trees=40, depth=3)
    assert ((log_odds(trees, features[:, 3_000:]) > 0) == labels[3_000:]).mean() > 0.95
