import html
import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import documents, prose, canonical_rows, with_clashing_columns
from tests.support import frame, read_input_rows
from ticketloom.llm.crf import ChainCrf, forward_backward
from ticketloom.llm.html_blocks import parse_page
from ticketloom.llm.main_text import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
    main_texts,
)
from ticketloom.llm.page_layouts import Layout

# Synthetic news page, including a synthetic reader comment.
BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>if (a<b) write("</p>")</script></head>
<body class="has-sidebar"><form><header><h1>The Site</h1></header><div id="cookieNotice">We use cookies.</div>
<main><article class="post"><header><h1>Tom &amp; Jerry</h1><span>By someone</span></header>
<p>First&nbsp; <b>para</b>graph,
   with a <a href="#">link</a>.<div class="ad-slot">Buy things today.</div>
<h2 id="related-work">Related work</h2><ul><li>One<li>Two<br>lines</ul><p><a href="#">Only a link</a></p>
<aside><p>A long sidebar that reads like prose and goes on for a while, as they do.</p></aside>
<button>Share</button><form><label>Mail</label><input></form><p hidden>Hidden</p><p>Last &#x41;&#66;.</p>
<section class="comments"><article><p>What a fine article, I have read all of it twice.</p></article></section>
</article></main><p>Stray text.</p><footer>© Site</footer></form>"""
EXPECTED_MAIN_TEXT = "Tom & Jerry\nFirst paragraph, with a link.\nRelated work\nOne\nTwo lines\nOnly a link\nLast AB."


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_extractor(
        spark.read.parquet(f"{corpus_dir}/pages.parquet").selectExpr(
            "html", "NULL AS main_text"
        )
    )


def table_page(seed):
    """Return the HTML and main text of a table-layout page without semantic markup."""
    rng = random.Random(seed)
    indices = range(1, rng.randint(3, 8))
    lines = [
        prose(4, seed),
        *(prose(rng.choice([2, 30, 80]), seed + 1000 * i) for i in indices),
    ]
    menu = "".join(
        f"<div><a href='/'>{prose(2, seed + i)}</a></div>"
        for i in range(rng.randint(1, 6))
    )
    body = f"<h3>{lines[0]}</h3>" + "".join(f"<div>{line}</div>" for line in lines[1:])
    teasers = "".join(
        f"<blockquote>{prose(30, -seed - i)}</blockquote>"
        for i in range(rng.randint(0, 2))
    )
    return (
        f"{menu}<table><tr><td>{body}</table>{teasers}<center>{prose(9, seed + 1)}</center>",
        "\n".join(lines),
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for length in range(1, 8):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        weights = {
            labels: math.exp(
                scores @ labels
                + sum(transitions[label_pair] for label_pair in pairwise(labels))
            )
            for labels in product((0, 1), repeat=length)
        }
        crf = ChainCrf(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert tuple(crf.decode([[str(i)] for i in range(length)])) == max(
            weights, key=weights.get
        )
        log_partition, marginals, transition_counts = forward_backward(
            scores, transitions, np.arange(length)
        )
        assert log_partition == pytest.approx(math.log(sum(weights.values())))
        assert marginals == pytest.approx(
            np.average(list(weights), axis=0, weights=list(weights.values()))
        )
        assert transition_counts.sum() == pytest.approx(length - 1)


def test_model_trained_on_labelled_pages_generalizes_to_held_out_pages(spark):
    extractor = fit_extractor(
        frame(spark, "html main_text", map(table_page, range(1, 41)))
    )
    held_out_df = extract_main_text(
        frame(spark, "html main_text", map(table_page, range(100, 160))), extractor
    )
    assert held_out_df.filter("text = main_text").count() >= 57


def test_handles_edge_case_pages_and_unseen_markup(spark, model):
    long_lines = [prose(20, seed) for seed in range(5000)]
    cases = [
        (BOILERPLATE_PAGE, EXPECTED_MAIN_TEXT),
        (BOILERPLATE_PAGE, EXPECTED_MAIN_TEXT),
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Only a menu</a></nav>", ""),
        (
            "<div class='post has-sidebar comments-open'><header><h1>Title</h1>Byline</header><p>Text",
            "Title\nText",
        ),
        (
            "<main><div>Home</div><article><p>The whole story.</article><h2>More</h2></main>",
            "The whole story.",
        ),
        (
            "<b><article>Fish &" + "<i>" * 50_000 + "</b>" * 50_000 + "<a " * 50_000,
            "Fish &",
        ),
        (prose(50, 1), prose(50, 1)),
        (
            f"<ul><li><a href='/'>Home</a></ul><div><h1>Title</h1><p>{prose(50, 2)}</div>",
            f"Title\n{prose(50, 2)}",
        ),
        ("</p></div><![bogus]><article>" + "<div><b>" * 5000 + "Deep.", "Deep."),
        ("<article><p>" + "<p>".join(long_lines), "\n".join(long_lines)),
    ]
    pages_df = with_clashing_columns(
        documents(spark, [(None, page) for page, _ in cases], "page_id", "html")
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "1 AS text"), model)
    assert canonical_rows(extracted_df, "html", "text", "a.b") == canonical_rows(
        (*case, "extra") for case in cases
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<nav><a>Home</a></nav><div class='content-sidebar-wrap'><h1>{}</h1><p>{}<p>{}<p>{}</div><footer>Us",
        "<div class='content-sidebar-wrap'><main><article><h1>{}</h1><p>{}<p>{}<p>{}</article></main><aside>Us</aside>",
        "<div class='main-links'><a href='/'>Home</a></div><div><h1>{}</h1><p>{}<p>{}<p>{}</div>",
        "<ul class='main-links'><li><a href='/'>Home</a></ul><h1>{}</h1><p>{}<p>{}<p>{}",
        "<div><h1>{}</h1><p>{}<p>{}<p>{}</div><article><a href='/next'>Read our next story</a></article>",
        "<article><h1>{}</h1><p>{}<section id='social-security'><p>{}</section><p>{}</article>",
        "<article><h1>{}</h1><p>{}<p>{}<section id='social-security'><p>{}</section></article>",
        "<article><header><h1>{}</h1><p>{}</header><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}</p><ins class='adsbygoogle'>Buy two, get one free.</ins><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}<div class='adsbygoogle'><p>Buy two today, get one free.</div><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}<p>{}<p>{}<div id='disqus_thread'><p>I have read all of it twice.</div></article>",
    ],
)
def test_text_and_structure_features_override_misleading_markup(model, layout):
    # The ads and the reader comment are synthetic test data.
    for sizes in [(5, 25, 40, 30), (3, 12, 14, 12), (8, 90, 60, 200)]:
        lines = [
            prose(size, seed).rstrip("." * (size < 10))
            for seed, size in enumerate(sizes)
        ]
        assert extract_page_text(layout.format(*lines), model) == "\n".join(lines)


def test_crf_outperforms_rule_based_baseline_on_held_out_layouts(model):
    boilerplate_re = re.compile(
        "nav|menu|head|foot|side|ad|comment|share|social|related|form|dialog|notice|banner|button"
    )

    def extract_with_rules(page):
        is_boilerplate = [False]
        for element in page.elements[1:]:
            matches_pattern = any(
                map(boilerplate_re.match, [element.tag, *element.names])
            )
            is_boilerplate.append(is_boilerplate[element.parent] or matches_pattern)
        return [
            block.text
            for block in page.blocks
            if not is_boilerplate[block.holder] and block.link_share < 0.5
        ]

    line_errors = {"field": 0, "rule": 0}
    total_lines = 0
    for seed in range(100_000, 100_300):
        page, text = Layout(seed, prose(500, 0).split()).around(
            [prose(40, seed + 1000 * i) for i in range(4)]
        )
        expected_lines = set(text.split("\n"))
        line_errors["field"] += len(
            expected_lines ^ set(extract_page_text(page, model).split("\n"))
        )
        line_errors["rule"] += len(
            expected_lines ^ set(extract_with_rules(parse_page(page)))
        )
        total_lines += len(expected_lines)
    assert line_errors["field"] < min(0.06 * total_lines, line_errors["rule"] / 5)


def test_falls_back_to_markup_without_labelled_pages(spark):
    empty_df = documents(spark, [], "page_id", "html").selectExpr(
        "*", "NULL AS main_text"
    )
    extractor = fit_extractor(empty_df)
    assert canonical_rows(
        extract_main_text(frame(spark, "html", [(BOILERPLATE_PAGE,)]), extractor),
        "text",
    ) == [(EXPECTED_MAIN_TEXT,)]
    assert extract_main_text(empty_df, extractor).count() == 0


def test_parser_tracks_ancestors_with_missing_and_misnested_end_tags():
    blocks = parse_page(
        "<ul><li><b>a<li><p>b</b> c</ul><table><tr><td>d<td><a>e</a><tr><th>f</table>g"
    ).blocks
    assert [
        (block.text, block.tag, len(block.ancestors), block.link_share)
        for block in blocks
    ] == [
        *(("a", "li", 2, 0), ("b c", "p", 3, 0)),
        *(("d", "td", 3, 0), ("e", "td", 3, 1), ("f", "th", 3, 0), ("g", "", 0, 0)),
    ]


def test_query_extracts_full_text_of_every_article(spark, data_root):
    def expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        stripped_blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article)
        )
        blocks = (" ".join(html.unescape(block).split()) for block in stripped_blocks)
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    data_dir = str(data_root / "sf0.1")
    assert canonical_rows(main_texts(spark, data_dir)) == canonical_rows(
        map(expected_row, read_input_rows(data_dir, "pages"))
    )
