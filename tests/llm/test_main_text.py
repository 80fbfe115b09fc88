"""Tests for main text extraction. All pages, including their notices and reader comments, are synthetic."""

import html
import re
from math import prod, sqrt
from random import Random

import pandas as pd
import pytest

from riskloom.llm import main_text as extraction
from riskloom.llm.main_text import (
    PathScoringConfig,
    extract_main_text,
    main_text,
    extract_page_texts,
    score_paths,
    parse_page,
)
from tests.llm.corpus import as_multiset, generate_prose
from tests.support import create_df

ONE, TWO, THREE, OTHER = (
    " ".join(generate_prose(Random(seed), 60).split()) for seed in range(4)
)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        pytest.param(
            f"<header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>"
            f"<p>{ONE}<div class='ad-slot'>Buy now, save more!</div><p>Short.<ul><li>a<li>b</ul><aside>{OTHER}</aside>"
            f"<form><label>Name</label></form><div><div><p>End</div></div><section id='userComments'><article>"
            f"<p>{OTHER * 9}</article></section></article></main><div>{OTHER}</div><footer>{OTHER}</footer>",
            ["Title", ONE, "Short.", "a", "b", "End"],
            id="marked-regions",
        ),
        pytest.param(
            f"<div class='a'>{LINKS}</div><div class='b'>We store small files, as most sites do.</div><div class='c'>"
            f"<h1>Title</h1><div class='d'><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>{THREE}</p>{LINKS}</div></div>"
            "<div class='e'><div class='f'><p>Nice, thanks.</p></div><div class='f'><p>I disagree!</p></div></div>"
            "<div class='g'>All rights reserved.</div>",
            ["Title", ONE, "Part", TWO, THREE],
            id="ratios-alone",
        ),
        pytest.param(
            f"<table><tr><td>{LINKS}<td class='x'><p>{ONE}<p>{TWO}</table>",
            [ONE, TWO],
            id="table-layout",
        ),
        pytest.param(
            f"<div class='page has-sidebar'><article class='tag-social'><p>{ONE}</article><div class='sidebar'>{TWO}",
            [ONE],
            id="names-that-only-describe",
        ),
        pytest.param(
            "<title>t</title><style>p{}</style><script>var t='</p>';</script>"
            "<p> Fish &amp;\n\t<b>ch</b>ips&#33; &lt;b&gt;"
            "<!-- note --><span hidden>x</span><i style='display: none'>y</i><br>next<br> <br>last&nbsp;one</span></b>",
            ["Fish & chips! <b> next", "last one"],
            id="markup",
        ),
        pytest.param(
            f"<form><div class='sidebar-left'><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>"
            "<div class='next'><article>Read on</article></div></div></form>",
            ["Title", ONE, TWO],
            id="wrappers-and-a-teaser",
        ),
        pytest.param(f"<nav>{LINKS}</nav><footer>{ONE}</footer>", [], id="no-article"),
        pytest.param(
            "<div>" * 20_000 + ONE + "<b>" * 20_000 + "</i>" * 20_000, [ONE], id="deep"
        ),
        pytest.param(f"{ONE} <![if x]> <![odd[ y ]]> <p", [ONE], id="broken"),
    ],
)
def test_extracts_article_text(page, blocks):
    assert main_text(page) == "\n".join(blocks)


BODY = f"<h2>Title</h2><p>{ONE}</p><p>{TWO}</p>"
NOTE = "Keep the lid on while it rests, or the rice will dry out."
SHORT_COMMENTS = "<p>Nice</p><p>Thanks!</p><p>Agreed</p>"


@pytest.mark.parametrize(
    ("page", "further_blocks"),
    [
        (f"<article class='post comments-open'>{BODY}</article>", []),
        (
            f"<div class='content-sidebar-wrap'><article>{BODY}</article><div class='sidebar'>{OTHER}</div></div>",
            [],
        ),
        (f"<div class='sidebar'>{BODY}</div><div>Home</div>", []),
        (
            f"<article>{BODY}<section id='related-work'><h2>Work</h2><p>Little.</section></article>",
            ["Work", "Little."],
        ),
        (
            f"<article>{BODY}<div id='market-share'><p>{THREE}</div><div class='share'>Share, please!</div>",
            [THREE],
        ),
        (
            f"<article>{BODY}<p hidden>x<p>A<p>B<ul><li hidden>y<li>C</ul></article>",
            ["A", "B", "C"],
        ),
        (f"<article>{BODY}{LINKS}</article>", [f"Section {n}" for n in range(9)]),
        (
            f"<article>{BODY}<p>One <span class='advert'>Buy, now!</span>line.<ins class='ad'>Sale</ins>",
            ["One line."],
        ),
        (
            f"<article>{BODY}<pre>x = 1 <span class='comment'># one</span></pre></article>",
            ["x = 1 # one"],
        ),
        (f"<main>{BODY}<div id='disqus_thread'>{SHORT_COMMENTS}</div></main>", []),
        (f"<article>{BODY}<div class='note'>{NOTE}</div></article>", [NOTE]),
        (
            f"<article><h2>Title</h2><div class='a'><div class='b'><div class='c'><p>{ONE}<p>{TWO}</article>",
            [],
        ),
        (f"<p>Skip to content</p><article>{BODY}</article><p>Back to top</p>", []),
    ],
)
def test_class_and_id_names_act_only_as_a_prior(page, further_blocks):
    assert main_text(page) == "\n".join(["Title", ONE, TWO, *further_blocks])


@pytest.mark.parametrize("tag", ["article", "main"])
def test_path_scores_filter_blocks_inside_semantic_tags(monkeypatch, tag):
    page = f"<{tag}>{BODY}<div class='a'><p>{THREE}</div><div class='b'>{SHORT_COMMENTS}</div></{tag}>"
    assert main_text(page) == "\n".join(["Title", ONE, TWO, THREE])
    assert "Thanks" in main_text(page, PathScoringConfig(threshold=0))
    smooth = extraction.smooth
    monkeypatch.setattr(
        extraction,
        "smooth",
        lambda parsed, priors, _: smooth(parsed, priors, [1] * len(priors)),
    )
    assert "Thanks" in main_text(page)


@pytest.mark.parametrize("seed", range(30))
def test_scores_and_text_match_pairwise_reference(seed):
    """Each block is nested under its own random tag path, so the path is known without parsing the page."""
    random, config = Random(seed), PathScoringConfig()
    containers = ["div class=a", "div class=b", "section", "div class=ad"]
    paths = [
        (
            *random.choices(containers, k=random.randint(0, 3)),
            random.choice(["p", "h2"]),
        )
        for _ in range(15)
    ]
    texts = [
        " ".join(generate_prose(random, random.choice([1, 3, 60])).split())
        for _ in paths
    ]
    fragments = [
        "".join(
            [
                *(f"<{tag}>" for tag in path),
                text,
                *(f"</{tag.split()[0]}>" for tag in reversed(path)),
            ]
        )
        for path, text in zip(paths, texts)
    ]

    def compute_decay(source: tuple, target: tuple) -> float:
        common_depth = max(
            depth
            for depth in range(len(source) + 1)
            if source[:depth] == target[:depth]
        )
        up = prod(
            config.upwards if tag in containers else config.within
            for tag in source[common_depth:]
        )
        down = prod(
            config.downwards if tag in containers else config.within
            for tag in target[common_depth:]
        )
        return (
            up * down * config.name_prior ** target[common_depth:].count("div class=ad")
        )

    def smooth(target: tuple, metric) -> float:
        text_by_path = {
            path: "".join(
                text for block_path, text in zip(paths, texts) if block_path == path
            )
            for path in paths
        }
        weights = {
            path: config.name_prior ** ("div class=ad" in path)
            / paths.count(path) ** 0.75
            for path in paths
        }
        return sum(
            weights[path] * metric(text_by_path[path]) * compute_decay(path, target)
            for path in text_by_path
        )

    scores = [
        sqrt(smooth(path, len) * smooth(path, lambda text: len(re.split("[.,]", text))))
        for path in paths
    ]
    page = parse_page("".join(fragments))
    assert [
        score_paths(page, config)[node.path] for node in page.nodes
    ] == pytest.approx(scores)
    assert main_text("".join(fragments)).split("\n") == [
        t for t, score in zip(texts, scores) if score > 0.3 * max(scores)
    ]


def test_tied_paths_are_kept_or_dropped_together_at_threshold():
    page = f"<div class='a'>{ONE}</div><div class='b'>{ONE}</div>"
    assert main_text(page, PathScoringConfig(threshold=0.999)) == f"{ONE}\n{ONE}"
    assert main_text(page, PathScoringConfig(threshold=1)) == ""


def test_returns_one_text_per_row_for_edge_cases(spark):
    schema = "page_id long, url string, html string, text int"
    long_row = (2, "u", f"<p>{ONE}</p>" * 5000, 0)
    actual = extract_main_text(
        create_df(
            spark, schema, [(None, None, None, 0), (1, "u", "", 0), long_row, long_row]
        )
    ).collect()
    assert as_multiset(actual) == as_multiset(
        [(None, None, ""), (1, "u", ""), *[(2, "u", "\n".join([ONE] * 5000))] * 2]
    )
    assert extract_main_text(create_df(spark, schema, [])).collect() == []


def test_extract_page_texts_returns_exact_article_text(spark, data_root):
    expected = []
    for page in pd.read_parquet(data_root / "sf0.1/pages.parquet").itertuples():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(
        extract_page_texts(spark, str(data_root / "sf0.1")).collect()
    ) == sorted(expected)
