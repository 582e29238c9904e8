"""Tests for main-text extraction on handwritten pages that are not in the tree's training data."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyrisk.llm import queries
from policyrisk.llm.decision_tree import DecisionTree
from policyrisk.llm.html_blocks import Page
from policyrisk.llm.html_examples import generate_labelled_pages
from policyrisk.llm.html_features import extract_block_features
from policyrisk.llm.main_text import extract_main_text, fit_block_classifier
from policyrisk.sources.tables import create_small_dataframe
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns

A = prose(1, 60)
B = prose(2, 45)
C = prose(3, 30)
OTHER = prose(4, 150)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News of today</a><li><a href=/c>Contact</a></ul>"

# The expected main text of every layout is: Title, A, Yes., B.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><div role=dialog><p>{C}</p></div>
        <main><article><header><h1>Title</h1></header><p>{A}<p>Yes.<aside>{C}</aside><p>{B}</p>
        <footer>Filed under things</footer>
        <section id=comments><article><p>{OTHER}</article></section></article></main>
        <form><label>Your address</label><textarea>{C}</textarea><button>Send</button></form>
        <footer>{C}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id=topNav>{LINKS}</div>
        <div class=cookie-bar>{C}</div>
        <div class=post><h1>Title</h1><div class=entry-content><p>{A}</p><div class="ad-slot">{C}</div>
        <p>Yes.</p><p>{B}</p></div></div>
        <div class=comment-list><div class=content><p>{OTHER}</p><p>{OTHER}</p></div></div>
        <div class=sidebar><p>{C}</p></div></div>""",
    "no hints": f"""<div class=x1>{LINKS}</div>
        <div class=x2><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p></div>
        <div class=x3><h3>More</h3>{LINKS}</div>
        <div class=x4><div><b>Kim</b><p>{C}</p></div><div><b>Sam</b><p>{C}</p></div></div>
        <div class=x5>Copyright 2024 by somebody. All rights reserved.</div>""",
    "divs for paragraphs": f"""<div>{LINKS}</div>
        <div><h2>Title</h2><div>{A}</div><div>Yes.</div><div>{B}</div></div>
        <div>Copyright 2024</div>""",
    "table": f"""<TABLE><TR><TD>{LINKS}<TD><H1>Title</H1>{A}<BR><BR>Yes.<BR> <BR>{B}
        <TD><A HREF=/buy>Buy now</A>
        <TR><TD COLSPAN=3>Copyright 1999</TABLE>""",
    "wrapped in a form": f"""<form id=all><div class=menu>{LINKS}</div>
        <div id=story><h1>Title</h1><p>{A}</p><p>Yes.</p>
        <p>{B}</p></div><div class=footer>{C}</div></form>""",
    "a form around all": f"""<form><div>{LINKS}</div><div><h2>Title</h2><p>{A}<p>Yes.<p>{B}</div>
        <div class=footer>{C}</div></form>""",
    "unnamed replies": f"""<article><h1>Title</h1><p>{A}<p>Yes.<p>{B}</p>
        <section><article><p>{OTHER}</article><article><p>{C}</article></section></article>""",
    "body in an inner article": f"<article><h1>Title</h1><article><p>{A}<p>Yes.<p>{B}</article></article>",
    "inline adverts": f"""<div><h1>Title</h1><p>{A}</p><ins class=adsbygoogle>{C}</ins><p>Yes.</p>
        <div ROLE=Alert>{C}</div><p>{B} <span class="wide advert">Buy now</span></p></div>""",
    "unclosed menu": f"<nav>{LINKS}<article><h1>Title</h2><p><b>{A}<p>Yes.<p>{B}</article><footer>{C}",
    "sections": f"""<nav>{LINKS}</nav><div><h1>Title</h1><section><p>{A}</p><p>Yes.</p></section>
        <section><p>{B}</p></section></div><footer>{C}</footer>""",
    "parts": f"""<div>{LINKS}</div><div><h1>Title</h1><div class=text><p>{A}</p><p>Yes.</p></div>
        <div class=x><a href=/buy>Buy now</a></div><div class=text><p>{B}</p></div></div><div>{C}</div>""",
    "standfirst": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{A}</p>
        <div itemprop=articleBody><p>Yes.</p><p>{B}</p></div></div><div>Copyright 2024</div>""",
    "misleading wrapper": f"""<div class=sidebar-left><div class=sidebar>{LINKS}</div>
        <div id=content><h2>Title</h2><p>{A}</p><p>Yes.</p><p>{B}</p></div></div>""",
    "teasers": f"""<article><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>{LINKS}</article>
        <article><h3><a href=/1>Another story</a></h3><p>{OTHER}</p></article>""",
    "bare body": f"""{LINKS}<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>
        <h3>2 Comments</h3><p>{C}</p><p>{C}</p>{LINKS}""",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_labelled_pages(spark))


def extract_main_blocks(classifier, html):
    page = Page(html)
    return [
        block.text
        for block, is_main_text in zip(
            page.blocks, classifier.predict(extract_block_features(page))
        )
        if is_main_text
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "a <b>bo</b>ld\n\t<i>move</i><p> next </p>last",
            ["a bold move", "next", "last"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x &bogus;",
            ["<p> &amp; ééé x &bogus;"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("one<br>line<br/><br />two", ["one line", "two"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT >a<!-- <p> -->b<style>p{}</style>c<?x?>',
            ["abc"],
        ),
        ("<a title='>' href=\">\">1 < 2</a> <3", ["1 < 2 <3"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><svg><text>d</text></svg><svg/>e",
            ["be"],
        ),
        ("<b><p>a</b>b</div></p>c<!-- never closed", ["ab", "c"]),
        ("<select><option>a</select>b<script>never closed", ["b"]),
    ],
    ids=range(9),
)
def test_parses_html_into_flat_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_block_features_include_neighbour_word_count_and_link_density():
    page = Page(
        "<p>one two</p><p>ab <a href=/>cd</a> <a name=x>efgh</a></p><a href=/><p>all"
    )
    features = extract_block_features(page)
    assert features[:, :6].tolist() == [
        [2, 0, 0, 0, 3, 0.25],
        [3, 0.25, 2, 0, 1, 1],
        [1, 1, 3, 0.25, 0, 0],
    ]


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(8).integers(0, 10, (2000, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    tree = DecisionTree(features[:500], labels[:500], max_depth=4, min_leaf=2)
    assert (tree.predict(features) == labels).all() and len(tree.feature) == 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(classifier, layout):
    assert extract_main_blocks(classifier, LAYOUTS[layout]) == ["Title", A, "Yes.", B]


def test_heading_slug_id_does_not_mark_content_as_boilerplate(classifier):
    html = f"""<article><h1>Title</h1><h2 id=binary-search>Binary search</h2><p>{A}</p>
        <section id=related-work><h2>Related work</h2><p>{B}</p></section>
        <section id=related-posts><h2>Related posts</h2>{LINKS}</section>
        <section id=newsletter><h2>Newsletter</h2><p>{OTHER}</p></section>
        <section id=your-comments><h2>Your comments</h2><p>{OTHER}</p></section></article>"""
    assert extract_main_blocks(classifier, html) == [
        "Title",
        "Binary search",
        A,
        "Related work",
        B,
    ]


def test_classifier_accuracy_on_held_out_pages(spark, classifier):
    n_correct = n_blocks = 0
    for html, main_text in generate_labelled_pages(
        spark, n_pages=140, seed=1
    ).collect():
        n_blocks += len(Page(html).blocks)
        misclassified = set(extract_main_blocks(classifier, html)) ^ set(
            main_text.splitlines()
        )
        n_correct += len(Page(html).blocks) - len(misclassified)
    assert n_correct / n_blocks > 0.97


TAGS = "p div a h1 li td nav article main form br svg script".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += ["<", ">", '="', "<!--", "&#", "some words", "Comments", " "]


@settings(deadline=None, max_examples=300, database=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_html_yields_trimmed_nonempty_blocks(classifier, parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks(classifier, "".join(parts))
    )


def test_extraction_handles_edge_case_pages(spark, classifier):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{C}</footer>": "",
        f"<form><p>{OTHER}</p><input></form>": "",
        A: A,
        "<div>" * 20_000 + A + "</i>" * 20_000 + "<a b='" * 20_000: A,
        "<article>" + f"<p>{A}" * 5000: "\n".join([A] * 5000),
    }
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(html,) for html in (*cases, A)], "html string"),
        "text",
    )
    extracted_df = extract_main_text(pages_df, classifier)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == [*cases.values(), A]
    assert extract_main_text(pages_df.limit(0), classifier).collect() == []


def test_classifier_without_training_data_keeps_all_blocks(spark):
    untrained_classifier = fit_block_classifier(
        create_small_dataframe(spark, [(None, None)], "html string, main_text string")
    )
    assert extract_main_blocks(untrained_classifier, "<nav>a</nav>b") == ["a", "b"]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in map(dict.values, read_sample_rows(sample_dir, "pages")):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>.*</article>", html, re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == expected
