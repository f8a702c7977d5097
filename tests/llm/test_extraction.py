"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re
import time
from functools import reduce
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stagetrail.llm import queries
from stagetrail.llm.extraction import (
    MAX_WRAPPER_NODES,
    extract_main_text,
    infer_wrappers,
    main_text,
)
from stagetrail.llm.tables import PAGES
from stagetrail.llm.wrappers import Node, align, generalise, page_expression
from tests.compare import assert_same_rows, index_rows_by
from tests.llm.samples import make_pages_df, make_prose

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> <td> <tr> a b c".split()


def make_article(seed: int) -> list[str]:
    return [
        make_prose(seed, 4),
        *(make_prose(f"{seed} {n}", 30) for n in range(1 + seed % 4)),
    ]


def make_unmarked_page(seed: int) -> str:
    """Build a page whose markup does not distinguish the article from the boilerplate.

    The boilerplate includes a long legal notice, a menu and comments.
    """
    title, *paragraphs = make_article(seed)
    comments = "".join(
        f'<div class="k"><div class="l">reader{n}</div><p>{make_prose(-seed - n, 60)}</p></div>'
        for n in range(seed % 3)
    )
    return f"""<div class="a"><a href="/1">{make_prose(-seed, 3)}</a> <a href="/2">More</a></div>
        <div class="b"><p>{make_prose("legal", 400)}</p></div>
        <div class="c"><div class="d d-{seed}"><h1>{title}</h1><div class="e">Print this page</div>
        <p>{"<p>".join(paragraphs)}</div><div class="j">{comments}</div></div>
        <div class="z">Served in {seed} ms</div>"""


def make_mixed_page(seed: int, num_blocks: int) -> tuple[str, str]:
    """Return (HTML, main text) with `num_blocks` mixed blocks between the lead and a notice."""
    rng = random.Random(seed)
    templates = "<p>{}</p> <h2>{}</h2> <ul><li>{}</ul> <figure>{}</figure> <pre>{}</pre>".split()
    title, lead, *rest = blocks = [
        make_prose(f"{seed} {n}", 12) for n in range(num_blocks + 2)
    ]
    body = "".join(rng.choice(templates).format(text) for text in rest)
    page = f"<h1>{title}</h1><p>{lead}</p>{body}<div class=e>Print this page</div>"
    return page, "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("just 1 < 2 &amp;amp; text", ["just 1 < 2 &amp; text"]),
        ("<nav>menu</nav><footer>end</footer>", []),
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&#233;<P title='>'>e<hr>f",
            ["ab c d é", "e", "f"],
        ),
        ('<title>t</title><script>"</p>"</script><p>a<!-- <p>b --> c<style>x', ["a c"]),
        (
            "<article><header><h1>T</h1></header>a<aside>x</aside><p>b</article><p>y",
            ["T", "a", "b"],
        ),
        (
            "<article><p>a<span class=ad>x<span>y</span></span>b<button>z</p><p>c",
            ["ab", "c"],
        ),
        (
            "<article><p>a<div id=comments><article>long remark</article></div><p hidden>x",
            ["a"],
        ),
        (
            "<main><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            [*"Tabcde"],
        ),
        (
            "<form><div class='cookie-notice'>x</div><main><p>a</p><form>y</form></main></form>",
            ["a"],
        ),
        (
            "<div class=has-sidebar><h2 id=comments>a</h2><p><a href=x>b</a></p></div>",
            ["a", "b"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<div><p>a</p></div><div><p>a</p>" * 70, ["a"] * 140),
        ("<div>" * 5000 + "<p>deep</p><nav>x</nav>", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_text_from_single_page(page, blocks):
    assert main_text(page_expression(page)) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<div id=topnav>{other}</div><div><div class=t><h1>{title}</h1></div><div>{a}{b}",
        "<table><tr><td>{links}<td><h1>{title}</h1>{a}{b}<td><h3>More</h3>{links}</table>",
        "<div class=x><h1>{title}</h1>{a}{b}</div><div class=y><div>{other}</div><div>{other}",
        "<div class=x><h1>{title}</h1>{a}</div><div class=ad>{other}</div><div class=x>{b}</div>",
        "<div class=sidebar-on><div class=post-header><h1>{title}</h1></div>{a}{b}<aside>{other}",
        "<h1>{title}</h1>{a}{b}<ol><li><div>ann</div>{b}<li><div>bo</div>{b}</ol>",
    ],
)
def test_extracts_main_text_without_article_element(layout):
    title, *body = make_article(3)
    a = "".join(f"<p>{text}</p>" for text in body[:-1])
    b = f"<p>{body[-1]}</p>"
    links = "<a href=/a>one link</a><br><a href=/b>and another</a>"
    page = layout.format(
        title=title, a=a, b=b, links=links, other=f"<p>{make_prose(9, 300)}</p>"
    )
    assert main_text(page_expression(page)).split("\n\n") == [title, *body]


def test_deep_nesting_and_many_distinct_groups_avoid_quadratic_time():
    nested_page = "<li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000 + "a"
    class_names = map("".join, product("jkqvwxyz", repeat=4))
    section = "".join(f"<p class={name}>a</p><pre>a</pre>" * 2 for name in class_names)
    start = time.process_time()
    assert main_text(page_expression(nested_page)) == "a"
    assert (
        main_text(page_expression(f"<section>{section}</section>" * 2)).split()
        == ["a"] * 8**5
    )
    assert time.process_time() - start < 20


def test_generalise_infers_text_fields_optional_nodes_and_repeated_groups():
    samples = (
        "<h1>Shop</h1><dt>a<dd>1",
        "<h1>Shop</h1><p>Sale</p><dt>b<dd>2<dt>c<dd>3",
    )
    wrapper = reduce(generalise, map(page_expression, samples))
    expected = "<h1>#const</h1>(<p>#const</p>)?(<dt>#text</dt><dd>#text</dd>)+"
    assert str(wrapper) == str(Node.from_json(wrapper.to_json())) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_collapsing_repeats_preserves_text_and_order(fragments):
    texts = sorted(
        t for node in page_expression("".join(fragments)).walk() for t in node.texts
    )
    assert "".join(text for _, text in texts) == "".join(
        f for f in fragments if "<" not in f
    )


def test_extracts_article_blocks_from_sample_data(spark, data_root):
    def expected_row(page_id: int, url: str, page: str) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return page_id, url, (text := "\n\n".join(filter(None, blocks))), len(text)

    data_dir = str(data_root / "sf0.1")
    actual = queries.page_main_texts(spark, data_dir).collect()
    assert_same_rows(
        actual, [expected_row(*row) for row in PAGES.read(spark, data_dir).collect()]
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_wrapper_finds_main_text_when_single_page_extraction_fails(request, session):
    rows = [(n, f"http://soup.test/{n}", make_unmarked_page(n)) for n in range(12)]
    expected = [(n, "\n\n".join(make_article(n))) for n in range(12)]
    assert main_text(page_expression(rows[0][2])) != expected[0][1]

    long_article = [make_prose(n, 20) for n in range(20_000)]
    edge_cases = [
        (None, None, "<p>no host"),
        (20, "http://soup.test", None),
        (21, "x://y", "<p>".join(long_article)),
    ]
    edge_cases += [(22, "http://copies.test/", "<h2>Same</h2><p>article")] * 5
    expected += [
        (None, "no host"),
        (20, ""),
        (21, "\n\n".join(long_article)),
        *[(22, "Same\n\narticle")] * 5,
    ]
    actual = extract_main_text(
        make_pages_df(request.getfixturevalue(session), rows + edge_cases)
    )
    assert_same_rows(actual.select("page_id", "text").collect(), expected)


def test_wrappers_are_bounded_and_independent_of_partitioning(spark):
    pages = (
        f"<div class={'q' * n}>box</div>{make_unmarked_page(n)}" for n in range(1, 60)
    )
    pages_df = make_pages_df(spark, [(1, "http://a.test/", page) for page in pages])
    single_partition, multi_partition = (
        index_rows_by(
            infer_wrappers(pages_df.repartition(n), wrapper_parts=40), "host"
        )["a.test"].wrapper
        for n in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len(list(Node.from_json(single_partition).walk())) <= 40
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_template_exceeding_max_wrapper_nodes_is_fully_removed(request, session):
    class_names = map("".join, product("jkqvwxy", repeat=3))
    shared_divs = "".join(f"<div class={name}>Box {name}</div>" for name in class_names)

    def make_page(n: int) -> str:
        optional_div = "<div class=f>Save for later</div>" * (n % 2)
        unique_div = f"<div class={'z' * (n + 2)}>box</div>"
        return (
            unique_div
            + shared_divs
            + make_unmarked_page(n).replace("</h1>", f"</h1>{optional_div}")
        )

    assert len(list(page_expression(shared_divs).walk())) > MAX_WRAPPER_NODES
    rows = [(n, f"http://boxes.test/{n}", make_page(n)) for n in range(12)]
    actual = extract_main_text(make_pages_df(request.getfixturevalue(session), rows))
    expected = [(n, "\n\n".join(make_article(n))) for n in range(12)]
    assert_same_rows(actual.select("page_id", "text").collect(), expected)


@pytest.mark.parametrize("ending", ["", "<p>All rights reserved</p>"])
def test_removes_trailing_boilerplate_regardless_of_article_length(spark, ending):
    samples = [
        make_mixed_page(n, length)
        for n, length in enumerate([0] * 7 + [2, 60, 90, 150, 400])
    ]
    rows = [
        (n, f"http://mixed.test/{n}", page + ending)
        for n, (page, _) in enumerate(samples)
    ]
    actual = (
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert_same_rows(actual, [(n, text) for n, (_, text) in enumerate(samples)])


def test_wrapper_stays_compact_across_varied_articles():
    samples = [page_expression(make_mixed_page(n, 60)[0]) for n in range(1000)]
    total_nodes = sum(len(list(sample.walk())) for sample in samples)
    assert len(list(reduce(generalise, samples).walk())) < total_nodes / 20


def test_align_finds_distant_match_without_quadratic_time():
    left, right = (
        [*(Node("div", f"{name}{n}") for n in range(length)), Node("div", "end")]
        for name, length in (("a", 30_000), ("b", 60_000))
    )
    start = time.process_time()
    assert [pair for pair in align(left, right) if all(pair)] == [(left[-1], right[-1])]
    assert time.process_time() - start < 10


def test_handles_hosts_without_shared_template(spark):
    rows = [
        (n, "http://a.test/", f"<div class={'q' * n}>text</div>") for n in range(1, 4)
    ]
    actual = extract_main_text(
        make_pages_df(spark, [*rows, (4, "http://b.test/", "<br>")])
    )
    assert sorted(row.text for row in actual.collect()) == ["", *["text"] * 3]


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
