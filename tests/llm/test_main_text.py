"""Main text of made-up pages: what is kept, how blocks are read, and the field's sums and best path."""

import itertools
import random

import numpy as np
import pytest

from pumpwatch.llm import main_text

WORDS = "river stone window garden letter morning paper silver bridge market candle winter".split()


def _page(pick, i, tag="article"):
    line = lambda n: " ".join(pick.choices(WORDS, k=n)).capitalize() + "."
    paragraphs = [line(pick.randint(2, 60)) for _ in range(pick.randint(1, 9))]
    title = line(4)
    html = f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>{line(1)}</a></li></ul></nav><div class=ad>{line(6)}</div>"
    html += f"<{tag}><h1>{title}</h1>" + "".join(f"<p>{p.replace(' ', '&#32; ', 1)}" for p in paragraphs) + f"</{tag}><footer>{line(5)}</footer>"
    return i, html + "</body></html>" * (i % 2), "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def field(spark):
    pick = random.Random(1)
    pages = [_page(pick, i)[:2] for i in range(120)] + [(500, None), (501, "")]
    return main_text.fit(spark.createDataFrame(pages, "page_id long, html string"))


def test_unseen_pages(spark, field):
    pick = random.Random(2)
    rows = [_page(pick, i) for i in range(150)]
    odd = [(900, None, ""), (901, "", ""), (902, "<p", ""), (903, "<script>var a='<p>no</p>'</script>", "")]
    pages = spark.createDataFrame([(i, h, "clash") for i, h, _ in rows + odd], "page_id long, html string, text string")
    found = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text(pages, field)).collect()}
    assert found == {i: text for i, _, text in rows + odd}


def test_a_page_without_marks_and_with_comments(field):
    html = (
        "<ul class=menu><li><a href=a>Home</a><li><a href=b>News</a></ul><div id=content><h2>A title</h2><p>The first paragraph of a story,"
        " with some words.<p>And the second one, which is just as long.</div><div class=comments><p>I don't agree with this.</p></div><footer>2020</footer>"
    )
    assert field.extract(html) == "A title\nThe first paragraph of a story, with some words.\nAnd the second one, which is just as long."


PARAGRAPHS = ["The river was high that morning, and the bridge had been closed.", "Nobody crossed it until the evening, when the water fell again.", "Short line."]


@pytest.mark.parametrize("head", ["<head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title>", "<html><head><style>p{}</style></head><body>", ""])
@pytest.mark.parametrize("shape", ["<div>{0}</div><div>{1}</div><div>{2}</div>", "<div><p>{0}<p>{1}<p>{2}</div>", "<div>{0}<br><br></div><p>{1}</p>{2}", "<article><p>{0}<p>{1}<p>{2}</article>"])
def test_open_heads_and_containers_without_names_keep_their_text(field, head, shape):
    html = head + "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>" + shape.format(*PARAGRAPHS)
    assert field.extract(html) == "\n".join(PARAGRAPHS)


def test_text_right_after_an_open_head(field):
    assert field.extract(f"<head>{PARAGRAPHS[0]}") == PARAGRAPHS[0]
    assert field.extract(f"<div>{PARAGRAPHS[1]}</div>") == PARAGRAPHS[1]


def test_blocks_read_references_and_white_space():
    html = "<div>a &amp; b&nbsp;\n <b>c</b><br>d<p>e &lt;p&gt; &eacute<table><tr><td>f<td>g</table><textarea>h</textarea>i"
    assert [text for text, _, _ in main_text.leaf_blocks(html)] == ["a & b c d", "e <p> é", "f", "g", "i"]


def test_best_path_and_expected_labels_equal_enumeration():
    source = np.random.default_rng(3)
    field = main_text.MainTextField([([["a"], ["b"], ["c"], ["a", "c"]], [0, 1, 1, 0])], rounds=1)
    field.weights, field.change = source.normal(size=field.weights.shape), source.normal(size=(2, 2))
    page = [["a"], ["b"], ["a", "b"], ["c"], ["b", "c"]]
    scores = np.array([field.weights[field.codes(block)].sum(axis=0) for block in page])
    value = {
        labels: sum(scores[i, k] for i, k in enumerate(labels)) + sum(field.change[a, b] for a, b in zip(labels, labels[1:]))
        for labels in itertools.product((0, 1), repeat=5)
    }
    assert tuple(map(int, field.keep(page))) == max(value, key=value.get)
    mass = sum(np.exp(v) for v in value.values())
    expected, _ = field._expected(scores, np.arange(6))
    for i in range(5):
        assert np.isclose(expected[i, 1], sum(np.exp(v) for labels, v in value.items() if labels[i]) / mass)


def test_training_pages_differ(spark, monkeypatch):
    monkeypatch.setattr(main_text, "MainTextField", list)
    pages = [f"<article><p>{'word ' * n}</p></article><p>end</p>" * n for n in (1, 2, 3)]
    examples = main_text.fit(spark.createDataFrame([(p,) for p in pages * 5], "html string"), training_pages=3)
    assert sorted(len(labels) for _, labels in examples[:3]) == [2, 4, 6]
