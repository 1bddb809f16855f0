"""Blocks of odd markup, the chain field against all labellings, and whole pages."""

import itertools
import random
import time

import pytest

from farebox.llm.chain_field import ChainField, fit_chain_field
from farebox.llm.html_blocks import text_blocks
from farebox.llm.page_text import extract_main_text, fit_page_field, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body><nav><ul><li><a href="/a">Menu<li><a href="/b">More</ul></nav><!-- <p>no</p> --><div class="ad">Buy chairs today.</div>
<article><h1>On rivers</h1><p><b>The river   rose&nbsp;in spring &amp; fell<br>again in May.<p>Nobody was surprised by that.
<a title="x > y" href="#">A link</a> in a sentence.</p></article><footer>&copy; nobody</footer>"""


def test_blocks():
    assert [b.text for b in text_blocks(PAGE)] == [
        "Menu", "More", "Buy chairs today.", "On rivers", "The river rose in spring & fell again in May.",
        "Nobody was surprised by that. A link in a sentence.", "© nobody",
    ]
    for odd in (None, "", "<", "<p", "a < b", "</p></div>", "<script>x", "<a href='x>y", "<p>" * 3000 + "deep"):
        assert all(b.text for b in text_blocks(odd))


def test_decoding_finds_the_best_labelling():
    source = random.Random(5)
    field = ChainField({f: source.uniform(-2, 2) for f in "abcd"}, [[0.4, -0.9], [-0.3, 1.1]])
    for length in range(1, 8):
        chain = [{f for f in "abcd" if source.random() < 0.5} for _ in range(length)]

        def value(labels):
            own = sum(field.weights[f] for y, item in zip(labels, chain) if y for f in item)
            return own + sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=length), key=value)
        assert field.decode(chain) == list(best)
    assert field.decode([]) == []


def test_field_learns_from_neighbours():
    """Plain items take the label of the last telling one before them."""
    source, chains, labels = random.Random(6), [], []
    for _ in range(100):
        now, chain, truth = 0, [], []
        for place in range(12):
            item = source.choice(["on", "off"]) if place == 0 else source.choice(["on", "off", "x", "x", "x"])
            now = {"on": 1, "off": 0}.get(item, now)
            chain.append({item})
            truth.append(now)
        chains.append(chain)
        labels.append(truth)
    field = fit_chain_field(chains, labels)
    assert field.decode([{"off"}, {"x"}, {"on"}, {"x"}, {"x"}]) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("repeat", [1, 3])
def test_pages(spark, repeat):
    long = "<article>" + "<p>One more line of the story.</p>" * 5_000 + "</article>"
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav>Menu</nav>", "x"), (None, "u", long, "x")]
    table = spark.createDataFrame(rows * repeat, "page_id long, url string, html string, text string")
    got = extract_main_text(table).collect()
    assert len(got) == 5 * repeat
    by_id = {r.page_id: r.text for r in got}
    assert by_id[1].startswith("On rivers The river rose") and by_id[1].endswith("in a sentence.")
    assert (by_id[2], by_id[3], by_id[4]) == ("", "", "")
    assert by_id[None].count("One more line of the story.") == 5_000
    assert extract_main_text(table.limit(0)).count() == 0


def test_formulas_stay_in_their_sentence():
    page = (
        "<p>So <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn><mspace/><mi>b</mi></mrow>"
        '<annotation encoding="TeX">a = 2 b</annotation></semantics></math> holds.</p><p>Next.</p>'
    )
    blocks = text_blocks(page)
    assert [b.text for b in blocks] == ["So a=2b holds.", "Next."]
    assert [name for name, _ in blocks[1].around] == ["p"]


def test_unclosed_elements_take_time_in_proportion():
    """Made-up pages of elements that never end, with names of their own or unmatched closing tags."""
    field = fit_page_field([])
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(letters[n // 26**k % 26] for k in range(4)) for n in range(20_000)]
    for page in (
        "".join(f'<div class="{name}">word</i> ' for name in names),
        "<li><ul>" + "<div>" * 50_000 + "<li>item</li></section>" * 20_000,
    ):
        start = time.process_time()
        assert len(text_blocks(page)) == 20_000
        main_text(page, field)
        assert time.process_time() - start < 20
