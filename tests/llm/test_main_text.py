"""Main texts of made-up pages whose parts are known."""

from __future__ import annotations

import html
import random

import pytest

from parcelvault.llm.main_text import counted, learned, main_text, page_texts

PAGES = "page_id long, url string, html string, text string, n_chars int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcé&<ж", k=rng.randint(1, 7))) for _ in range(n))


def page(rng: random.Random, mark: str) -> tuple[str, str]:
    """A page with menu, notice, advert, side bar, comments and footer around an article, and the article's text."""
    links = "".join(f'<li><a href="/{k}">{html.escape(words(rng, 2))}</a>' for k in range(rng.randint(3, 9)))
    aside = lambda of: f"<div {of}><p>{html.escape(words(rng, rng.randint(3, 60)))}</p></div>"
    texts = [words(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 9))]
    content = []
    for t in texts:
        raw = html.escape(t).split(" ")
        raw[rng.randrange(len(raw))] += "<!-- <p>no --><b></b>\n\t"
        content.append(rng.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</ul>"]).format("\n ".join(raw)))
        if rng.random() < 0.2:
            content.append(rng.choice([aside('class="ad"'), "<form>Your mail: <input name=m></form>", "<script>'<p>no</p>'</script>"]))
    top = f'<!DOCTYPE html><title>no</title><body><header>Site</header><nav><ul>{links}</ul></nav>{aside("id=cookie-notice")}'
    end = f'{aside("class=sidebar")}<section class="comments">{aside("")}</section><footer>&copy; us</footer></body>'
    return f"{top}<{mark}>{''.join(content)}</{mark}>{end}", "\n\n".join(texts)


def test_main_text_of_marked_and_other_pages():
    rng = random.Random(1)
    counts = sum((counted(page(rng, "article")[0]) for _ in range(100)), start=counted(""))
    weights = learned(counts)
    for mark in ["article"] * 200 + ["main"] * 50:
        raw, text = page(rng, mark)
        assert main_text(raw, weights) == text
    # Without a mark, lists and headings at either end may be lost; most pages stay whole.
    others = [page(rng, "div") for _ in range(200)]
    assert sum(main_text(raw, weights) == text for raw, text in others) > 150


def test_weights_come_from_labelled_pages():
    """An element that is only known from labelled pages to stand outside articles."""
    labelled = "<article><p>" + "word " * 300 + '</p></article><div class="zzz">' + "other " * 900 + "</div>"
    other = '<div><p>the text</p></div><div class="zzz">some more words that are not the text</div>'
    assert main_text(other, learned(counted(labelled))) == "the text"
    assert main_text(other, learned({})) != "the text"


@pytest.mark.parametrize(("raw", "text"), [
    ("", ""), ("plain", "plain"), ("a < b", "a < b"), ("<p>a", "a"), ("<p>a<p>b<p", "a\n\nb"), ("<script>a", ""), ("<style>a</style >b", "b"),
    ("<p>wo<i>rd</i><br>x &amp;lt; &#233; &nope; &amp</p>", "word x &lt; é &nope; &"), ('<p title="a>b">c</p>', "c"), ("<div hidden>a</div>b", "b"),
    ("<article><header><h1>T</h1><i>by</i></header>a<footer>f</footer></article>", "T\n\na"), ("<nav>only a menu</nav>", ""), ("</p></div>a</b>", "a"),
    ("<p>" + "long " * 300000, ("long " * 300000).strip()), ("<b>" * 3000 + "deep", "deep"),
])
def test_odd_pages(raw, text):
    assert main_text(raw, learned({})) == text


def test_table_of_pages(spark):
    rng = random.Random(2)
    made = [page(rng, "article") for _ in range(40)]
    rows = [(k, f"u{k}", raw, "clash", 1) for k, (raw, _) in enumerate(made)] + [(None, None, None, None, None), (7, "u7", made[7][0], None, None)]
    expected = [(k, f"u{k}", text, len(text)) for k, (_, text) in enumerate(made)] + [(None, None, "", 0), (7, "u7", made[7][1], len(made[7][1]))]
    got = page_texts(spark.createDataFrame(rows, PAGES).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert page_texts(spark.createDataFrame([], PAGES)).collect() == []
