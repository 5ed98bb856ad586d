"""Main texts of small made-up pages, with and without elements that name their purpose."""

import random

import pytest

from pedalflow.llm.page_text import Page, extract_text, style_tree


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp words", "plain & words"), ("<p>a<p>b<br>c <b>d</b>e", "a\nb c de"),
    ("<title>t</title><script>x='</p>'</script><p>1 &lt; 2 &#228;\n\t z</p>", "1 < 2 ä z"),
    ("<nav><a href=/>x</a></nav><article><h1>T</h1><p><b>One.<br><p>Two.</article><footer>&copy; me</footer>", "T\nOne.\nTwo."),
    ("<header>Site</header><main><header><h1>T</h1></header>Text <span class='ad'><span>buy</span> now</span>here"
     "<section id=comments><article>Nice!</article></section></main><div>Elsewhere</div>", "T\nText here"),
    ("<body class=has-sidebar><div class='with-sidebar'><p>Stay</p><p class=cookie-notice>Go</p></div><aside>Go</aside><form>Go</form>", "Stay"),
    ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p>cut off <a hre", "one\ntwo\na\nb\ncut off"),
    ("<p>a</b></i></p></div>b<!-- c --><![CDATA[d]]><p>e", "a\nb\ne"), ("<div>" * 5_000 + "deep", "deep"),
])
def test_one_page(html, text):
    assert Page(html).text() == text


def page(draw, host, article):
    """A page without telling names: its menu links anew, its slogan is the host's, its article its own."""
    links = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in draw.choices("abcdefgh", k=5))
    paragraphs = "".join(f"<p>{p}</p>" for p in article)
    return f"<div class=x1><ul>{links}</ul></div><div class=x2><p>Welcome to {host}</p></div><div class=x3>{paragraphs}</div><div class=x4>Call us!</div>"


def test_branches_that_are_the_same_on_all_pages_go(spark):
    draw = random.Random(2)
    rows, texts = [], {}
    for i in range(90):
        host = "big.example" if i < 60 else f"small{i}.example"
        article = [" ".join(draw.choices("lorem ipsum dolor sit amet".split(), k=6)) for _ in range(draw.randrange(1, 9))]
        rows.append((i, f"http://{host.upper()}/{i}", page(draw, "us", article), "x", "y"))
        texts[i] = "\n".join(article)
    # A host whose pages are all alike keeps its text.
    rows += [(100 + i, "http://same.example/", "<div class=x9><p>Always this.</p></div>", "x", "y") for i in range(20)]
    rows += [(200, None, None, None, None), (201, "http://big.example/", "", "x", "y"), (201, "no host", "<p>Alone</p>", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, place string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "html", "place", "text"]
    found = [(r.page_id, r.text) for r in got.collect()]
    assert len(found) == len(rows)
    assert {i: t for i, t in found if i < 90} == texts
    assert {t for i, t in found if 100 <= i < 200} == {"Always this."}
    assert sorted(t for i, t in found if i >= 200) == ["", "", "Alone"]
    assert extract_text(pages.limit(0)).count() == 0


def test_importance_is_the_mean_entropy(spark):
    rows = [("h", f"<div class=a>{i % 2}</div><div class=b><p>{i}</p>{'<p>x</p>' * i}</div>") for i in range(16)]
    tree = style_tree(spark.createDataFrame(rows, "host string, html string")).collect()
    # One branch has two texts and one look: entropies 1/4 and 0. The other differs in both on every page.
    assert sorted(round(r.importance, 6) for r in tree) == [0.125, 1.0] and {r.pages for r in tree} == {16}
