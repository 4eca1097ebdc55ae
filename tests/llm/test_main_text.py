import os

import duckdb
import pytest

from recordmill.llm.main_text import FEATURES, extract, fit_tree, main_text, text_blocks


@pytest.fixture(scope="module")
def tree(spark):
    return fit_tree(spark)


#: Made-up pages with the text that a reader would take from them.
PAGES = [
    (None, ""),
    ("", ""),
    ("<nav><a href='/'>Home</a></nav><footer>x &copy; y</footer>", ""),
    ("<header><h1>Site</h1></header><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<br>four</article><aside>no</aside>", "A & B Onetwo three four"),
    ("<main><p>Yes.</p><div id='comments'><p>A reader's long comment about all of this, with many words in it</p></div><p>End</p></main>", "Yes. End"),
    ("<article><p>5 < 6 and &lt;b&gt; &eacute;&#233;</p><script>var t='</p>'; if (a<b) x()</script><style>p{}</style><!-- <p>no</p> --></article>", "5 < 6 and <b> éé"),
    ("<div class='cookie-banner'>We use cookies and so on and so forth on this page for all</div><article><p>Text", "Text"),
    ("<article><header><h1>Title</h1></header><form>Name <input></form><p>Body</p><div class='share'>Share this</div></article>", "Title Body"),
    ("<article><p>One</p><p class='share'>Share this</p><p>Two</p><ul><li class='ad'>Buy<li>Three</ul><p class='promo'>Now<div>Four</div></article>", "One Two Three Four"),
    ("<html><head><title>T</title><meta charset=x><body class='right-sidebar'><article class='post comments-open'><p>Text</article>", "Text"),
    ("<main><table><tr><td class='sidebar'><table><tr><td>Links</table>More<td>Text<tr><td>End</table><p>Last</main>", "Text End Last"),
]


@pytest.mark.parametrize("page, expected", PAGES)
def test_made_up_pages(tree, page, expected):
    assert main_text(page, tree) == expected


FURNITURE = [
    "<nav><ul><li><a href='/'>{}</a></li></ul></nav>", "<footer><p>{}</p></footer>", "<header>{}</header>", "<aside>{}</aside>",
    "<div class='cookie-notice'>{}</div>", "<div class='ad'><p>{}</p></div>", "<section class='comments'><p>{}</p></section>",
    "<form><p>{}</p></form>", "<div id='sidebar'><div>{}</div></div>", "<div><a href='/'>{}</a></div>",
]


@pytest.mark.parametrize("size", [5, 50, 500])
@pytest.mark.parametrize("furniture", FURNITURE)
def test_furniture_of_any_length_stays_out(tree, furniture, size):
    other = furniture.format(" ".join(["word"] * size))
    own = "<p>" + " ".join(["text"] * 40) + "</p>"
    for before, after in (("<article>", "</article>"), ("<main>", "</main>"), ("", "")):
        page = f"<body>{other}{before}{own}<p>Short.</p>{own}{after}{other}"
        assert main_text(page, tree).split() == ["text"] * 40 + ["Short."] + ["text"] * 40


def test_the_tree_looks_at_links_and_neighbours(tree):
    def features(node):
        return {node[0]} | features(node[2]) | features(node[3]) if isinstance(node, tuple) else set()

    used = {FEATURES[i] for i in features(tree)}
    assert "links" in used and used & {"words_before", "links_before", "words_after", "links_after"}


def test_labels_end_with_their_element():
    labels = {b[0]: b[4] for b in text_blocks("<body><p data-main class='text'>Yes</p><div>Next page</div>")}
    assert labels == {"Yes": True, "Next page": False}


def test_long_and_broken_markup_ends(tree):
    assert len(main_text("<article><p>" + "word " * 200_000, tree)) == 999_999
    assert text_blocks("<" * 20_000)[0][0] == "<" * 20_000
    assert main_text("<article>" + "<p title=\"a>b\">x</p>" * 3, tree) == "x x x"


def test_shipped_pages_give_their_articles(spark, data_root, tree):
    path = os.path.join(data_root, "sf0.001", "pages.parquet")
    articles = duckdb.sql(f"SELECT page_id, regexp_extract(html, '<article>(.*)</article>', 1, 's') FROM '{path}'").fetchall()
    found = {r["row"]["page_id"]: r["main_text"] for r in extract(spark.read.parquet(path), ["page_id"], tree=tree).collect()}
    for page_id, article in articles:
        whole = " ".join(b[0] for b in text_blocks(article))
        assert found[page_id] == whole


def test_an_empty_table(spark, tree):
    pages = spark.createDataFrame([], "page_id long, html string, main_text string")
    assert extract(pages, ["page_id", "main_text"], tree=tree).collect() == []
