"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into text blocks at block-level tags. Each block is described by its word
count and link density, those of the blocks before and after it, and the kind of element
that holds it. A decision tree fitted on a small labelled set of pages picks the blocks of
the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import map_texts, table
from recordmill.llm.labelled_pages import LABELLED_PAGES

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|title|textarea|select|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: Elements that run inside a line of text and so don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "col", "area", "base", "embed", "param", "track"}
#: Elements that end an open paragraph.
ENDS_P = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Open elements that a new one ends, as their end tags may be left out, and those it doesn't look beyond.
_ROWS, _LISTS = {"tr", "tbody", "thead", "tfoot"}, {"ul", "ol", "menu", "dl", "table", "td", "th", "section", "article", "aside", "nav"}
ENDS = {
    "li": ({"li"}, _LISTS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _LISTS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(_ROWS - {"tr"}, (_ROWS | {"td", "th"}, {"table"})),
}
#: Names on elements that hold the whole page tell what else it has, such as a sidebar.
WHOLE = {"html", "body"}
MAIN, ASIDE = {"article", "main"}, {"nav", "header", "footer", "aside", "form", "dialog", "button", "fieldset", "menu"}
#: Words in class names, ids and roles of elements that hold no main text.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|notification|alert|popup|modal"
    r"|newsletter|subscribe|subscription|signup|login|search|menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|widget"
    r"|footer|header|masthead|comments?|disqus|repl(?:y|ies)|respond|shar(?:e|ing)|social|related|recommend\w*|toolbar"
    r"|complementary|contentinfo)(?![a-z])",
    re.I,
)
NAMES = re.compile(r"(?:class|id|role|data-role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "holder"]


def text_blocks(page: str | None) -> list[tuple[str, int, float, int, bool]]:
    """Blocks as (text, words, share of linked characters, holder, labelled as main text).

    ``holder`` is 1 inside an article or main element, -1 inside a menu, notice or the like,
    whichever is nearer, and 0 elsewhere. Scripts, styles and comments leave no block.
    """
    page = page or ""
    blocks, parts, linked, holders = [], [], 0, [("", 0, False)]
    in_link, at, still_open = False, 0, Counter()

    def close_block():
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                raw = sum(map(len, parts))
                blocks.append((text, text.count(" ") + 1, linked / raw, holders[-1][1], holders[-1][2]))
        parts, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    def end(names: set[str], within: set[str] = frozenset()) -> bool:
        """Close the nearest open element of ``names``, with all inside it; whether there was one."""
        if any(still_open[n] for n in names):
            for i in range(len(holders) - 1, 0, -1):
                if holders[i][0] in names:
                    still_open.subtract(h[0] for h in holders[i:])
                    del holders[i:]
                    return True
                if holders[i][0] in within:
                    break
        return False

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        if not found[3]:
            continue
        name, closing = found[3].lower(), bool(found[2])
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        close_block()
        if closing:
            # Text after the end tags of the page still belongs to its body.
            if name not in {"html", "body"}:
                end({name})
            continue
        if name in ENDS_P:
            end({"p"}, {"table", "td", "th", "button"})
        if name in ENDS:
            while end(*ENDS[name]):
                pass
        if name not in VOID:
            _, kind, label = holders[-1]
            named = " ".join(filter(None, (x for g in NAMES.findall(found[4]) for x in g)))
            if name in MAIN:
                kind = 1
            elif name in ASIDE and not (name == "header" and kind == 1) or name not in WHOLE and ASIDE_NAMES.search(named):
                kind = -1
            holders.append((name, kind, label or "data-main" in found[4]))
            still_open[name] += 1
    add(page[at:])
    close_block()
    return blocks


def describe(blocks: list[tuple]) -> np.ndarray:
    """The feature rows of a page's blocks; beyond the ends there are empty blocks."""
    own = np.array([[b[1], b[2]] for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, padded[:-2], padded[2:], np.array([[b[3]] for b in blocks], float).reshape(-1, 1)])


def fit_tree(spark: SparkSession, pages: list[str] = LABELLED_PAGES, depth: int = 7) -> tuple:
    """A decision tree over labelled blocks, as nested (feature, threshold, left, right) and verdicts.

    ``pages`` mark the elements that hold main text with ``data-main``.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = []
    for page in pages:
        blocks = text_blocks(page)
        rows += [(*map(float, f), float(b[4])) for f, b in zip(describe(blocks), blocks, strict=True)]
    labelled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(rows, [*FEATURES, "label"])
    )
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, seed=1).fit(labelled)

    def nested(node):
        if node.subtreeDepth() == 0:
            return bool(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._java_obj.rootNode())


def is_main(features: np.ndarray, tree) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree


def main_text(page: str | None, tree) -> str:
    """The article's blocks in page order, joined by single spaces; empty if there are none."""
    blocks = text_blocks(page)
    return " ".join(b[0] for f, b in zip(describe(blocks).tolist(), blocks, strict=True) if is_main(f, tree))


def extract(pages: DataFrame, keep: list[str], html_column: str = "html", tree: tuple | None = None) -> DataFrame:
    """``main_text`` of every whole page, with the ``keep`` columns inside ``row``."""
    tree = fit_tree(pages.sparkSession) if tree is None else tree

    def start():
        return lambda texts: [pa.array([main_text(t, tree) for t in texts], pa.string())]

    return map_texts(pages, start, "main_text string", keep, html_column)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract(table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
