"""Main text of web pages, by gradient-boosted trees over DOM nodes.

Every block-level node gets a probability of being main text from its subtree
density, links, attribute words, depth and siblings.  Decoding picks the
likeliest set of nodes in which nothing below a dropped node is kept.
"""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.html_nodes import BLOCKS, FEATURES, block_texts, node_features, parse
from merchlens.llm.words import slices
from merchlens.sources.tables import read_table

#: Pages that the trees are fitted on, at most.
SAMPLE_PAGES = 400
TREES, DEPTH = 12, 5

#: Page furniture put around and into the training pages: element, class and what it holds.
FURNITURE = (
    ("nav", "menu", "links"), ("div", "navbar", "links"), ("header", "", "short"), ("header", "site-header", "links"),
    ("aside", "", "texts"), ("aside", "sidebar", "links"), ("div", "sidebar-right", "texts"), ("div", "related-posts", "links"),
    ("div", "ad", "short"), ("div", "advert", "texts"), ("div", "sponsored", "short"), ("div", "cookie-notice", "short"),
    ("div", "banner", "texts"), ("form", "search", "short"), ("form", "newsletter", "short"), ("div", "login-box", "links"),
    ("section", "comments", "texts"), ("div", "comment-list", "texts"), ("div", "replies", "texts"), ("div", "share social", "links"),
    ("footer", "", "short"), ("footer", "footer", "links"), ("div", "copyright", "short"), ("ul", "breadcrumb", "links"),
)
ARTICLE = re.compile(r"<(article|main)\b[^>]*>(.*?)(?:</\1\s*>|\Z)", re.S | re.I)
#: Used when no page marks its article.
PLAIN_PAGE = "<article><h1>A heading</h1>" + "<p>Some sentences, one after another. They tell a story.</p>" * 5 + "</article>"


def training_page(html: str, random: Random) -> str:
    """A page with known labels: ``html``'s marked article within other furniture.

    Nodes below ``data-keep=1`` are main text, unless ``data-keep=0`` is nearer.
    Half of the pages lose the article's own tag, so that its shape must do.
    Some have the article's blocks, its bare text or a row of links directly in the body.
    """
    inner = (ARTICLE.search(html) or ARTICLE.search(PLAIN_PAGE)).group(2)
    words = re.sub(r"<[^>]*>", " ", inner).split() or ["text"]

    def some(low: int, high: int) -> str:
        start = random.randrange(len(words))
        return " ".join((words[start:] + words)[: random.randint(low, high)])

    def furniture() -> str:
        tag, name, holds = random.choice(FURNITURE)
        if holds == "links":
            body = "<ul>" + "".join(f"<li><a href='#'>{some(1, 4)}</a></li>" for _ in range(random.randint(2, 9))) + "</ul>"
        elif holds == "short":
            body = some(3, 25)
        else:
            body = "".join(f"<p>{some(5, 80)}</p>" for _ in range(random.randint(1, 5)))
        return f"<{tag} data-keep=0 class='{name}'>{body}</{tag}>"

    blocks = re.split(r"(?=<(?:p|h2|ul|table|div)\b)", inner)
    inline = Random(len(html))
    if inline.random() < 0.5:
        at, name, start = inline.randrange(len(blocks)), inline.choice(("ad", "sponsored", "promo-text")), inline.randrange(len(words))
        advert = f"<span data-keep=0 class='{name}'>{' '.join(words[start : start + inline.randint(1, 12)])}</span>"
        blocks[at] = re.sub(inline.choice((r"(?<=>)", r"(?<=\. )")), lambda _: advert, blocks[at], count=1)
    if random.random() < 0.5:
        blocks.insert(random.randrange(1, len(blocks) + 1), furniture())
    tag, name = random.choice((("article", ""), ("main", ""), ("div", ""), ("div", "post-content"), ("section", "story"), ("div", "x1")))
    before = "".join(furniture() for _ in range(random.randint(1, 4)))
    after = "".join(furniture() for _ in range(random.randint(1, 4)))
    body = f"{before}<{tag} data-keep=1 class='{name}'>{''.join(blocks)}</{tag}>{after}"
    if random.random() < 0.4:
        return f"<body><div class='page'>{body}</div></body>"
    if random.random() < 0.5:
        bare = re.sub(r"<[^>]*>", "<br>", inner) if random.random() < 0.5 else re.sub(r"<(\w+)", r"<\1 data-keep=1", inner)
        body = random.choice((before, "")) + bare + after
    if random.random() < 0.3:
        row = " | ".join(f"<a href='#'>{some(1, 4)}</a>" for _ in range(random.randint(2, 9)))
        body = random.choice((row + body, body + row))
    return f"<body>{body}</body>"


def _labels(nodes: list) -> list[float | None]:
    """1 for main text, 0 for furniture, null for nodes that hold both.

    Text directly in the body of a training page is furniture if it is mostly links.
    """
    marks = {id(nodes[0]): None}
    for node in nodes[1:]:
        own = re.search(r"data-keep=([01])", node.attrs)
        marks[id(node)] = float(own[1]) if own else marks[id(node.parent)] if node.tag else float(2 * node.links < node.size)
    return [marks[id(node)] for node in nodes[1:]]


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", rows: int = SAMPLE_PAGES) -> list[np.ndarray]:
    """Trees fitted on at most ``rows`` pages, chosen by a hash of their id.

    Each tree is an array of nodes: feature (-1 in a leaf), threshold, left, right, value.
    """
    chosen = pages.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id")).limit(rows).distinct()
    sample = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(F.broadcast(chosen), "id")

    def examples(batches):
        for batch in batches:
            rows, labels = [], []
            for page, html in zip(batch["id"].to_pylist(), batch["html"].to_pylist()):
                nodes, _ = parse(training_page(html or "", Random(str(page))))
                for label, row in zip(_labels(nodes), node_features(nodes)):
                    if label is not None:
                        rows.append(row)
                        labels.append(label)
            yield pa.record_batch({"label": pa.array(labels, pa.float64()), "found": pa.array(rows, pa.list_(pa.float64()))})

    data = sample.mapInArrow(examples, "label double, found array<double>").toArrow()
    if not data.num_rows:
        return []
    # The bounded sample is laid out in two partitions: boosting runs many short jobs.
    local = pages.sparkSession.createDataFrame(data).coalesce(2).select("label", array_to_vector("found").alias("features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(local)
    return [_flat(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _flat(root, weight: float) -> np.ndarray:
    out = []

    def visit(node) -> int:
        at = len(out)
        out.append([-1, 0, at, at, weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            out[at][:4] = [split.featureIndex(), split.threshold(), visit(node.leftChild()), visit(node.rightChild())]
        return at

    visit(root)
    return np.array(out, dtype=np.float64)


def probabilities(trees: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Probability of main text for each row of features."""
    margin = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in trees:
        at = np.zeros(len(rows), dtype=np.int64)
        for _ in range(DEPTH):
            feature = tree[at, 0].astype(np.int64)
            left = rows[every, feature] <= tree[at, 1]
            at = np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64)
        margin += tree[at, 4]
    return 1 / (1 + np.exp(-2 * margin))


def decode(nodes: list, chance: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which every kept node's parent is kept too; the root always is."""
    likely = np.log(np.clip(chance, 1e-6, 1 - 1e-6))
    unlikely = np.log(np.clip(1 - chance, 1e-6, 1 - 1e-6))
    numbers = {id(node): k for k, node in enumerate(nodes)}
    keep, drop = [0.0] * len(nodes), [0.0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        keep[k] += likely[k - 1]
        drop[k] += unlikely[k - 1]
        up = numbers[id(nodes[k].parent)]
        keep[up] += max(keep[k], drop[k])
        drop[up] += drop[k]
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[numbers[id(nodes[k].parent)]] and keep[k] >= drop[k]
    return kept


def extract_text(pages: DataFrame, trees: list[np.ndarray], html_col: str = "html") -> DataFrame:
    """``page`` (the input row without its html) and the main ``text`` of every page.

    A null or empty page has an empty text.  Text directly in the body is judged
    like a block; a page without any block element is kept whole.
    """
    held = pages.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        out = []
        for part in slices(iter([pa.record_batch({"html": column})]), "html"):
            parsed = [parse(html or "") for html in part["html"].to_pylist()]
            rows = [row for nodes, _ in parsed for row in node_features(nodes)]
            chance = probabilities(held.value, np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES)))
            at = 0
            for nodes, runs in parsed:
                kept = decode(nodes, chance[at : at + len(nodes) - 1])
                if not any(node.tag in BLOCKS for node in nodes[1:]):
                    kept = [keep or not node.tag for keep, node in zip(kept, nodes)]
                at += len(nodes) - 1
                out.append(block_texts(runs, kept))
        return pa.array(out, pa.string())

    rest = F.struct(F.lit(0).alias("one"), *[F.col(f"`{c}`") for c in pages.columns if c != html_col])
    return pages.select(rest.alias("page"), main_text(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = read_table(spark, data_dir, "pages")
    done = extract_text(pages.select("page_id", "url", "html"), train(pages))
    return done.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
