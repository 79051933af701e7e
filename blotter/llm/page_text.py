"""The main text of web pages, by a graphical model over their element tree.

Every element is either content or not.  Its own features speak for one or the
other, and potentials between parent and child make neighbours agree.  The
graph is a tree, so one pass of messages upward and one downward gives exact
marginals.  Weights are trained on pages whose markup itself says where the
article is; they start from what names of elements and classes usually mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text; all others separate blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements in which an open paragraph goes on; a block of any other kind ends it.
HOLDERS = frozenset("article aside blockquote body button div fieldset figure footer form header li main nav section "
                    "table td th".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that never hold the main text.
OTHER = frozenset("aside button canvas datalist dialog footer form head header iframe menu nav noscript object option "
                  "script select style svg template textarea title".split())
#: Words in a class, id or role that name parts other than the article, and parts that belong to it.
OTHER_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|"
    r"footer|form|gdpr|header|login|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|"
    r"popup|promo|promoted|promotion|recommended|related|replies|reply|respond|share|sharing|sidebar|signup|social|"
    r"sponsor|sponsored|subscribe|subscription|toolbar|widget)(?:$|[^a-z])")
ARTICLE_NAMES = re.compile(r"(?:^|[^a-z])(?:article|content|entry|main|post|story)(?:$|[^a-z])")

FEATURES = ("bias", "article_tag", "other_tag", "article_name", "other_name", "paragraph", "item", "heading", "link",
            "inline", "text", "sentence", "links_below", "root")
#: Weights before training, and how strongly training holds on to them.
_PRIOR = dict(article_tag=4.0, other_tag=-8.0, article_name=4.0, other_name=-8.0, paragraph=0.5)
_HOLD = 2.0
#: Pages the model is fitted on, and the longest page, in characters, among them.
SAMPLE_PAGES, SAMPLE_LENGTH = 300, 200_000
_BATCH_NODES = 200_000


class PageTree(HTMLParser):
    """Elements of a page in order: parent, tag and names of each, and its pieces of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names = [-1], ["html"], [""]
        self.pieces: list[tuple[int, str]] = []
        self.open, self.paragraph, self.count = [0], [0], Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
            if self.paragraph[-1] and tag not in VOID:
                self._end(self.paragraph[-1])
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.names.append(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        if tag not in VOID:
            self.open.append(len(self.tag) - 1)
            self.paragraph.append(len(self.open) - 1 if tag == "p" else 0 if tag in HOLDERS else self.paragraph[-1])
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            at = len(self.open) - 1
            while self.tag[self.open[at]] != tag:
                at -= 1
            self._end(at)
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))

    def _end(self, at: int) -> None:
        for node in self.open[at:]:
            self.count[self.tag[node]] -= 1
        del self.open[at:], self.paragraph[at:]

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


@dataclass
class Forest:
    """Element trees side by side: each node's parent (-1 for roots), depth and features."""

    parent: np.ndarray
    features: np.ndarray

    def __post_init__(self) -> None:
        depth = np.zeros(len(self.parent), np.int64)
        for node, parent in enumerate(self.parent.tolist()):  # parents come before their children
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]

    @staticmethod
    def of(trees: list[PageTree]) -> Forest:
        starts = np.cumsum([0, *(len(t.tag) for t in trees)])
        parents = [np.where((p := np.array(t.parent)) < 0, -1, p + start) for t, start in zip(trees, starts)]
        return Forest(np.concatenate(parents), np.concatenate([node_features(t) for t in trees]))


def node_features(tree: PageTree) -> np.ndarray:
    """One row of ``FEATURES`` for each element; being in another part of the page is passed on to all below."""
    own, linked, below = np.zeros(len(tree.tag)), np.zeros(len(tree.tag)), np.zeros(len(tree.tag))
    sentence = np.zeros(len(tree.tag))
    for node, text in tree.pieces:
        own[node] += len(text.strip())
        sentence[node] += any(mark in text for mark in ".!?。")
    below += own
    linked += own * np.array([t == "a" for t in tree.tag])
    for node in range(len(tree.tag) - 1, 0, -1):
        below[tree.parent[node]] += below[node]
        linked[tree.parent[node]] += linked[node]
    names = [re.sub("([a-z])([A-Z])", r"\1 \2", n).lower() for n in tree.names]
    rows = np.array([(1, t in ARTICLE, t in OTHER, bool(ARTICLE_NAMES.search(n)), bool(OTHER_NAMES.search(n)), t == "p",
                      t == "li", t[0] == "h" and t[1:].isdigit(), t == "a", t in INLINE)
                     for t, n in zip(tree.tag, names)], float)
    named, other = rows[:, 1] > 0, rows[:, [2, 4]]
    for node in range(len(tree.tag) - 1, 0, -1):  # a form or the like around a whole article says nothing
        if named[node]:
            named[tree.parent[node]] = True
    other[named & (rows[:, 1] == 0)] = 0
    for node in range(1, len(tree.tag)):  # what lies in a menu or among comments belongs to it
        other[node] = np.maximum(other[node], other[tree.parent[node]])
    rows[:, [2, 4]] = other
    root = np.zeros(len(tree.tag))
    root[0] = 1
    return np.column_stack([rows, np.log1p(own) / 5, sentence > 0, linked / np.maximum(below, 1), root])


@dataclass
class TreeModel:
    """``unary`` weighs features for content; ``pair`` scores [kind of child][parent's state][child's state]."""

    unary: np.ndarray
    pair: np.ndarray

    @staticmethod
    def kinds(forest: Forest) -> np.ndarray:
        """0 for blocks, 1 for inline elements, 2 for those named as another part: these say nothing of their parent."""
        inline, *other = (forest.features[:, FEATURES.index(f)] > 0 for f in ("inline", "other_tag", "other_name"))
        return np.where(other[0] | other[1], 2, inline.astype(int))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each node is content, and of each pair of states with its parent, by sum-product."""
        kind = self.kinds(forest)
        inner = np.zeros((len(forest.parent), 2))
        inner[:, 1] = forest.features @ self.unary
        up = np.zeros_like(inner)
        for level in reversed(forest.levels):
            up[level] = np.logaddexp.reduce(self.pair[kind[level]] + inner[level][:, None, :], axis=2)
            np.add.at(inner, forest.parent[level], up[level])
        belief, pairs = inner.copy(), np.zeros((len(inner), 2, 2))
        for level in forest.levels:
            rest = belief[forest.parent[level]] - up[level]  # the parent's belief without this child's message
            joint = rest[:, :, None] + self.pair[kind[level]] + inner[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


def prior_model() -> TreeModel:
    """What the names of elements and classes usually mean, and that children mostly agree with their parents."""
    return TreeModel(np.array([_PRIOR.get(f, 0.0) for f in FEATURES]),
                     np.array([[[2.0, -2.0], [0.0, 2.0]], [[3.0, -3.0], [-1.0, 3.0]], [[0.0, 0.0], [0.0, 0.0]]]))


def marked_content(tree: PageTree) -> np.ndarray | None:
    """Which elements lie in the article by the page's own markup; None for pages that do not say."""
    if not ARTICLE & set(tree.tag):
        return None
    inside = np.zeros(len(tree.tag), bool)
    features = node_features(tree)
    other = (features[:, FEATURES.index("other_tag")] + features[:, FEATURES.index("other_name")]) > 0
    for node in range(1, len(tree.tag)):
        inside[node] = not other[node] and (tree.tag[node] in ARTICLE or inside[tree.parent[node]])
    return inside


def fit(trees: list[PageTree], labels: list[np.ndarray], steps: int = 200) -> TreeModel:
    """The model under which the labels are most likely, held near the prior one.

    Each page is also shown with its article element unnamed, so that the
    model learns to find articles in pages that do not name them.
    """
    model, prior = prior_model(), prior_model()
    if not trees:
        return model
    forest = Forest.of(trees + trees)
    half = len(forest.parent) // 2
    forest.features[half:, FEATURES.index("article_tag")] = 0
    truth = np.concatenate(labels + labels).astype(int)
    child = np.flatnonzero(forest.parent >= 0)
    kind = model.kinds(forest)
    seen = np.zeros_like(model.pair)
    np.add.at(seen, (kind[child], truth[forest.parent[child]], truth[child]), 1)
    squares = [np.zeros_like(model.unary), np.zeros_like(model.pair)]
    for _ in range(steps):
        content, pairs = model.marginals(forest)
        expected = np.stack([pairs[child][kind[child] == k].sum(axis=0) for k in range(3)])
        slopes = [forest.features.T @ (truth - content) - _HOLD * (model.unary - prior.unary),
                  seen - expected - _HOLD * (model.pair - prior.pair)]
        slopes[1][2] = 0
        for weights, slope, square in zip((model.unary, model.pair), slopes, squares):
            square += slope * slope
            weights += 0.3 * slope / np.sqrt(square + 1e-9)
    return model


def train_page_model(pages: DataFrame, html_col: str = "html") -> TreeModel:
    """Fit the model on ``SAMPLE_PAGES`` pages that name their article, chosen by a hash of their content."""
    html = F.col(html_col)
    named = pages.select(html.alias("html")).where(
        html.rlike("(?i)<(article|main)[\\s>]") & (F.length(html) <= SAMPLE_LENGTH))
    rows = named.orderBy(F.xxhash64("html"), "html").limit(SAMPLE_PAGES).collect()
    trees = [PageTree(row["html"]) for row in rows]
    marks = [marked_content(tree) for tree in trees]
    known = [(t, m) for t, m in zip(trees, marks) if m is not None]
    return fit([t for t, _ in known], [m for _, m in known])


def content_texts(trees: list[PageTree], model: TreeModel) -> list[str]:
    """The text of each page's content elements: white space is one space, blocks are joined by one."""
    content, _ = model.marginals(Forest.of(trees))
    texts, start = [], 0
    for tree in trees:
        keep = content[start:start + len(tree.tag)] >= 0.5
        start += len(tree.tag)
        texts.append(" ".join("".join(text for node, text in tree.pieces if text == " " or keep[node]).split()))
    return texts


def extract_text(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the main text) and ``n_chars`` in place of the page's source.

    Whole pages are read.  Null and empty pages, and pages without an article,
    have an empty text.  Columns that already have the new names are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    fields = [pages.schema[c] for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            trees: list[PageTree] = []
            for html in batch.column(0):
                trees.append(PageTree(html.as_py() or ""))
                if sum(len(t.tag) for t in trees) > _BATCH_NODES or len(trees) == 64:
                    texts += content_texts(trees, model)
                    trees = []
            if trees:
                texts += content_texts(trees, model)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "text string", "n_chars long"])
    return pages.select(html_col, *kept).mapInArrow(run, schema)
