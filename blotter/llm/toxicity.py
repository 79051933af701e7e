"""Toxicity by classifier chains over word stems.

The categories are predicted one after another by linear models; each later
model also sees the probabilities of the categories before it.  While
training, those probabilities come from models that have not seen the row
(out-of-fold), as they will in use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.labels import sample_per_class
from blotter.llm.store import stored

#: Labelled documents per class that the chain is fitted on, and word features it may use.
SAMPLE_PER_CLASS = 6_000
VOCABULARY = 800
FOLDS = 4
#: Stems that a task counts before it passes them on, and documents scored at a time.
HELD_STEMS = 100_000
SCORED_ROWS = 512
#: Letters and marks of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
             "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
             "\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(rf"[^\W\d_{_UNSPACED}]+")
_RUN = re.compile(f"[{_UNSPACED}]+")
#: Longest feature, in characters, of such a run.
_PIECE = 5
_SHAPE = 5


def stems(word: str) -> list[str]:
    """The word itself, its beginnings and its endings; offensive stems take many endings and end many compounds.

    Of a piece of unspaced text, only the beginnings: another piece starts at each next character.
    """
    if _RUN.match(word):
        return [word[:n] for n in range(min(2, len(word)), len(word) + 1)]
    lengths = range(4, min(len(word), 7) + 1)
    return [word + "$", *(word[:n] for n in lengths), *(word[-n:] + "$" for n in lengths if n < len(word))]


def word_set(text: str | None) -> set[str]:
    """The words of a text, and the pieces that start at each character of its unspaced runs."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    if not text.isascii():
        for run in _RUN.finditer(text):
            start, stop = run.span()
            words.update(text[k:min(k + _PIECE, stop)] for k in range(start, max(stop - 1, start + 1)))
    return words


def shape(text: str | None) -> list[float]:
    """How much of a text is symbols, digits, white space and lines, and its log length."""
    text = text or ""
    n = max(len(text), 1)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    symbol = ((data > 32) & (data < 48)) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | (
        (data > 122) & (data < 128))
    return [float(symbol.sum()) / n, float(((data >= 48) & (data <= 57)).sum()) / n,
            float((data <= 32).sum()) / n, float((data == 10).sum()) / n, float(np.log1p(len(text))) / 10]


def fit_logistic(x: np.ndarray, y: np.ndarray, shares: np.ndarray, l2: float = 2e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression (the last one is the bias), by accelerated gradient steps.

    Each row counts in proportion to its entry in ``shares``.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w = momentum = np.zeros(x.shape[1], x.dtype)
    y, shares = y.astype(x.dtype), (shares / shares.sum()).astype(x.dtype)
    rate = x.dtype.type(4 / max(float(np.square(x).sum(axis=1) @ shares), 1.0))
    for k in range(steps):
        ahead = w + x.dtype.type(k / (k + 3)) * (w - momentum)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        penalty = x.dtype.type(l2) * ahead
        penalty[-1] = 0
        momentum, w = w, ahead - rate * (x.T @ ((p - y) * shares) + penalty)
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class ClassifierChain:
    """Linear models for ``categories`` in order; ``features`` maps stems to columns."""

    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray] = field(default_factory=list)
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def row(self, text: str | None) -> np.ndarray:
        x = np.zeros(len(self.features) + _SHAPE)
        if len(self.known) > 300_000:
            self.known.clear()
        found: set[int] = set()
        for word in word_set(text):
            if (columns := self.known.get(word)) is None:
                columns = self.known[word] = tuple(self.features[s] for s in stems(word) if s in self.features)
            if columns:
                found.update(columns)
        x[list(found)] = 1
        x[len(self.features):] = shape(text)
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of all categories, each fed to the next."""
        for w in self.weights:
            x = np.column_stack([x, probability(x, w)])
        return x[:, x.shape[1] - len(self.weights):]


def fit_chain(x: np.ndarray, y: np.ndarray, shares: np.ndarray, categories: list[str],
              features: dict[str, int]) -> ClassifierChain:
    """Train the chain; the columns of ``y`` are the categories, ``shares`` says how much each row counts."""
    chain = ClassifierChain(categories, features)
    fold = np.arange(len(x)) % FOLDS
    for k in range(len(categories)):
        chain.weights.append(fit_logistic(x, y[:, k], shares))
        if k == len(categories) - 1:  # no later model needs its probabilities
            break
        held = np.zeros(len(x), x.dtype)
        for f in range(FOLDS):
            rest = fold != f
            held[~rest] = probability(x[~rest], fit_logistic(x[rest], y[rest, k], shares[rest]))
        x = np.column_stack([x, held])
    return chain


def train_toxicity_model(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id",
                         text_col: str = "text", per_class: int = SAMPLE_PER_CLASS) -> ClassifierChain:
    """Fit a chain for ``categories`` (a condition on ``labels`` for each), the target last.

    About ``per_class`` labelled documents with and as many without the last
    category are used, whole.  Each counts for all the labelled documents that
    it stands for, so probabilities keep to the share of the categories among
    the labels, however many there are.  Stems enter by their chi-squared
    statistic on that sample.  Documents without a text or a label are left out.
    """
    names = list(categories)
    marks = labels.select(id_col, *(F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in categories.items()))
    marks = marks.groupBy(id_col).agg(*(F.max(n).alias(n) for n in names))
    chosen = sample_per_class(marks, names[-1], F.col(id_col), per_class, "_weight")
    # The sample is bounded by per_class, so no text is shuffled to find it, and its rows are read once.
    rows = stored(docs.where(F.col(text_col).isNotNull()).select(id_col, text_col).join(
        F.broadcast(chosen), id_col).select(text_col, F.array(*names).alias("marks"), "_weight"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[Counter] = [Counter() for _ in range(len(names) + 1)]

        def emptied() -> pa.RecordBatch:
            keys = list(total[0])
            ends = np.arange(0, len(total) * len(keys) + 1, len(total), dtype=np.int32)
            values = np.column_stack([np.fromiter((c[s] for s in keys), np.int64, len(keys)) for c in total])
            made = [pa.array(keys, pa.string()), pa.ListArray.from_arrays(ends, values.ravel())]
            for counter in total:
                counter.clear()
            return pa.RecordBatch.from_arrays(made, ["stem", "n"])

        for batch in batches:
            for text, mark in zip(batch.column(0), batch.column(1).to_pylist()):
                found = {s for word in word_set(text.as_py()) for s in stems(word)}
                for counter, on in zip(total, [1, *mark]):
                    if on:
                        counter.update(found)
                if len(total[0]) > HELD_STEMS:
                    yield emptied()
        yield emptied()

    counts = rows.mapInArrow(count, "stem string, n array<long>").groupBy("stem").agg(
        *(F.sum(F.col("n")[k]).alias(f"n{k}") for k in range(len(names) + 1)))
    totals = rows.agg(F.count("*").alias("n0"), *(F.coalesce(F.sum(F.col("marks")[k]), F.lit(0)).alias(f"n{k + 1}")
                                                 for k in range(len(names)))).first()
    n, held = float(totals["n0"]), F.col("n0").cast("double")
    features: dict[str, int] = {}
    for k in range(1, len(names) + 1):
        positive = float(totals[f"n{k}"])
        if not 0 < positive < n:
            continue
        surplus = F.col(f"n{k}") - held * positive / n
        chi = surplus * surplus / (held * (n - held + 1))
        best = counts.where("n0 >= 5").orderBy(chi.desc(), "stem").limit(VOCABULARY // len(names))
        for row in best.select("stem").collect():
            features.setdefault(row["stem"], len(features))
    chain = ClassifierChain(names, features)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [chain.row(text.as_py()).astype(np.float32) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), *batch.columns[1:]],
                                             ["x", "marks", "weight"])

    table = rows.mapInArrow(vectors, "x binary, marks array<int>, weight double").toArrow()
    if not table.num_rows:
        return chain
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(table.num_rows, -1)
    y, shares = np.array(table["marks"].to_pylist(), float), np.array(table["weight"])
    order = np.lexsort([x @ np.random.default_rng(5).normal(size=x.shape[1]).astype(np.float32)])
    return fit_chain(x[order], y[order], shares[order], names, features)


def score_toxicity(docs: DataFrame, chain: ClassifierChain, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``id_col``, a probability ``p_<category>`` for each category, and ``toxic``.

    ``toxic`` says whether the last category reaches ``threshold``.  Whole
    texts are read; null and empty texts, and all texts under a chain that had
    nothing to learn from, have probabilities of 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_ROWS):
                part = batch.slice(start, SCORED_ROWS)
                texts = part.column(1).to_pylist()
                p = np.zeros((len(texts), len(names)))
                full = [k for k, text in enumerate(texts) if text]
                if full and chain.weights:
                    p[full] = chain.predict(np.array([chain.row(texts[k]) for k in full]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, p.T), pa.array(p[:, -1] >= threshold)], [id_col, *names, "toxic"])

    fields = ", ".join(f"`{n}` double" for n in names)
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {fields}, toxic boolean")


def drop_toxic(docs: DataFrame, chain: ClassifierChain, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """``docs`` without the toxic ones, all columns kept; judged in place, without a join."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text_col)
        for batch in batches:
            keep = [not text or not chain.weights or chain.predict(chain.row(text)[None])[0, -1] < threshold
                    for text in (t.as_py() for t in batch.column(at))]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
