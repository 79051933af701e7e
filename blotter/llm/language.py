"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed character n-grams of length one to
three.  A multinomial logistic regression is trained on them with
follow-the-regularised-leader, whose elastic-net penalty keeps few weights,
and its scores are calibrated with a temperature on rows it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.labels import sample_per_class

#: Hashed n-gram features, a power of two.
FEATURES = 1 << 14
#: Labelled documents per language that the classifier is fitted on.
SAMPLE_PER_LANGUAGE = 1_000
UNKNOWN = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of one whole text, lower-cased."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    one = c * _MIX[0]
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * _MIX[1] + c[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * _MIX[2] + c[2:]
    total = np.zeros(FEATURES, np.int64)
    for codes in (one, two, three):
        codes = codes * _MIX[1]
        total += np.bincount((codes >> np.uint32(18)).astype(np.int64), minlength=FEATURES)
    return total


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the text's unit-length TF-IDF vector."""
    counts = ngram_counts(text)
    index = np.flatnonzero(counts)
    values = (1 + np.log(counts[index])) * idf[index]
    return index, values / max(float(np.sqrt(values @ values)), 1e-12)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Documents that hold each feature, over all of ``docs``; the last entry counts the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:FEATURES] += ngram_counts(text.as_py() or "") > 0
                total[FEATURES] += 1
        index = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(total[index])], ["feature", "n"])

    found = docs.select(text_col).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = np.zeros(FEATURES + 1, np.int64)
    for row in found.collect():  # one row per feature at most
        total[row["feature"]] = row["n"]
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, index: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[index] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its calibrated probability; ``und`` and 0 without any letter."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = softmax(self.scores(*tf_idf(text, self.idf)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.05, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader with L1 and L2 penalties.

    ``rows`` holds feature indices, values and the class; the bias is the last feature.
    """
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(index):
        rate = (beta + np.sqrt(n[index])) / alpha + l2
        return -np.sign(z[index]) * np.maximum(np.abs(z[index]) - l1, 0) / rate

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            index, values, label = rows[k]
            index, values = np.append(index, FEATURES), np.append(values, 1.0)
            w = weights(index)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = gradient ** 2
            z[index] += gradient - (np.sqrt(n[index] + squared) - np.sqrt(n[index])) / alpha * w
            n[index] += squared
    final = weights(np.arange(FEATURES + 1))
    return final[:-1], final[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which unseen labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(-4, 3, 141))
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled`` rows with a language.

    Document frequencies cover every row; the weights are fitted on about
    ``per_language`` whole documents of each language, of which a fifth only
    sets the temperature.  Without labelled rows the model predicts ``und``.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull()).select(id_col, text_col, lang_col)
    frequencies = document_frequencies(labelled, text_col)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [tf_idf(text.as_py() or "", idf) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([i.astype(np.int32) for i, _ in made], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in made], pa.list_(pa.float32()))], ["lang", "i", "v"])

    sample = sample_per_class(labelled, lang_col, F.col(id_col), per_language).select(text_col, lang_col)
    table = sample.mapInArrow(vectors, "lang string, i array<int>, v array<float>").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    rows = sorted(((i.values.to_numpy(), v.values.to_numpy().astype(float), languages.index(lang.as_py()))
                   for lang, i, v in zip(*(table[c] for c in ("lang", "i", "v")))),
                  key=lambda r: (r[2], len(r[0]), r[1].tobytes()))
    unseen, seen = rows[::5], [r for k, r in enumerate(rows) if k % 5]
    if not seen:
        return LanguageModel(languages if len(languages) == 1 else [], idf, np.zeros((FEATURES, 1)), np.zeros(1))
    model = LanguageModel(languages, idf, *fit_ftrl(seen, len(languages)))
    model.temperature = fit_temperature(np.array([model.scores(i, v) for i, v, _ in unseen]),
                                        np.array([label for *_, label in unseen]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text.

    Only the text is looked at.  A null text and one without any letter are
    ``und`` with score 0; repeated rows are judged each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.float64())], [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")


def is_held_out(id_col: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))
