"""Ranked lexical search by blocked matrix multiplication.

A tile of items times the terms they use is multiplied by the impacts that the
same terms have in a block of documents.  All entries are integers, and the
products are cut so that every partial sum stays below 2^53: float64 then
holds them exactly, whatever order BLAS adds them in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.store import stored

#: Items whose terms one pass over the texts looks for, items in a tile, and documents in a block.
PASS_ITEMS, TILE_ITEMS, BLOCK_DOCS = 2048, 256, 512
#: Impacts are below 10^6 and digits of item weights below 2^20, so 8192 products add up to less than 2^53.
DIGIT_BITS, MOST_TERMS = 20, 8192
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII in UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def _utf8(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc``, its number of terms ``n``, and which of the ``vocabulary`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sizes, found = [], []
                for text in _utf8(part.column(1)):
                    words = terms(text)
                    sizes.append(len(words))
                    found.append(np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], np.int32),
                                           return_counts=True))
                ends = np.cumsum([0, *(len(f[0]) for f in found)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(ends, np.concatenate([f[k] for f in found]).astype(np.int32))
                         for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists],
                                                 ["doc", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc long, n long, terms array<int>, counts array<int>")


class Tile:
    """Some items, the terms they use, and how much each term weighs in each item."""

    def __init__(self, items: list[dict[int, int]], first: int, vocabulary: int):
        self.first, self.size = first, len(items)
        columns = np.unique(np.array([t for item in items for t in item], np.int64))
        self.columns = len(columns)
        self.place = np.full(vocabulary, -1, np.int32)
        self.place[columns] = np.arange(len(columns))
        weights = np.zeros((len(items), len(columns)), np.int64)
        for row, item in enumerate(items):
            for term, weight in item.items():
                weights[row, self.place[term]] = weight
        self.digits = []
        while weights.any():
            self.digits.append((weights & ((1 << DIGIT_BITS) - 1)).astype(np.float64))
            weights >>= DIGIT_BITS

    def scores(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
        """Exact scores of all items (rows) in a block of documents."""
        at = self.place[terms]
        used = at >= 0
        block = np.zeros((self.columns, n_docs))
        block[at[used], docs[used]] = impacts[used]
        total = np.zeros((self.size, n_docs), np.int64)
        for place, digit in enumerate(self.digits):
            for start in range(0, self.columns, MOST_TERMS):
                part = digit[:, start:start + MOST_TERMS] @ block[start:start + MOST_TERMS]
                total += part.astype(np.int64) << (place * DIGIT_BITS)
        return total


class Best:
    """The ``k`` best documents of each item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[first:first + len(scores), None])
        if len(item):
            self.waiting.append(np.stack([item + first, scores[item, doc], ids[doc]]))
        if sum(w.shape[1] for w in self.waiting) > 4 * self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Item, score and document of what is best; ties with the last place are decided by id."""
        rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort([rows[2], -rows[1], rows[0]])]
        starts = np.searchsorted(rows[0], rows[0])
        self.rows, self.waiting = rows[:, np.arange(rows.shape[1]) - starts < self.k], []
        full, counts = np.unique(self.rows[0], return_counts=True)
        last = np.cumsum(counts) - 1
        self.least[full[counts == self.k]] = self.rows[1, last[counts == self.k]]
        return self.rows


def _ranked(items: list[tuple], docs: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """``item`` (the position in ``items``), ``doc`` and ``score`` of each task's best documents."""
    words = [terms(text.encode()) if text else [] for _, text in items]
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for item in words for w in item))}
    counted = stored(term_counts(docs, vocabulary, id_col, text_col), "terms")
    total = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_terms = int(total[0]), max(int(total[1]), 1)
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))]
    weighed: list[dict[int, int]] = []
    for item in words:
        weighed.append({})
        for w in item:
            weighed[-1][vocabulary[w]] = weighed[-1].get(vocabulary[w], 0) + weight[vocabulary[w]]
    tiles = [Tile(weighed[at:at + TILE_ITEMS], at, len(vocabulary)) for at in range(0, len(items), TILE_ITEMS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                lengths = [25 + 75 * n * n_docs // n_terms for n in part.column(1).to_pylist()]
                sizes = np.diff(part.column(2).offsets.to_numpy())
                found, often = (part.column(c).flatten().to_numpy() for c in (2, 3))
                doc = np.repeat(np.arange(part.num_rows), sizes)
                often = often.astype(np.int64)
                impacts = 1_000_000_000 * often // (1000 * often + 8 * np.array(lengths, np.int64)[doc])
                for tile in tiles:
                    best.add(tile.first, tile.scores(found, doc, impacts, part.num_rows), part.column(0).to_numpy())
        rows = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[2]), pa.array(rows[1])],
                                         ["item", "doc", "score"])

    return counted.where("doc IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item long, doc long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``id_col`` and ``score``.

    Rare terms count more, repeated ones ever less, and long documents are
    damped; equal scores rank by ascending id, and documents without a score
    above 0 are left out.  Statistics cover all documents.  Items are a stated
    set of queries: each pass over the texts serves ``PASS_ITEMS`` of them.

    Null and empty texts have no terms.  Documents without an id count in the
    statistics but are not returned.  Item rows that repeat both id and text
    count once; other rows are ranked each for itself.
    """
    spark = items.sparkSession
    items = stored(items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct(), "items")
    passes = max(1, -(-items.count() // PASS_ITEMS))
    schema = items.schema["id"].dataType
    result = None
    for turn in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == turn).orderBy("id", "text").collect()
        names = spark.createDataFrame([(n, row["id"]) for n, row in enumerate(chosen)],
                                      f"item long, `{item_id}` {schema.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
        found = _ranked([tuple(row) for row in chosen], docs, k, id_col, text_col).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "item").select(
            item_id, "rank", F.col("doc").alias(id_col), "score")
        result = found if result is None else result.unionByName(found)
    return result
