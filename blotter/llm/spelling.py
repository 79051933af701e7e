"""Spelling variants of words, found by partition-and-enumerate signatures.

The letters of a word, taken as a multiset, form a binary vector.  Replacing a
letter changes two of its entries, adding or dropping one changes a single
entry.  The letters are dealt into a few parts, so two near words agree in all
parts but two, or but one: every word is posted under each way to leave out
that many parts, and near words meet in an equality join.  As one edit also
leaves one half of the word alone, a signature names an unchanged half too,
which keeps words of the same letters in another order apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import stored

PARTS = 4
_RUN = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words a task counts before it passes them on.
_HELD = 400_000


def damaged(word: str, mark: int) -> str:
    """``word`` without one letter if ``mark`` is a multiple of 97, else as it is."""
    if mark % 97:
        return word
    at = mark % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 5, least: int = 3,
                damage: bool = False) -> DataFrame:
    """``word`` and ``n`` for words of at least ``shortest`` letters that occur ``least`` times or more.

    Words are runs of Latin letters in whole texts, A-Z in lower case.  With
    ``damage``, about one in 97 loses a letter, chosen by a checksum of id and
    word: typing errors whose right forms are known.  Null texts have no
    words; a null id counts as empty text there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def emptied() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()),
                                               pa.array(list(total.values()), pa.int64())], ["word", "n"])
            total.clear()
            return made

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if (text := text.as_py()) is None:
                    continue
                words = Counter(_RUN.findall(text.translate(_LOWER).decode()))
                if damage:
                    start = crc32(f"{'' if doc is None else doc}:".encode())
                    for word in [w for w in words if crc32(w.encode(), start) % 97 == 0]:
                        total[damaged(word, crc32(word.encode(), start))] += words.pop(word)
                total.update(words)
                if len(total) > _HELD:
                    yield emptied()
        yield emptied()

    counted = docs.select(id_col, text_col).mapInArrow(run, "word string, n long").where(
        F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values for small integers."""
    x = (x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def signatures(words: list[str], other_length: int) -> np.ndarray:
    """One row of signatures per word, to meet words that are longer by ``other_length`` (-1, 0 or 1).

    Two words within one edit, the lengths of which differ so, share at least one.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    length = np.array([len(w) for w in words])
    starts = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(starts, length)
    longer = np.maximum(length, length + other_length)
    half = (longer + 1) // 2
    shift = longer - length  # letters behind the change stand this much further left in the shorter word
    sides = []
    for in_side, at in ((place < np.repeat(half, length), place),
                        (place >= np.repeat(half - shift, length), place + np.repeat(shift, length) + (1 << 20))):
        sides.append(np.add.reduceat(np.where(in_side, _mixed(letters + (at.astype(np.uint64) << np.uint64(21))),
                                              np.uint64(0)), starts))
    by_part = [np.add.reduceat(np.where(letters % PARTS == p, _mixed(letters), np.uint64(0)), starts)
               for p in range(PARTS)]
    kind = _mixed(longer * 2 + (other_length != 0))
    made = []
    for left_out in combinations(range(PARTS), 1 if other_length else 2):
        kept = sum(_mixed(by_part[p] + np.uint64(p)) for p in range(PARTS) if p not in left_out)
        made += [_mixed(kept + kind + np.uint64(sum(1 << p for p in left_out)) + _mixed(s)) for s in sides]
    return np.stack(made, axis=1).view(np.int64)


def _posted(words: DataFrame, other_length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = signatures(batch.column(0).to_pylist(), other_length)
                rows = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *(c.take(rows) for c in batch.columns)],
                                                 ["signature", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and the other's count ``other_n`` for all words one edit apart, both ways, each once."""
    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
        # Merged: postings are many times larger than the words by which Spark estimates them, too large to broadcast.
        return left.join(right.hint("merge"), "signature").where(F.levenshtein("word", "other", 1) == 1)

    same = _posted(words, 0)
    found = pairs(same, same).where("word < other").unionByName(pairs(_posted(words, 1), _posted(words, -1)))
    sides = F.explode(F.array(F.struct("word", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return found.select(sides.alias("pair")).select("pair.*").repartition("word").dropDuplicates(["word", "other"])


def spelling_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """The likely right form of each word, from a table of distinct words and their counts ``n``.

    A word's ``form`` is its most frequent near word (the first in code-point
    order among equals), if that is at least ``times`` as frequent; ``root``
    is the last form on the way from there, or the word itself.  ``n_near``
    counts the near words, ``form_n`` is the form's count.  Null words are
    left out; words without near ones have no form.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("back"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.back") >= times * F.col("n")
    formed = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.back")).alias("form_n")), "forms")
    # Counts at least double from form to form, so few turns of pointer jumping reach every root.
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(further.hint("merge"), "root").select("word", F.col("next").alias("root"),
                                                           (F.col("next") != F.col("root")).alias("moved")), "roots")
        roots = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return formed.join(roots.hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
