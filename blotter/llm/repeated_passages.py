"""Removal of passages that occur more than once anywhere in a collection.

The question is which strings of ``LENGTH`` bytes start at two places.  A
cover of sampled positions, as in difference-cover suffix sorting, keeps the
work small: every such string contains one sampled position, at the same
place in each of its copies.  Sampled positions are named by the string that
follows them, and only positions whose name occurs again go on: first to the
name of everything that their strings span, then, where that is unique, to
what 16 neighbouring strings have in common, and last to single strings.  Names are 64-bit fingerprints, which every
task computes alike, so no suffix is ever sorted or sent over the network.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shingles import mix, powers
from blotter.llm.store import stored

LENGTH = 400
#: Bytes that name a sampled position.
SAMPLED = 200
#: Neighbouring strings that are first judged by the bytes they have in common.
TOGETHER = 16
_UINT = np.uint64
_BYTES = mix(np.arange(1, 257, dtype=_UINT) * _UINT(0xD6E8FEB86659FD93))
#: Strings looked at together; positions within such a block fit in 20 bits.
_BLOCK = (1 << 20) - 2 * LENGTH


class Fingerprints:
    """Constant-time fingerprints of any part of one text."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, _UINT), np.cumsum(_BYTES[data] * self.up[:-1], dtype=_UINT)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(_UINT).max, _UINT)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def sampled_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that share a sampled position.

    Returns, for each run, the first and last string's start, the distance
    from the first to the sampled position, that position's name, and the name
    of all bytes that the run's strings span.
    Of a string's positions the one with the smallest fingerprint is sampled,
    the leftmost of equal ones; that depends on the string alone.
    """
    prints = Fingerprints(data)
    parts = []
    for at in range(0, len(data) - LENGTH + 1, _BLOCK):
        stop = min(at + _BLOCK, len(data) - LENGTH + 1)  # strings starting in [at, stop)
        places = np.arange(at, stop + LENGTH - SAMPLED)
        names = prints.of(places, places + SAMPLED)
        low = _UINT((1 << 20) - 1)
        least = sliding_minimum((names & ~low) | (places - at).astype(_UINT), LENGTH - SAMPLED + 1)
        chosen = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.concatenate([first[1:], [len(chosen)]]) - 1
        chosen = chosen[first]
        inside = mix(prints.of(first + at, last + at + LENGTH) + (chosen - first).astype(_UINT))
        parts.append((first + at, last + at, chosen - first, names[chosen], mix(inside + (last - first).astype(_UINT))))
    if not parts:
        return (*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, _UINT) for _ in range(2)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _bytes_of(text) -> np.ndarray:
    buffer = text.as_buffer() if text.is_valid else None
    return np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _runs(texts: DataFrame) -> DataFrame:
    """``sampled_runs`` of every text: ``doc``, ``first``, ``last``, ``sampled``, ``name``, ``inside``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            docs, found = batch.column(0).to_numpy(), [sampled_runs(_bytes_of(t)) for t in batch.column(1)]
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(docs, [len(f[0]) for f in found])), pa.array(columns[0].astype(np.int32)),
                 pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int16)),
                 pa.array(columns[3].view(np.int64)), pa.array(columns[4].view(np.int64))],
                ["doc", "first", "last", "sampled", "name", "inside"])

    return texts.mapInArrow(run, "doc long, first int, last int, sampled short, name long, inside long")


def blocks_of_strings(data: np.ndarray, runs: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings of some runs in blocks, aligned to the sampled position.

    Returns each block's first start, the name of the bytes that all its
    strings have in common, where the block ends in the last result, and the
    names of the strings.  Copies of a string lie in blocks whose common bytes
    are equal too, so a block whose common bytes are unique holds no copy.
    """
    prints = Fingerprints(data)
    first, last, sampled = (np.array([r[k] for r in runs], np.int64) for k in ("first", "last", "sampled"))
    count = last - first + 1
    run = np.repeat(np.arange(len(runs)), count)
    starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[run]
    place = (first + sampled)[run]
    block = (place - starts) // TOGETHER
    new = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (run[1:] != run[:-1])]))
    latest = place[new] - block[new] * TOGETHER
    common = mix(prints.of(latest, latest - TOGETHER + 1 + LENGTH) + block[new].astype(_UINT))
    return starts[new], common, np.append(new[1:], len(starts)), prints.of(starts, starts + LENGTH)


def _blocks(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``blocks_of_strings`` for the given runs: ``doc``, ``start``, ``common``, ``strings``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 64):
            for k in range(batch.num_rows):
                starts, common, ends, strings = blocks_of_strings(_bytes_of(batch.column(1)[k]),
                                                                  batch.column(2)[k].as_py())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                                 pa.array(strings.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), batch.column(0)[k].as_py(), np.int64)),
                     pa.array(starts.astype(np.int32)), pa.array(common.view(np.int64)), lists],
                    ["doc", "start", "common", "strings"])

    lists = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "sampled")).alias("runs"))
    return texts.join(lists, "doc").dropDuplicates(["doc"]).select("doc", "text", "runs").mapInArrow(
        run, "doc long, start int, common long, strings array<long>")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Where repeated strings start: ``doc``, ``first``, ``last`` (starts, both included).

    ``texts`` has a ``doc`` key, which only equal rows may share, and ``text``.
    """
    runs = stored(_runs(texts), "sampled")
    # Positions whose name occurs again, by what their strings span.
    spans = runs.groupBy("name", "inside").agg(F.count("*").alias("n"))
    names = spans.groupBy("name").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    kinds = spans.join(names, "name").select("name", "inside", "n", "kinds")
    known = stored(runs.join(kinds, ["name", "inside"]), "repeated")
    whole = known.where("n > 1").select("doc", "first", "last")
    # The others may share single strings with another kind of the same name; one of each kind stands for it.
    mixed = known.where("kinds > 1").groupBy("name", "inside").agg(
        F.min(F.struct("doc", "first", "last", "sampled")).alias("one")).select("one.*")
    blocks = stored(_blocks(texts, mixed), "blocks")
    common = blocks.groupBy("common").agg(F.count("*").alias("n")).where("n > 1").select("common")
    strings = blocks.join(common, "common", "left_semi").select("doc", "start", F.posexplode("strings")).select(
        "doc", (F.col("start") + F.col("pos")).alias("first"), F.col("col").alias("string"))
    strings = stored(strings, "strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = strings.join(again, "string").select("doc", "first", F.col("first").alias("last"))
    return whole.unionByName(single)


def _covered(starts: list[dict], size: int) -> np.ndarray:
    """Start and end of every maximal run of bytes that the given strings cover."""
    change = np.zeros(size + 1, np.int32)
    for r in starts:
        change[r["first"]] += 1
        change[r["last"] + LENGTH] -= 1
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             digest_only: bool = False) -> DataFrame:
    """Every text without the bytes that a string of 400 bytes covers which also starts elsewhere.

    Texts are read as UTF-8 bytes, whole; strings never cross documents, may
    overlap and may repeat within one document.  All copies are removed.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes and, unless
    ``digest_only``, the bytes themselves as ``kept`` (a cut may split a
    character) and the ``spans``.  Null texts count as empty; a row given
    twice repeats itself.
    """
    texts = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    starts = repeated_strings(texts).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", *([] if digest_only else ["kept", "spans"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = _bytes_of(text)
                spans = _covered(found.as_py() or [], len(data))
                ends = [0, *spans.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b].tobytes() for a, b in zip(ends[::2], ends[1::2]))
                rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept,
                             spans.tolist()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
            made = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)][:len(names) - 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

    schema = f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    whole = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.xxhash64(id_col, text_col).alias("doc"))
    return whole.join(starts, "doc", "left").select("_id", "_text", "starts").mapInArrow(
        run, schema + ("" if digest_only else ", kept binary, spans array<array<long>>"))
