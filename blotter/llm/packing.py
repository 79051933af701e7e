"""Packing documents into training sequences: best fit, then a swap-based local search."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import saved_encoder
from blotter.session import materialize

#: Pieces that one task packs together; a group this large leaves about one underfull sequence.
GROUP_ROWS = 20_000
#: Sequences with less free room than this share of the capacity are not opened again.
SLACK = 1 / 64
PIECES = "piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, definition: bytes, capacity: int = 2048, separator: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: its ids and a separator, cut only where longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids_crc32`` (over little-endian unsigned
    32-bit ids).  Null and empty texts give the separator alone.
    """
    end, width = np.array([separator], "<u4").tobytes(), 4 * capacity
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = saved_encoder(definition)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*pieces)) if pieces else [()] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                [id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {PIECES}")


class Bins:
    """Sequences of one group; items are indices into ``lengths``."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self) -> None:
        """Place items, longest first, where they leave the least room."""
        room: list[tuple[int, int]] = []
        for i in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            at = bisect_left(room, (self.lengths[i], -1))
            if at < len(room):
                free, b = room.pop(at)
            else:
                free, b = self.capacity, len(self.items)
                self.items.append([])
                self.free.append(free)
            self.items[b].append(i)
            self.free[b] = free - self.lengths[i]
            if self.free[b]:
                insort(room, (self.free[b], b))

    def move(self, source: int, out: tuple[int, ...], target: int, back: tuple[int, ...]) -> None:
        """Take ``out`` from ``source`` to ``target`` and ``back`` the other way."""
        for a, b, items in ((source, target, out), (target, source, back)):
            for i in items:
                self.items[a].remove(i)
                self.items[b].append(i)
                self.free[a] += self.lengths[i]
                self.free[b] -= self.lengths[i]

    def improve(self, source: int, targets: list[int]) -> bool:
        """Make a fuller bin fuller with an item of ``source``, by the exchange that gains most."""
        best = (0, (), 0, ())
        wanted = sorted({self.lengths[i]: i for i in self.items[source]}.items())
        sizes = [size for size, _ in wanted]
        for t in targets:
            held = sorted({self.lengths[i]: i for i in self.items[t]}.items())
            twins = {self.lengths[i]: i for i in reversed(self.items[t])}  # another item of the same length, if any
            options = [(0, ())] + [(size, (i,)) for size, i in held]
            options += [(2 * size, (i, twins[size])) for size, i in held if twins[size] != i]
            options += [(x + y, (i, j)) for n, (x, i) in enumerate(held) for y, j in held[n + 1:]]
            for given, back in options:
                at = bisect_left(sizes, given + self.free[t] + 1) - 1
                if at >= 0 and sizes[at] - given > best[0]:
                    best = (sizes[at] - given, (wanted[at][1],), t, back)
            if best[0] and best[0] == self.free[best[2]]:
                break
        if best[0]:
            self.move(source, best[1], best[2], best[3])
        return bool(best[0])

    def search(self) -> None:
        """Empty the least filled bins by moves and by exchanging one for one or two for one.

        Where the least filled bin has nothing to give, other underfull bins
        exchange items among themselves, which gathers their room in one place.

        Each step raises the sum of squared fills, so the search ends; it also
        ends when the other bins' room cannot take what the bin still holds.
        """
        underfull = sorted((b for b, free in enumerate(self.free) if free), key=lambda b: -self.free[b])
        room = sum(self.free[b] for b in underfull)
        while underfull:
            source = underfull.pop(0)
            room -= self.free[source]
            if room < self.capacity - self.free[source]:
                return
            while self.items[source]:
                before = self.free[source]
                others = [b for b in underfull if self.free[b]]
                if not self.improve(source, others) and not any(
                        self.improve(b, [t for t in others if t != b and self.free[t] <= self.free[b]]) for b in others):
                    return
                room -= self.free[source] - before


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """How many bins the lengths need at least.

    For each size up to half a bin, items too long to share one with an item
    of that size stand alone; other long ones take a bin each, and what is
    left from that size on must fit into the latter's room or need more bins.
    And of items longer than a third of a bin two fit into one, and so on.
    """
    size = np.sort(np.array(lengths, np.int64))
    if not len(size):
        return 0
    total = np.append(0, np.cumsum(size))
    least = np.unique(np.append(size[2 * size <= capacity], 0))
    alone = np.searchsorted(size, capacity - least, side="right")
    half = np.searchsorted(size, capacity / 2, side="right")
    first = np.searchsorted(size, least)
    more = (total[half] - total[first]) - ((alone - half) * capacity - (total[alone] - total[half]))
    shared = [-(-int((size * (k + 1) > capacity).sum()) // k) for k in range(1, 17)]
    return max(*shared, int((len(size) - half + np.maximum(0, -(-more // capacity))).max()))


def pack_lengths(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset there, and the sequence's free room, for each length."""
    bins = Bins(lengths, capacity)
    bins.best_fit()
    if len(bins.items) > fewest_bins(lengths, capacity):
        bins.search()
    number, offset, free = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for b, items in enumerate(bins.items):
        at = 0
        for i in items:
            number[i], offset[i], free[i] = b, at, bins.free[b]
            at += lengths[i]
    return number, offset, free


def _pack_group(capacity: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    """Packs the rows of one group; turn, group and number make a sequence's id unique."""
    def run(table: pa.Table) -> pa.Table:
        number, offset, free = pack_lengths(table["length"].to_pylist(), capacity)
        sequence = number + (turn << 56) + (table["_group"][0].as_py() << 20)
        for name, values in (("sequence_id", sequence), ("offset", offset), ("_free", free)):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["_group"])

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and a gapless ``offset`` in sequences of at most ``capacity``.

    Pieces are packed in groups of bounded size.  What lies in sequences with
    more free room than ``SLACK`` is packed again, in fewer groups each time,
    until one group holds all of it or another turn would not help.
    """
    names = pieces.columns
    schema = ", ".join(f"`{n}` {kind}" for n, kind in pieces.dtypes)
    rest, done, turn = materialize(pieces), [], 0
    count = rest.count()
    while True:
        groups = max(1, -(-count // group_rows))
        group = F.pmod(F.xxhash64(*names, F.lit(turn)), F.lit(groups))
        packed = materialize(rest.withColumn("_group", group).groupBy("_group").applyInArrow(
            _pack_group(capacity, turn), f"{schema}, sequence_id long, offset long, _free long"))
        open_ = F.col("_free") > SLACK * capacity
        left = packed.where(open_).count() if groups > 1 else 0
        if groups == 1 or left > count // 2:
            done.append(packed)
            break
        done.append(packed.where(~open_))
        rest, count, turn = packed.where(open_).select(*names), left, turn + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("_free")
