"""Personal data in texts: fixed patterns, completed by a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  They miss what stands close together, such as a card number right
after a phone number.  A semi-Markov field looks at whole spans (how many
digits and groups, whether the checksum holds) and chooses the boundaries and
kinds of all spans of a stretch jointly.  It learns from stretches where the
patterns are sure.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Stretches that the field is fitted on, and the most tokens in one span.
SAMPLE_STRETCHES = 1_200
LONGEST = 16
#: Tokens whose candidate spans are held at a time.
WINDOW = 1024

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_BREAK = re.compile(r"\s")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the checksum of a card number holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_address(text: str) -> bool:
    """Whether all dotted parts are at most 255."""
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right; every character is looked at a bounded number of times."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the patterns find and accept, and those that fail a pattern's check.

    A span is the kind's number, its start and its end in characters.
    """
    found = [(0, *span) for span in emails(text)]
    failed: list[Span] = []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            good = (is_address(m[0]) if kind == 1 else 13 <= len(digits) <= 19 and luhn(digits) if kind == 2
                    else 9 <= len(digits) <= 15)
            (found if good else failed).append((kind, *m.span()))
    return found, failed


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring words that hold digits or an at sign, enough of them for any kind of span."""
    start = end = 0
    mark = _MARK.search(text)
    while mark:
        at = mark.start()
        begin = max(text.rfind(c, end, at) + 1 for c in " \n\t\r")
        begin = max(begin, end)
        stop = _BREAK.search(text, at)
        stop = stop.start() if stop else len(text)
        if begin > end + 1 or not end:
            yield from _large_enough(text, start, end)
            start = begin
        end = stop
        mark = _MARK.search(text, end)
    yield from _large_enough(text, start, end)


def _large_enough(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    part = text[start:end]
    if "@" in part or len(_NOT_DIGIT.sub("", part)) >= 4:
        yield start, end


def span_features(text: str, before: str, after: str) -> list[int]:
    """Numbers of the features that hold for a whole candidate span."""
    digits, groups = _NOT_DIGIT.sub("", text), len([g for g in _NOT_DIGIT.split(text) if g])
    n, letters = len(digits), any(map(str.isalpha, text))
    name, at, domain = text.partition("@")
    numeric = not letters and not at
    quad = numeric and text.count(".") == 3 and groups == 4 and n + 3 == len(text)
    clean = numeric and not set(text) - set("0123456789 -")
    return [k for k, holds in enumerate((
        True, n == 0, n < 9, 9 <= n <= 15, 13 <= n <= 19, n > 19, groups > 6, letters, numeric,
        bool(at), bool(name and at and _DOMAIN.fullmatch(domain)), bool(at) and " " in text,
        quad, quad and is_address(text), clean, clean and 13 <= n <= 19 and luhn(digits),
        text[0] == "+", text[0] == "+" and numeric and 9 <= n <= 15, text[0] == "(",
        not text[0].isalnum() and text[0] not in "+(", not text[-1].isalnum(),
        text.count("(") != text.count(")"), before.isalnum() or before == "+", after.isalnum(),
        bool(after) and after in "@-_", bool(set(text) - set("0123456789 ().+-")) and numeric)) if holds]


FEATURES = 26


@dataclass
class Lattice:
    """All candidate spans of one stretch, by their first and last token."""

    offsets: list[int]
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


def lattice(text: str) -> Lattice:
    """Candidate spans of at most ``LONGEST`` tokens."""
    offsets = token_offsets(text)
    return cells_between(text, offsets, 1, len(offsets))


def token_offsets(text: str) -> list[int]:
    return [m.start() for m in _TOKEN.finditer(text)] + [len(text)]


def long_numbers_lose(weights: np.ndarray) -> bool:
    """Whether no span of over 19 digits can score above 0, unless it holds an at sign or starts with a plus."""
    possible = [k for k in range(FEATURES) if k not in (0, 1, 2, 3, 4, 5, 9, 10, 11, 12, 13, 15, 16, 17)]
    return bool((weights[0] + weights[5] + np.maximum(weights[possible], 0).sum(axis=0) <= 0).all())


def cells_between(text: str, offsets: list[int], start: int, stop: int, short_only: bool = False) -> Lattice:
    """Candidate spans whose last token ends at one of the offsets from number ``start`` to before ``stop``.

    With ``short_only``, those that ``long_numbers_lose`` speaks of get no features, so they score 0.
    """
    pairs = [(i, j) for j in range(start, stop) for i in range(max(0, j - LONGEST), j)]
    features = np.zeros((len(pairs), FEATURES))
    low = max(0, start - LONGEST)
    sizes = [b - a if text[a] in "0123456789" else 0 for a, b in zip(offsets[low:stop], offsets[low + 1:stop])]
    digits = [0, *accumulate(sizes)]
    for row, (i, j) in enumerate(pairs):
        a, b = offsets[i], offsets[j]
        if short_only and digits[j - low] - digits[i - low] > 19 and text[a] != "+" and "@" not in text[a:b]:
            continue
        features[row, span_features(text[a:b], text[a - 1:a] if a else "", text[b:b + 1])] = 1
    ends = np.array(pairs, int).reshape(-1, 2)
    return Lattice(offsets, ends[:, 0], ends[:, 1], features)


def gradient(cells: Lattice, gold: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expected minus observed span features, by the forward-backward recursion over segments."""
    scores = cells.features @ weights
    mass = np.logaddexp.reduce(scores, axis=1)
    size = len(cells.offsets)
    forward, backward = np.full(size, -np.inf), np.full(size, -np.inf)
    forward[0] = backward[-1] = 0
    by_last = np.searchsorted(cells.last, np.arange(size + 1))
    for j in range(1, size):  # a token outside all spans scores 0
        rows = slice(by_last[j], by_last[j + 1])
        forward[j] = np.logaddexp.reduce(np.append(forward[cells.first[rows]] + mass[rows], forward[j - 1]))
    for j in range(size - 1, 0, -1):
        rows = slice(by_last[j], by_last[j + 1])
        np.logaddexp.at(backward, cells.first[rows], backward[j] + mass[rows])
        backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
    p = np.exp(scores + (forward[cells.first] + backward[cells.last] - forward[-1])[:, None])
    return cells.features.T @ (p - gold)


def decode(text: str, weights: np.ndarray) -> list[Span]:
    """The jointly best spans of one stretch.

    Candidates are made and scored for ``WINDOW`` tokens at a time; only the
    best one that ends at each token is kept.
    """
    offsets, short_only = token_offsets(text), long_numbers_lose(weights)
    total = [0.0] * len(offsets)
    best: list[tuple[int, int] | None] = [None] * len(offsets)
    for start in range(1, len(offsets), WINDOW):
        stop = min(start + WINDOW, len(offsets))
        cells = cells_between(text, offsets, start, stop, short_only)
        scores = cells.features @ weights
        kinds, most = scores.argmax(axis=1), scores.max(axis=1).tolist()
        row = 0
        for j in range(start, stop):
            total[j] = total[j - 1]
            for i in range(max(0, j - LONGEST), j):
                if total[i] + most[row] > total[j]:
                    total[j], best[j] = total[i] + most[row], (i, int(kinds[row]))
                row += 1
    spans, j = [], len(offsets) - 1
    while j > 0:
        if best[j] is None:
            j -= 1
            continue
        first, kind = best[j]
        spans.append((kind, offsets[first], offsets[j]))
        j = first
    return spans[::-1]


def fit_field(texts: list[str], epochs: int = 6, rate: float = 0.5, l2: float = 1e-3) -> np.ndarray:
    """Weights by feature and kind, from stretches labelled by the patterns."""
    rows = []
    for text in texts:
        cells, (found, _) = lattice(text), base_spans(text)
        place = {offset: k for k, offset in enumerate(cells.offsets)}
        gold = np.zeros((len(cells.first), len(KINDS)))
        for kind, start, end in found:
            gold[(cells.first == place.get(start, -1)) & (cells.last == place.get(end, -1)), kind] = 1
        if gold.sum() == len(found):
            rows.append((cells, gold))
    weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            step = gradient(*rows[k], weights) + l2 * weights
            squares += step ** 2
            weights -= rate * step / np.sqrt(squares)
    return weights


def _unambiguous(text: str) -> bool:
    """Whether the patterns settle a stretch: their spans don't overlap, and none ran over several numbers."""
    found, failed = base_spans(text)
    ends = sorted(span[1:] for span in found)
    joined = any(len(_NOT_DIGIT.sub("", text[a:b])) > (15 if kind == 3 else 19) for kind, a, b in failed if kind > 1)
    return not joined and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def train_field(docs: DataFrame, text_col: str = "text", size: int = SAMPLE_STRETCHES) -> np.ndarray:
    """Fit on ``size`` stretches, drawn by hash from all documents; without any, no span is ever added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(0))
            found = [text[a:b] for text in texts for a, b in stretches(text) if b - a <= 200]
            yield pa.RecordBatch.from_arrays([pa.array([f for f in found if _unambiguous(f)], pa.string())], ["part"])

    parts = docs.select(text_col).mapInArrow(run, "part string")
    chosen = parts.orderBy(F.xxhash64("part"), "part").limit(size).collect()
    return fit_field([row["part"] for row in chosen])


def all_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with what the field adds beside them; both sorted."""
    text = text or ""
    base = sorted(base_spans(text)[0])
    taken = sorted(span[1:] for span in base)
    added, k = [], 0
    for start, end in stretches(text):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        near = [t for t in taken[k:k + end - start] if t[0] < end]
        if _MARK.search(_outside(text, start, end, near)):
            spans = ((kind, a + start, b + start) for kind, a, b in decode(text[start:end], weights))
            added += [s for s in spans if all(s[2] <= a or b <= s[1] for a, b in near)]
    return base, sorted(base + added)


def _outside(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> str:
    """What of a stretch the given spans leave."""
    parts = []
    for a, b in taken:
        parts.append(text[start:a])
        start = max(start, b)
    return "".join([*parts, text[start:end]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Personal data of every whole text, one row per document.

    Returns ``id_col``, the number of pattern spans by kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of their list, and
    ``spans``: all spans as ``kind:start:end`` in characters, end exclusive,
    sorted by kind and start.  Null and empty texts hold none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [all_spans(text.as_py(), weights) for text in batch.column(1)]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in made], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()),
                 pa.array([_listed(spans) for _, spans in made], pa.string())], names)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, {counts}, base_sha256 string, spans string")


def masked(text: str | None, weights: np.ndarray) -> str | None:
    """``text`` with ``<kind>`` in place of each span; of overlapping spans the first counts."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(all_spans(text, weights)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_personal_data(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col``; all rows and columns stay."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py(), weights) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
