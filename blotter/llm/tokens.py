"""Byte-level BPE over Arrow batches: encode with offsets, decode, and digests.

Texts are encoded by the ``tokenizers`` library on the executors.  Prose
repeats its words, so each task remembers the ids of the pieces it has met;
texts are cut only at single spaces, where a byte-level split pattern always
starts a new piece, and the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

#: Pieces remembered per Python worker, and the longest piece worth remembering.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_LENGTH = 64

_BESIDE_SPACE = re.compile(r" \s| $|^ |[^\S ] ")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b) if b in plain else chr(next(others)) for b in range(256)}


def read_ranks(path: str) -> bytes:
    """The rank file's content; ranks travel to the executors with the job."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """``{token bytes: id}`` from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> Tokenizer:
    """A byte-level BPE tokenizer equal to the given ranks.

    A rank file names merged tokens only, so every way to build a token from
    two others becomes a merge of that token's rank.
    """
    tokens, chars = parse_ranks(ranks), byte_characters()
    name = {t: "".join(chars[b] for b in t) for t in tokens}
    merges = [(name[t[:i]], name[t[i:]]) for t in sorted(tokens, key=tokens.get)
              for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: i for t, i in tokens.items()}, merges=merges,
                                     ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


@lru_cache(maxsize=2)
def saved_tokenizer(definition: bytes) -> Tokenizer:
    """A tokenizer from its JSON file; special tokens' strings are ordinary text."""
    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def cut_before_words(text: str) -> list[str]:
    """``text`` cut before single spaces that stand between two words."""
    if _BESIDE_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


def cut_at_spaces(text: str) -> list[str]:
    """``text`` without its spaces and line ends, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class PieceEncoder(dict):
    """Little-endian unsigned 32-bit ids of a text, by remembered pieces."""

    def __init__(self, tokenizer: Tokenizer, cut: Callable[[str], list[str]]):
        super().__init__()
        self.tokenizer, self.cut = tokenizer, cut

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH and len(self) < REMEMBERED_PIECES:  # the frequent ones come early
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text))) if text else b""


@lru_cache(maxsize=2)
def byte_bpe_encoder(ranks: bytes) -> PieceEncoder:
    return PieceEncoder(byte_bpe(ranks), cut_before_words)


@lru_cache(maxsize=2)
def saved_encoder(definition: bytes) -> PieceEncoder:
    """For definitions whose pre-tokenizer removes white space."""
    return PieceEncoder(saved_tokenizer(definition), cut_at_spaces)


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[bytes, ...]:
    """Token bytes by id, read back through the byte-to-character table."""
    back = {c: b for b, c in byte_characters().items()}
    vocab = byte_bpe(ranks).get_vocab()
    table = [b""] * (max(vocab.values()) + 1)
    for name, i in vocab.items():
        table[i] = bytes(back[c] for c in name)
    return tuple(table)


def decode_ids(ids: list[int], ranks: bytes) -> bytes:
    """The bytes of ``ids``; tokens may end inside a character."""
    return b"".join(map(token_bytes(ranks).__getitem__, ids))


def character_offsets(text: str, ids: list[int], ranks: bytes) -> list[tuple[int, int]]:
    """Start and end of each token in characters; both ends include split characters.

    A token's place in bytes follows from the lengths of the tokens before
    it; each byte maps to the character that it belongs to.
    """
    table = token_bytes(ranks)
    ends = np.cumsum([len(table[i]) for i in ids], dtype=np.int64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    owner = np.cumsum((data & 0xC0) != 0x80) - 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return [(int(owner[s]), int(owner[e - 1]) + 1) for s, e in zip(starts, ends)]


def _over_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
                row: Callable[[str | None], tuple]) -> DataFrame:
    """One output row per document: its id, then what ``row`` returns for its text."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32()), "array<array<int>>": pa.list_(pa.list_(pa.int32()))}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = [row(text.as_py()) for text in part.column(1)]
                columns = [pa.array([m[k] for m in made], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, with each token's place in characters.

    Returns ``id_col``, ``ids`` and ``offsets`` (start and end per token).
    Null and empty texts have no tokens; repeated rows are encoded each.
    """
    def row(text):
        ids = np.frombuffer(byte_bpe_encoder(ranks).encode(text), "<u4").tolist()
        return ids, [list(o) for o in character_offsets(text or "", ids, ranks)] if ids else []

    return _over_texts(docs, id_col, text_col, "ids array<int>, offsets array<array<int>>", row)


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Bytes of every list of token ids, as ``decoded``; null lists give no bytes."""
    def row(ids):
        return (decode_ids(ids or [], ranks),)

    return _over_texts(encoded, id_col, ids_col, "decoded binary", row)


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Digests that prove an encoding and its decoding, one row per document.

    Returns ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (the bytes that the ids decode to), both in lower-case
    hexadecimal.  The ids themselves stay on the executors.
    """
    def row(text):
        ids = np.frombuffer(byte_bpe_encoder(ranks).encode(text), "<u4").tolist()
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(decode_ids(ids, ranks)).hexdigest())

    return _over_texts(docs, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)


def vocabulary_size(definition: bytes) -> int:
    """Number of ids in a tokenizer's JSON definition, added tokens included."""
    parsed = json.loads(definition)
    return max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])]) + 1
