"""Byte-pair token ids of texts, and texts from token ids.

A vocabulary is a file of ``base64(bytes) rank`` lines.  A text is split into
words by a pattern; a word starts as single bytes, and the neighbours whose
joined bytes have the lowest rank are merged until no joined pair has one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

#: How texts are split into words: English clitics, then runs of letters, of
#: digits or of other characters with the space before them, then white space.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Words whose ids a worker remembers, and characters of the longest such word.
REMEMBERED = 300_000
REMEMBERED_CHARS = 40

#: Words of up to so many bytes are merged together, longer ones singly.
SHORT_WORD = 64

#: Texts encoded together.
SLICE = 512


def read_vocabulary(lines: list[bytes]) -> dict[bytes, int]:
    """Ranks by bytes, from the lines of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word.

    Pairs wait in a heap by rank and place, so a word of n bytes takes
    n log n steps however long it is.
    """
    if word in ranks:
        return [ranks[word]]
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    waiting = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(waiting)
    while waiting:
        _, i, pair = heappop(waiting)
        j = after[i]
        if parts[i] is None or j == len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has been merged since
        parts[i], parts[j] = pair, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            if (joined := pair + parts[after[i]]) in ranks:
                heappush(waiting, (ranks[joined], i, joined))
        if before[i] >= 0 and (joined := parts[before[i]] + pair) in ranks:
            heappush(waiting, (ranks[joined], before[i], joined))
    return [ranks[part] for part in parts if part is not None]


class _Merges:
    """The rank map of neighbouring tokens, for merging many words at once."""

    NONE = np.int32(2**31 - 1)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.width = max(ranks.values()) + 2
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        joined = {
            ranks[a] * self.width + ranks[b]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (a := token[:i]) in ranks and (b := token[i:]) in ranks
        }
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[pair] for pair in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two joined tokens, or NONE; a token below 0 joins nothing."""
        pair = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.joined[at], self.NONE)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """The token ids of words of similar length, as 32-bit integers.

        Each step merges, in every word, the leftmost pair of the lowest rank.
        """
        size = max(map(len, words))
        bytes_ = np.frombuffer(b"".join(word.ljust(size, b"\0") for word in words), np.uint8).reshape(-1, size)
        length = np.fromiter(map(len, words), np.int64, len(words))
        column = np.arange(size + 1)
        tokens = np.full((len(words), size + 1), -1, np.int32)
        tokens[:, :size] = np.where(column[:size] < length[:, None], self.single[bytes_], -1)
        ranks = np.full((len(words), size + 1), self.NONE)
        ranks[:, :size] = self._rank(tokens[:, :-1], tokens[:, 1:])
        done, rows = tokens.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            live = lowest < self.NONE
            if not live.all():
                done[rows[~live]] = tokens[~live]
                rows, tokens, ranks, at, lowest = rows[live], tokens[live], ranks[live], at[live], lowest[live]
            each = np.arange(len(rows))
            tokens[each, at] = lowest
            close = np.minimum(column + (column > at[:, None]), size)  # the right one of the pair goes
            tokens, ranks = np.take_along_axis(tokens, close, 1), np.take_along_axis(ranks, close, 1)
            ranks[each, at] = self._rank(lowest, tokens[each, np.minimum(at + 1, size)])
            left = np.maximum(at - 1, 0)
            ranks[each, left] = np.where(at > 0, self._rank(tokens[each, left], lowest), ranks[each, left])
        ends = np.cumsum((done >= 0).sum(axis=1) * 4).tolist()
        ids = done[done >= 0].tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def merge(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The token ids of distinct words, as 32-bit integers."""
        rest = sorted((word for word in words if len(word) <= SHORT_WORD and word not in self.ranks), key=len)
        found = {w: np.array(merge_word(w, self.ranks), np.int32).tobytes() for w in words.difference(rest)}
        for start in range(0, len(rest), 4096):
            some = rest[start : start + 4096]
            found.update(zip(some, self.fold(some)))
        return found


class _Words(dict):
    """Token ids, as 32-bit integers, by the text between two spaces.

    The pattern always cuts before a space that follows no other white space,
    so texts are cut there first, and most parts are known already.  The words
    of the others are merged together.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merges = _Merges(ranks)
        self.words = regex.compile(WORDS).findall
        self.later_space = re.compile(r"\s ").search
        self.first_spaces = re.compile(r"(?<!\s) ").split
        self.pieces = {rank: piece for piece, rank in ranks.items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
        texts = [text or "" for text in texts]
        parts = [self.first_spaces(t) if self.later_space(t) else t.split(" ") for t in texts]
        first = [[word.encode() for word in self.words(p[0])] for p in parts]
        unknown = {part for p in parts for part in p[1:]}.difference(self)
        split = {part: [word.encode() for word in self.words(" " + part)] for part in unknown}
        merged = self.merges.merge({word for words in chain(first, split.values()) for word in words})
        self.update((part, b"".join(map(merged.__getitem__, words))) for part, words in split.items())
        ids = [
            b"".join(chain(map(merged.__getitem__, f), map(self.__getitem__, p[1:]))) for f, p in zip(first, parts)
        ]
        for part in unknown:
            if len(part) > REMEMBERED_CHARS:
                del self[part]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


_words: dict[str, _Words] = {}


def _shared_words(name: str, lines: list[bytes]) -> _Words:
    """The words of one vocabulary, kept from task to task in a worker."""
    if name not in _words:
        _words.clear()
        _words[name] = _Words(read_vocabulary(lines))
    return _words[name]


def load_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> list[bytes]:
    """The lines of a vocabulary file on the machine that runs the Spark driver.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read().splitlines()


def encode(
    docs: DataFrame,
    vocabulary: list[bytes],
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """All columns of ``docs`` and the token ids of each whole text.

    With ``decoded_col`` the ids are also turned back into bytes, to check a
    vocabulary.  A null or empty text has no ids.  Columns of the new names are
    replaced.  The vocabulary must have a rank for every single byte.
    """
    new = [ids_col] if decoded_col is None else [ids_col, decoded_col]
    docs = docs.drop(*new)
    at = docs.columns.index(text_col)

    def run(words: _Words, batch: pa.RecordBatch) -> list[pa.Array]:
        ids = words.encode(batch.column(at).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
        if decoded_col is None:
            return [lists]
        return [lists, pa.array((words.decode(np.frombuffer(x, np.int32).tolist()) for x in ids), pa.binary())]

    types = [ArrayType(IntegerType()), BinaryType()]
    return _with_columns(docs, vocabulary, run, dict(zip(new, types)))


def decode(tokens: DataFrame, vocabulary: list[bytes], ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """All columns of ``tokens`` and the bytes that each row's ids stand for; null for null."""
    tokens = tokens.drop(decoded_col)
    at = tokens.columns.index(ids_col)

    def run(words: _Words, batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([None if ids is None else words.decode(ids) for ids in batch.column(at).to_pylist()], pa.binary())]

    return _with_columns(tokens, vocabulary, run, {decoded_col: BinaryType()})


def _with_columns(
    df: DataFrame,
    vocabulary: list[bytes],
    run: Callable[[_Words, pa.RecordBatch], list[pa.Array]],
    new: dict[str, DataType],
) -> DataFrame:
    """``df`` with new columns that ``run`` makes of a few rows at a time."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    name = hashlib.sha256(b"\n".join(vocabulary)).hexdigest()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _shared_words(name, shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                yield pa.RecordBatch.from_arrays([*part.columns, *run(words, part)], [*part.schema.names, *new])

    schema = StructType([*df.schema.fields, *(StructField(c, kind) for c, kind in new.items())])
    return df.mapInArrow(each, schema)
