"""Documents packed into training windows of several sizes, without padding.

Window sizes are powers of two.  A document goes to the tier of the smallest
window that holds it; longer ones first give up whole windows of the largest
size.  Every tier is packed from its longest piece down: the gap behind it is
filled with the longest pieces of shorter tiers that fit, and where none fits, one
is cut.  What is left at the end of a partition is cut into ever smaller windows.
So every window is full, and few documents are cut more often than they must be.

Windows are then dealt into groups for one training step each: of one window size,
about equally many tokens, and similar cost of attention, which grows with the
square of a piece's length.

Each task packs the documents of its own partition as they stream by and holds a
bounded number of tokens, so nothing is shuffled.  Ids are stable for a stored
table; write the result before several jobs read it.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Tokens packed together; a longer document is held whole.
HELD_TOKENS = 1 << 21

#: Words whose ids a worker remembers, and characters of the longest such word.
REMEMBERED = 300_000
REMEMBERED_CHARS = 40

#: The letters that a byte-level model has for bytes which are no printable character.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}

#: Texts held together.
SLICE = 512

PIECE = (
    "start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window long, step_id long"
)


class Document(NamedTuple):
    """A document's id and its token ids as little-endian 32-bit integers."""

    key: object
    ids: bytes


class Piece(NamedTuple):
    """A run of a document's tokens."""

    document: Document
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(start=self.start + length, length=self.length - length)


class _Pieces:
    """Pieces by length.  Bit n of ``lengths`` says whether there is one of n tokens."""

    def __init__(self) -> None:
        self.by_length: defaultdict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        if piece.length:
            self.by_length[piece.length].append(piece)
            self.lengths |= 1 << piece.length

    def longest(self, limit: int) -> Piece | None:
        """Take out the longest piece of at most ``limit`` tokens."""
        length = (self.lengths & ((2 << limit) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return piece


def split_windows(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    """Cut a row of pieces into full windows, each a power of two, largest first."""
    pieces = list(pieces)
    total = sum(piece.length for piece in pieces)
    for bit in reversed(range(total.bit_length())):
        room, window = total & (1 << bit), []
        while room:
            piece = pieces.pop(0)
            if piece.length > room:
                piece, rest = piece.cut(room)
                pieces.insert(0, rest)
            window.append(piece)
            room -= piece.length
        if window:
            yield window


class Packer:
    """Packs documents into windows of at most ``largest`` tokens and at least ``smallest``."""

    def __init__(self, largest: int, smallest: int):
        self.largest, self.smallest = largest, smallest
        self.pieces = _Pieces()

    def add(self, document: Document) -> Iterator[list[Piece]]:
        """Take in a document; windows that it fills alone come out at once."""
        rest = Piece(document, 0, len(document.ids) // 4)
        while rest.length >= self.largest:
            full, rest = rest.cut(self.largest)
            yield [full]
        self.pieces.add(rest)

    def pack(self, last: bool) -> Iterator[list[Piece]]:
        """Full windows of the pieces at hand.

        The pieces of a window that can't be filled wait for more documents, or,
        if these were the ``last``, are cut into smaller windows.
        """
        while (piece := self.pieces.longest(self.largest)) is not None:
            size = max(self.smallest, 1 << (piece.length - 1).bit_length())
            window, gap = [piece], size - piece.length
            while gap:
                piece = self.pieces.longest(gap)
                if piece is None:
                    longer = self.pieces.longest(self.largest)
                    if longer is None:
                        break
                    piece, rest = longer.cut(gap)
                    self.pieces.add(rest)
                window.append(piece)
                gap -= piece.length
            if not gap:
                yield window
            elif last:
                yield from split_windows(window)
            else:
                for piece in window:
                    self.pieces.add(piece)
                return


def step_groups(windows: list[list[Piece]], step_tokens: int) -> tuple[list[int], int]:
    """A group number for each window, and how many groups there are.

    Windows of one size are dealt back and forth in order of their attention cost.
    """
    sizes: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    for k, window in enumerate(windows):
        sizes[sum(piece.length for piece in window)].append((sum(piece.length**2 for piece in window), k))
    groups, used = [0] * len(windows), 0
    for size, costs in sorted(sizes.items()):
        count = -(-len(costs) * size // step_tokens)
        for place, (_, k) in enumerate(sorted(costs, reverse=True)):
            lap, at = divmod(place, count)
            groups[k] = used + (count - 1 - at if lap % 2 else at)
        used += count
    return groups, used


class _Encoder(dict):
    """Token ids, as little-endian 32-bit integers, by the text between two spaces.

    The tokenizer drops white space and never joins what it parts, so the ids of a
    text are those of its words in a row.  Most new words are printable and have no
    character from U+0300 on, where combining marks begin.  For them the normalizer only
    lowers letters, so they are split by the tokenizer's own pattern, which leaves letters
    together, and given to its model directly, which takes a third of the time.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isprintable() and (word.isascii() or max(word) < "\u0300"):
            lower = word.lower()
            if word.isalpha() and lower.isalpha():
                ids = self.parts.get(lower) or self.merge(lower)
            else:
                ids = b"".join([self.parts.get(part) or self.merge(part) for part in self.split(lower)])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids

    def merge(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        if len(part) <= REMEMBERED_CHARS:
            self.parts[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        for known in (self, self.parts):
            if len(known) > REMEMBERED:  # frequent words came first and stay
                for word in list(islice(reversed(known), REMEMBERED // 2)):
                    del known[word]
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def load_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer that drops white space, read on the machine of the Spark driver.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    largest: int = 2048,
    smallest: int = 256,
    step_tokens: int = 65536,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document and the window that it lies in.

    A document's tokens are those of its whole text, and ``end_id``; a null or
    empty text has ``end_id`` alone.  Every token lies in exactly one piece.
    Columns: the id; ``start``, ``length`` and ``ids`` of the piece, the ids as
    little-endian 32-bit integers; ``doc_tokens``, how many the whole document has;
    ``sequence_id``, the piece's ``offset`` there and the ``window``'s size; and
    ``step_id``, a group of windows for one training step.

    Windows have ``largest`` tokens or a smaller power of two, below ``smallest``
    only at the end of a partition.  Repeated rows and null ids are documents of
    their own.  Other columns are left out.
    """
    for size in (largest, smallest):
        if size < 1 or size & (size - 1):
            raise ValueError("window sizes must be powers of two")
    if smallest > largest:
        raise ValueError("the smallest window must not exceed the largest")
    schema = StructType(
        [StructField(id_col, docs.schema[text_col if id_col == text_col else id_col].dataType)]
        + StructType.fromDDL(PIECE).fields
    )
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _Encoder(shared.value), Packer(largest, smallest)
        sequence = step = TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence, step
            groups, used = step_groups(windows, step_tokens)
            found = []
            for window, group in zip(windows, groups):
                size, offset = sum(piece.length for piece in window), 0
                for (key, ids), start, length in window:
                    part = ids[4 * start : 4 * (start + length)]
                    found.append((key, start, length, part, len(ids) // 4, sequence, offset, size, step + group))
                    offset += length
                sequence += 1
            step += used
            columns = zip(*found) if found else [[]] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        windows: list[list[Piece]] = []
        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                keys, texts = (column.to_pylist() for column in batch.slice(at, SLICE).columns)
                for document in map(Document, keys, (encoder.encode(text) + end for text in texts)):
                    windows.extend(packer.add(document))
                    held += len(document.ids) // 4
                    if held >= HELD_TOKENS:
                        yield rows([*windows, *packer.pack(last=False)])
                        windows, held = [], 0
        yield rows([*windows, *packer.pack(last=True)])

    return docs.select(id_col, text_col).mapInArrow(each, schema)
