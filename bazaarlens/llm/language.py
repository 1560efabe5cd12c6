"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run that occurs somewhere in the
training text of a language.  The better the language fits, the longer its
phrases, so the language that needs the fewest bits of phrases for a text wins.
A suffix automaton per language holds every run of its training text; many
texts walk through all automata at once, in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A language is learned from whole texts, so many at most, and only as many as it
#: takes to reach so many bytes.  Texts of about this many characters come first.
TRAIN_DOCS = 40
TRAIN_BYTES = 16_000
TRAIN_LENGTH = 500

#: Bytes after which a phrase ends in any case, so that a long text is walked through
#: in many places at once.
BLOCK = 512

UNDETERMINED = "und"

_SPACE, _OTHER = 0, 1


@dataclass
class LanguageModel:
    """``steps[state + symbol]`` is the next state, or ~state where a phrase ends.

    Each language has symbols of its own, one for every byte of its training text.
    """

    languages: list[str]
    symbols: np.ndarray  # by language and byte
    steps: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _automaton(text: np.ndarray, width: int) -> np.ndarray:
    """All runs of ``text`` as a table of states by symbols; 0 is the start, -1 no step."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            then = steps[at][symbol]
            if length[then] == length[at] + 1:
                link[new] = then
            else:
                copy = len(steps)
                steps.append(dict(steps[then]))
                link.append(link[then])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == then:
                    steps[at][symbol] = copy
                    at = link[at]
                link[then] = link[new] = copy
        last = new
    table = np.full((len(steps), width), -1, np.int64)
    for state, out in enumerate(steps):
        for symbol, then in out.items():
            table[state, symbol] = then
    return table


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from sample texts by language; needs at least one letter in each."""
    symbols = np.full((len(samples), 256), _OTHER, np.uint8)
    tables, roots, bits, base = [], [], [], 0
    for own, language in zip(symbols, sorted(samples)):
        text = _letters(samples[language])[0]
        used = np.setdiff1d(text, [ord(" ")])
        own[used] = np.arange(len(used)) + 2
        own[ord(" ")] = _SPACE
        width = len(used) + 2
        table = _automaton(own[text], width)
        table[:, _OTHER] = -1
        fresh = np.maximum(table[0], 0)
        tables.append(np.where(table >= 0, table * width + base, ~(fresh * width + base)).ravel())
        roots.append(base)
        bits.append(math.log2(len(text) + 1))
        base += table.size
    steps = np.concatenate(tables).astype(np.int32)
    return LanguageModel(sorted(samples), symbols, steps, np.array(roots, np.int32), np.array(bits))


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case, a space for each run of other characters.

    Also where each text starts, and how many letters it has.
    """
    joined = [text.lower() if isinstance(text, str) else "" for text in texts]
    codes = np.frombuffer("\n".join([*joined, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    starts = np.cumsum([0, *(len(text) + 1 for text in joined)])
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]  # the first character after letters stands for its run
    keep[starts[:-1]] = True
    keep[starts[1:] - 1] = False  # the joints
    kept = np.where(letter, codes, np.uint32(ord(" ")))[keep]
    sizes = 1 + (kept >= 0x80) + (kept >= 0x800) + (kept >= 0x10000)
    data = np.frombuffer(kept.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
    firsts = np.concatenate([[0], np.cumsum(keep)])[starts]
    return data, np.concatenate([[0], np.cumsum(sizes)])[firsts], np.diff(np.concatenate([[0], np.cumsum(letter)])[starts])


def _phrase_bits(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bits each language needs for each text, and each text's letters."""
    data, starts, letters = _letters(texts)
    symbols = model.symbols[:, data]
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = starts[:-1][owner] + nth * BLOCK
    length = np.minimum(BLOCK, starts[1:][owner] - first)
    order = np.argsort(-length, kind="stable")
    first, length, owner = first[order], length[order], owner[order]
    state = np.repeat(model.roots[:, None], len(owner), axis=1)
    phrases = np.ones((len(model.languages), len(owner)), np.int32)
    live = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than each place
    for at in range(int(length[0]) if len(length) else 0):
        n = live[at]
        step = model.steps[state[:, :n] + symbols[:, first[:n] + at]]
        phrases[:, :n] += step < 0
        state[:, :n] = step ^ (step >> 31)
    total = np.stack([np.bincount(owner, p, len(texts)) for p in phrases])
    return total * model.bits[:, None], letters


def _samples(docs: DataFrame, train_docs: int, train_bytes: int) -> dict[str, list[str]]:
    """Whole labelled texts by language, near the usual length first, then by a hash of the text.

    Of a language with very many texts only those with a small hash are ranked, so that
    no task sees more than some hundred times what is taken.
    """
    labelled = docs.where(F.col("known") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("hash"))
    # One row for each language.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("hash").alias("least")).collect()
    limit = F.lit(0)
    for row in counts:
        share = max(row["least"], int((1 << 40) * min(1.0, 20 * train_docs / row["n"])))
        limit = F.when(F.col("lang") == row["lang"], share).otherwise(limit)
    few = labelled.where(F.col("hash") <= limit).dropDuplicates(["lang", "hash"])
    away = F.abs(F.log(F.length("text") / TRAIN_LENGTH))
    chosen = Window.partitionBy("lang").orderBy(F.floor(away * 2), "hash")
    rows = few.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= train_docs).select("lang", "n", "text")
    samples: dict[str, list[str]] = {}
    held: dict[str, int] = {}
    for row in rows.orderBy("lang", "n").collect():
        if held.get(row["lang"], 0) < train_bytes and any(c.isalpha() for c in row["text"]):
            samples.setdefault(row["lang"], []).append(row["text"])
            held[row["lang"]] = held.get(row["lang"], 0) + len(row["text"].encode())
    return samples


def language_guess(
    docs: DataFrame,
    known: Column | None = None,
    train_docs: int = TRAIN_DOCS,
    train_bytes: int = TRAIN_BYTES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Column:
    """An expression for the ``lang`` and ``score`` of each of the ``docs``, see :func:`identify_languages`."""
    texts = docs.select(
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).alias("lang"),
        (F.lit(True) if known is None else known).alias("known"),
    )
    samples = _samples(texts, train_docs, train_bytes)
    model = docs.sparkSession.sparkContext.broadcast(build_model(samples) if samples else None)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_predict(model.value, part) for part in _parts(batch.tolist())]
            yield pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

    return F.pandas_udf(predict, "lang string, score double")(F.col(text_col).cast("string"))


def identify_languages(docs: DataFrame, known: Column | None = None, id_col: str = "doc_id", **options: object) -> DataFrame:
    """Predict the language of every whole text.

    The model learns from whole texts, at most ``train_docs`` per language and no more
    once they have ``train_bytes`` bytes, among the rows where ``known`` holds and the
    language is not null.  Every letter of any script can match.  Returns one row per
    input row: the id, ``lang_pred`` (a learned language, or ``und`` for a text that is
    null or has no letter) and ``score``, from 0 to 1: how much more the second-best
    language needs.  Languages that need the same are taken by name.  With no labelled
    text at all, everything is ``und``.  ``options`` are those of :func:`language_guess`.
    """
    guessed = docs.select(F.col(id_col), language_guess(docs, known, **options).alias("guess"))
    return guessed.select(id_col, F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def _parts(texts: list[str | None], most: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in runs of about ``most`` characters, to bound memory."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= most:
            yield part
            part, held = [], 0
    if part:
        yield part


def _predict(model: LanguageModel | None, texts: list[str | None]) -> pd.DataFrame:
    if model is None:
        return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)})
    bits, letters = _phrase_bits(model, texts)
    best = bits.argmin(axis=0)
    ranked = np.sort(bits, axis=0)
    second = ranked[1] if len(ranked) > 1 else np.full(len(texts), np.inf)
    with np.errstate(invalid="ignore", divide="ignore"):
        score = np.where(letters > 0, 1 - ranked[0] / second, 0.0)
    names = np.array([*model.languages, UNDETERMINED], object)
    return pd.DataFrame({"lang": names[np.where(letters > 0, best, len(names) - 1)], "score": score})
