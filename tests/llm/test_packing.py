"""Packed windows: every token once, nothing padded, steps balanced.  All texts are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaarlens.llm import packing
from bazaarlens.llm.packing import load_tokenizer, pack_documents

SCHEMA = "doc_id long, text string, start long, window string"


def texts():
    rng = random.Random(13)
    words = "River stone, don't 3.5 Äpfel 日本語 İstanbul naïve éte x\u0085y a b 🙂🙂 <|endoftext|> \tend".split(" ")
    made = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 40, 300, 2000]))) for _ in range(80)]
    return [*made, None, "", "   \n ", made[0], "ab" * 30_000, "a\n\nb \r\n c"]


@pytest.mark.parametrize("held", [1 << 21, 3000])
def test_each_token_lies_in_one_full_window(spark, monkeypatch, held):
    monkeypatch.setattr(packing, "HELD_TOKENS", held)
    monkeypatch.setattr(packing, "SLICE", 7)
    docs = spark.createDataFrame([(k, text, 0, None) for k, text in enumerate(texts())], SCHEMA).repartition(3)
    rows = pack_documents(docs, load_tokenizer(), smallest=64, step_tokens=8192).collect()

    library = Tokenizer.from_str(load_tokenizer())
    library.encode_special_tokens = True
    found, windows = defaultdict(list), defaultdict(list)
    for row in rows:
        found[row["doc_id"]].append(row)
        windows[row["sequence_id"]].append(row)
        assert row["length"] * 4 == len(row["ids"]) > 0
    for k, text in enumerate(texts()):
        pieces = sorted(found[k], key=lambda row: row["start"])
        ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [row["start"] for row in pieces] == np.cumsum([0, *(row["length"] for row in pieces)])[:-1].tolist()
        assert {row["doc_tokens"] for row in pieces} == {len(ids)}
    steps = defaultdict(dict)
    for key, pieces in windows.items():
        pieces.sort(key=lambda row: row["offset"])
        ends = np.cumsum([0, *(row["length"] for row in pieces)]).tolist()
        assert [row["offset"] for row in pieces] == ends[:-1]
        assert ends[-1] == pieces[0]["window"] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
        steps[pieces[0]["step_id"]][key] = ends[-1]
    for step in steps.values():
        assert len(set(step.values())) == 1 and sum(step.values()) <= 8192


def test_words_of_common_letters_need_the_model_alone():
    definition = load_tokenizer()
    library = Tokenizer.from_str(definition)
    encoder = packing._Encoder(definition)
    encoder.tokenizer = None
    for word in ["Äpfel,", "naïve", "ÉTÉ's", "Łódź²x½", "İstanbul", "¿ñ?", "l'œuvre", "plain", "$3.5"]:
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_steps_cost_about_the_same():
    windows = [[packing.Piece(None, 0, n), packing.Piece(None, 0, 64 - n)] for n in range(1, 33)]
    groups, count = packing.step_groups(windows, 8 * 64)
    costs = defaultdict(list)
    for window, group in zip(windows, groups):
        costs[group].append(sum(piece.length**2 for piece in window))
    assert count == 4 and {len(own) for own in costs.values()} == {8}
    sums = [sum(own) for own in costs.values()]
    assert max(sums) < 1.02 * min(sums)


def test_no_documents_and_bad_windows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_documents(docs, load_tokenizer()).collect() == []
    with pytest.raises(ValueError):
        pack_documents(docs, load_tokenizer(), largest=1000)
