"""Source divergence against a plain count of every word, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bazaarlens.llm import divergence
from bazaarlens.llm.divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, word string, p long, total long"


def plain_divergence(rows, min_docs, top):
    """The report worked out word by word."""
    groups, langs, seen = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        groups[lang, source].update(words)
        langs[lang].update(words)
        seen[lang].update(set(words))
    result = set()
    for lang in {lang for lang, _ in groups}:
        kept = {w for w, n in seen[lang].items() if n >= min_docs}

        def level(counts, word):
            return 1 + 10**9 * (counts[word] + 2) // (sum(counts[w] for w in kept) + 2 * len(kept))

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        own = {source: counts for (one, source), counts in groups.items() if one == lang}
        for source, counts in own.items():
            pairs = [
                (sum(price(level(counts, w), level(other, w)) for w in kept), item)
                for item, other in own.items()
                if item != source
            ]
            terms = [
                (price(level(counts, w), level(langs[lang], w)), w)
                for w in kept
                if counts[w] and level(counts, w) > level(langs[lang], w)
            ]
            for part, found, limit in [("pair", pairs, None), ("term", terms, top)]:
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, source, part, item, v, k) for k, (v, item) in enumerate(found[:limit], 1)}
    return result


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_every_pair_and_term(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_WORDS", 50)
    rng = random.Random(11)
    vocabulary = ["Tree", "tree", "ÄPFEL", "äpfel", "日本", "stone", "green", "x1y", "don't", "rare"] + [f"w{c}" for c in "abcdefgh"]
    rows = []
    for k in range(150):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", None, "Ä"])
        weights = [1 + (k % 3) * (n % 4) for n in range(len(vocabulary))]
        rows.append((" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 12))), lang, source))
    rows += [rows[0], rows[0], (None, "en", "empty"), ("", "fr", "a"), ("12 !?", "fr", "b"), ("word " * 20_000, "en", "s2")]
    docs = spark.createDataFrame([(k % 100, *row, "x", 1, 2) for k, row in enumerate(rows)], SCHEMA)
    got = source_divergence(docs, min_docs=5, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(row) for row in got.collect()]
    assert set(found) == plain_divergence(rows, 5, 4) and len(found) == len(set(found))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
