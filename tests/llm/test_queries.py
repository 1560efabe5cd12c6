"""The jobs over a folder of tables, against plain versions that go row by row."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from bazaarlens.llm import queries
from bazaarlens.llm.packing import load_tokenizer
from bazaarlens.llm.tokens import WORDS, load_vocabulary, read_vocabulary
from tests.conftest import data_root
from tests.llm.test_operators import linked_by_all_pairs


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def results(df):
    rows = df.collect()
    found = {row[0]: row for row in rows}
    assert len(found) == len(rows)
    return found


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages(spark, folder, texts):
    got = results(queries.document_languages(spark, folder))
    langs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    assert {k: row["held_out"] for k, row in got.items()} == {k: fold(k, 4) == 2 for k in texts}
    known = [k for k in texts if langs[k] and got[k]["held_out"] and any(c.isalpha() for c in texts[k])]
    assert known and np.mean([got[k]["lang_pred"] == langs[k] for k in known]) >= 0.95


def test_tokens(spark, folder, texts):
    plain = tiktoken.Encoding(
        "same", pat_str=WORDS.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
        mergeable_ranks=read_vocabulary(load_vocabulary()), special_tokens={},
    )
    expected = {}
    for k, text in texts.items():
        ids = plain.encode_ordinary(text)
        expected[k] = (k, len(ids), sha(" ".join(map(str, ids))), sha(text))
    assert {k: tuple(row) for k, row in results(queries.document_tokens(spark, folder)).items()} == expected


#: Known kinds of secrets: a pattern, the group that must be long enough, and how long.
KNOWN = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def test_secrets(spark, folder, texts):
    got = results(queries.document_secrets(spark, folder))
    assert len(got) == len(texts)
    for k, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(KNOWN.items())
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        ]
        base = [span for _, _, span in sorted(spans)]
        assert got[k]["base_sha256"] == sha(",".join(base)), k
        assert [got[k][f"n_{kind}"] for kind in KNOWN] == [sum(s.startswith(kind) for s in base) for kind in KNOWN]
        assert set(base) <= set(got[k]["spans"].split(","))


def test_lines(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    docs = Counter(line for text in texts.values() for line in {key(line) for line in text.split("\n")})
    expected = {}
    for k, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or docs[key(line)] < 10]
        expected[k] = (k, len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {k: tuple(row) for k, row in results(queries.documents_without_common_lines(spark, folder)).items()} == expected


def test_identical_documents(spark, folder, texts):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[text].append(k)
    got = results(queries.identical_documents(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
    for k, text in texts.items():
        same = groups[text]
        assert tuple(got[k]) == (k, max(same), len(same), k == max(same), sha(text))


def test_similar_documents(spark, folder, texts):
    ids = sorted(texts)
    sets, root = linked_by_all_pairs([texts[k] for k in ids], 2, 80)
    got = results(queries.similar_documents(spark, folder))
    expected = {k: (k, len(s), ids[r], ids[r] == k) for k, s, r in zip(ids, sets, root)}
    assert {k: tuple(row) for k, row in got.items()} == expected


def test_toxicity(spark, folder, texts):
    got = results(queries.document_toxicity(spark, folder))
    assert set(got) == set(texts)
    for k, row in got.items():
        assert row["held_out"] == (fold(k, 5) == 0) and row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1


def test_rates_meet_their_targets(spark, folder, texts):
    rates = queries.document_rates(spark, folder).collect()
    assert {row["doc_id"] for row in rates} == set(texts) and min(row["rate"] for row in rates) >= 0
    used = np.sum([np.array(row["posteriors"]) * row["rate"] * row["n_words"] for row in rates], axis=0)
    assert sorted(used / used.sum()) == pytest.approx(sorted(queries.MIX.values()), abs=1e-3)


def test_articles(spark, folder):
    """The pages keep their article in an element of its own, whose blocks are paragraphs and headings."""
    got = results(queries.page_articles(spark, folder))
    for page_id, _, page in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect():
        article = re.search(r"(?s)<article>(.*?)</article>", re.sub(r"(?s)<!--.*?-->", "", page or ""))
        blocks = re.split(r"</?(?:p|h\d|div|ul|ol|li|blockquote|pre|figure|figcaption|section)\b[^>]*>", article[1] if article else "")
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", re.sub("<br[^>]*>", " ", b))).split()) for b in blocks]
        text = "\n".join(line for line in lines if line)
        assert (got[page_id]["text"], got[page_id]["n_chars"]) == (text, len(text)), page_id


def test_packed_documents(spark, folder, texts):
    library = Tokenizer.from_str(load_tokenizer())
    library.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    assert set(pieces) == set(texts)
    for k, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        start = 0
        for row in sorted(pieces[k], key=lambda row: row["start"]):
            assert (row["start"], row["doc_tokens"]) == (start, len(ids))
            start += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : start].tobytes())
        assert start == len(ids)
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 2048


def test_vector_clusters(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r[0]: r[1] for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and np.isfinite(x) for x in r[1])}
    ids = sorted(vectors, key=lambda k: sha(f"3:{k}"))
    points = np.floor(1024 * np.array([vectors[k] for k in ids], float)).astype(np.int64)
    centroids = points[:8].copy()

    def distances():
        return ((points[:, None] - centroids) ** 2).sum(2)

    for _ in range(10):
        nearest = distances().argmin(1)
        for c in set(nearest.tolist()):
            members = points[nearest == c]
            centroids[c] = members.sum(0) // len(members)
    nearest, least = distances().argmin(1), distances().min(1)
    got = results(queries.vector_clusters(spark, folder))
    assert len(got) == len(ids)
    for k, cluster, distance in zip(ids, nearest.tolist(), least.tolist()):
        row = got[k]
        assert (row["cluster"], row["distance"]) == (cluster, distance)
        assert (row["cluster_inertia"], row["inertia"]) == (least[nearest == cluster].sum(), least.sum())
        assert row["centroid_sha256"] == sha(",".join(map(str, centroids[cluster].tolist())))
