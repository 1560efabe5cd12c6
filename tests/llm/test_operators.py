"""Each text operator on small rows with known results, odd rows included.

All texts, credentials and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
import tiktoken

from bazaarlens.llm import mixing, neighbours, toxicity
from bazaarlens.llm.components import connected_components
from bazaarlens.llm.exact import DigestIndex, exact_duplicates
from bazaarlens.llm.language import identify_languages
from bazaarlens.llm.lines import LineRuns, drop_common_lines
from bazaarlens.llm.near import near_duplicates
from bazaarlens.llm.pages import extract_articles, read_blocks
from bazaarlens.llm.secrets import find_secrets
from bazaarlens.llm.tokens import WORDS, decode, encode, load_vocabulary, read_vocabulary
from bazaarlens.plans.storage import new_run_folder

DOCS = "doc_id long, text string, lang string, node string, key string"  # two columns that operators use inside


def documents(spark, texts, langs=None):
    rows = [(k, text, langs[k] if langs else None, None, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the house and water of with".split(), "de": "der und ist nicht haus wasser".split()}
    langs = [rng.choice(["en", "de"]) for _ in range(60)]
    texts = [" ".join(rng.choices(words[lang], k=12)) for lang in langs] + [None, "", "12 !?", "THE HOUSE"]
    docs = documents(spark, texts, [*langs, None, None, None, None])
    got = by_id(identify_languages(docs, known=docs["doc_id"] % 2 == 0))
    assert [got[k]["lang_pred"] for k in range(60)] == langs
    assert [got[k]["lang_pred"] for k in range(60, 64)] == ["und", "und", "und", "en"]
    assert all(0 <= row["score"] <= 1 for row in got.values())


def test_languages_of_many_scripts(spark):
    """Made-up texts of random letters from each script's own range, and from parts of one script."""
    rng = random.Random(2)
    ranges = {"ko": (0xAC00, 0xAE00), "ru": (0x430, 0x450), "el": (0x3B1, 0x3C9), "zh": (0x4E00, 0x4F00), "hi": (0x905, 0x930), "en": (97, 123)}
    words = {lang: ["".join(chr(rng.randrange(*span)) for _ in range(rng.randint(2, 6))) for _ in range(80)] for lang, span in ranges.items()}
    words["ja"] = [word[::-1] for word in words["zh"]]  # the same letters in another order
    langs = [lang for lang in words for _ in range(30)]
    docs = documents(spark, [" ".join(rng.choices(words[lang], k=25)) for lang in langs], langs)
    got = by_id(identify_languages(docs, known=docs["doc_id"] % 2 == 0))
    assert [got[k]["lang_pred"] for k in range(len(langs))] == langs


def test_languages_without_labels_or_rows(spark):
    assert by_id(identify_languages(documents(spark, ["text"])))[0]["lang_pred"] == "und"
    assert identify_languages(spark.createDataFrame([], DOCS)).collect() == []


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    vocabulary = load_vocabulary()
    library = tiktoken.Encoding(
        "same", pat_str=WORDS.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
        mergeable_ranks=read_vocabulary(vocabulary), special_tokens={},
    )
    rng = random.Random(2)
    texts = ["", None, "a" * 5_000, "don't  stop\n\n now ", " \t x", "日本語 🙂🙂 ½", "  ", "x  y   z\n  w"]
    texts += ["".join(rng.choice("ab é\n'1!  ") for _ in range(60)) for _ in range(200)]
    tokens = encode(documents(spark, texts), vocabulary)
    got = by_id(decode(tokens, vocabulary))
    for k, text in enumerate(texts):
        assert got[k]["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(got[k]["decoded"]).decode() == (text or "")


@pytest.mark.parametrize("cell_rows", [50, 8192])
def test_neighbours_against_all_inner_products(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    data = rng.standard_normal((400, 16)) * rng.uniform(0.5, 2, (400, 1))
    data[100:180] = data[100]  # copies tie
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(vectors, every=20, count=10).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert sorted(found) == list(range(0, 400, 20))
    hits = 0
    for query, got in found.items():
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(400), -scores))[:10].tolist()))
        assert len(got) == 10 and query not in got
    assert hits >= 0.9 * 10 * len(found)


def test_secrets_and_their_places(spark):
    token = "q7Zp4LmX2vTb9KcR5wNd"
    texts = [
        f"é password = '{'abc12345'}' token: short",
        "key AKIA" + "B" * 12 + " AKIAB",
        "0123456789abcdef" * 2 + "0",
        f"say {token} twice, not 0123456789012345678901 or example{token}",
        None,
        "",
    ]
    got = by_id(find_secrets(documents(spark, texts)))
    spans = {k: [(s["kind"], s["start"], s["end"]) for s in row["secrets"]] for k, row in got.items()}
    assert spans[0] == [("assign", 2, 22)]
    assert spans[1] == [("access", 4, 20)]
    assert spans[2] == [("hex", 0, 33)]  # the counting digits are on the allow-list, which only random strings heed
    assert spans[3] == [("random", 4, 24)]
    assert spans[4] == spans[5] == []


@pytest.mark.parametrize("length", [20, 32])
def test_random_strings_of_every_class_are_secrets(spark, length):
    rng = random.Random(length)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    classes = [lower + digits, upper + digits, upper + "234567", lower, lower + upper, lower + upper + digits]
    classes += [digits + "abcdef", lower + upper + digits + "-_"]
    # Made-up tokens, 500 of each class.
    texts = [f"use {''.join(rng.choices(letters, k=length))} here" for letters in classes for _ in range(500)]
    texts += ["see /blog/2024/how-to-share-files-with-friends", "no 31415926535897932384626", "a_long_name_of_some_setting"]
    got = by_id(find_secrets(documents(spark, texts)))
    missed = [sum(not got[k]["secrets"] for k in range(500 * c, 500 * c + 500)) / 500 for c in range(len(classes))]
    assert max(missed) <= 0.05, missed
    assert not any(got[k]["secrets"] for k in range(len(texts) - 3, len(texts)))


def test_mixing_meets_its_targets(spark):
    texts = ["good words here"] * 30 + ["bad stuff there"] * 10 + [None, ""]
    labels = spark.createDataFrame([(k, "a" if k < 30 else "b") for k in range(40)], "doc_id long, domain string")
    docs = documents(spark, texts)
    rates = mixing.mixing_rates(docs, labels, {"a": 0.5, "b": 0.5}).cache()
    used = np.sum([np.array(r["posteriors"]) * r["rate"] * r["n_words"] for r in rates.collect()], axis=0)
    assert used[0] == pytest.approx(used[1], rel=1e-4)
    assert min(r["rate"] for r in rates.collect()) >= 0
    assert mixing.apply_rates(docs, rates).columns == docs.columns
    assert mixing.mixing_rates(documents(spark, ["x"]), labels.limit(0), {"a": 1.0}).first()["rate"] == 1.0


def test_mixing_keeps_a_domain_and_meets_its_targets(spark):
    texts = ["good words here"] * 30 + ["bad stuff there"] * 10
    labels = spark.createDataFrame([(k, "a" if k < 30 else "b") for k in range(40)], "doc_id long, domain string")
    rates = mixing.mixing_rates(documents(spark, texts), labels, {"a": 0.9, "b": 0.1}, kept="a").collect()
    used = np.sum([np.array(r["posteriors"]) * r["rate"] * r["n_words"] for r in rates], axis=0)
    assert used[0] / used.sum() == pytest.approx(0.9, abs=1e-4)
    assert all(r["rate"] >= 1 for r in rates if r["doc_id"] < 30)
    assert used.sum() < 1.2 * 3 * len(texts)


def test_mixing_brings_no_training_texts_to_the_driver(spark, monkeypatch):
    texts = ["river stone green", "stone river walk", "paper music lamp", "music paper light"] * 5  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, "ab"[k % 4 // 2]) for k in range(16)], "doc_id long, domain string")
    monkeypatch.setattr(type(docs), "toPandas", None)
    rates = mixing.mixing_rates(docs, labels, {"a": 0.5, "b": 0.5}).collect()
    assert all((row["posteriors"][0] > 0.5) == (row["doc_id"] % 4 < 2) for row in rates) and len(rates) == 20


def test_common_lines_go_everywhere(spark):
    texts = [f"Line {k}\n Shared Line\t\n\nshared line" for k in range(10)] + ["only here\nLINE 3", None, ""]
    got = by_id(drop_common_lines(documents(spark, texts), min_docs=10))
    assert got[0]["text"] == "Line 0\n" and (got[0]["n_lines"], got[0]["n_dropped"]) == (4, 2)
    assert got[10]["text"] == "only here\nLINE 3"
    assert [(got[k]["text"], got[k]["n_lines"]) for k in (11, 12)] == [("", 1), ("", 1)]


def test_line_runs_count_on_in_a_later_session(spark):
    """Random lines in 11 batches, against a plain count; the runs are opened anew before each."""
    rng = random.Random(8)
    folder, seen = new_run_folder(spark, "line-runs"), []
    for _ in range(11):
        batch = [bytes([rng.randrange(1 + rng.randrange(60))]) for _ in range(40)]
        seen += batch
        runs = LineRuns(spark, folder, enough=10, fanout=3)
        runs.add(spark.createDataFrame([(line,) for line in batch], "line binary"))
    found = {bytes(row["line"]) for row in LineRuns(spark, folder, enough=10, fanout=3).common().collect()}
    assert found == {line for line in seen if seen.count(line) >= 10}
    assert runs.runs == [(0, 8), (9, 9), (10, 10)]


def test_exact_duplicates_now_and_later(spark):
    index = DigestIndex(spark, new_run_folder(spark, "test-index"), buckets=4)
    got = by_id(exact_duplicates(documents(spark, ["a", "b", "a", None, ""]), index))
    assert [(got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) for k in range(5)] == [
        (2, 2, False), (1, 1, True), (2, 2, True), (4, 2, False), (4, 2, True),
    ]
    assert got[0]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    later = spark.createDataFrame([(10, "a"), (11, "new")], "doc_id long, text string")
    assert {k: row["kept"] for k, row in by_id(exact_duplicates(later, index)).items()} == {10: False, 11: True}


def linked_by_all_pairs(texts, size, percent):
    """The shingle sets, and each text's smallest reachable place over links between all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return sets, root


def test_a_bucket_of_digests_is_one_file_however_many_tasks_write(spark, monkeypatch):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    deal = type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda self, count, *by: deal(self, 5 * count + 1, *by))
    index = DigestIndex(spark, new_run_folder(spark, "test-index"), buckets=4)
    assert exact_duplicates(docs, index).where("kept").count() == 200
    assert len(index.rows().inputFiles()) == 4


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(5)]
    texts = [" ".join(words) for words in base]
    for words in base:
        for edits in (1, 1, 2, 3, 5, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy).upper())
    texts += ["one", "One", None, "  ", "one two"]
    sets, root = linked_by_all_pairs(texts, 2, 80)
    got = by_id(near_duplicates(documents(spark, texts), shingle_words=2, percent=80))
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize(("size", "base_kept"), [(2, True), (5, False)])
def test_near_duplicates_among_edited_copies(spark, size, base_kept):
    """Copies of one text with up to a tenth of its words changed: some are alike, most are not."""
    rng = random.Random(size)
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    texts = [" ".join(base)] if base_kept else []
    while len(texts) < 240:
        # Every third copy goes on from an earlier one, so that chains and shared edits occur.
        copy = texts[rng.randrange(len(texts))].split() if len(texts) % 3 == 2 else list(base)
        for _ in range(rng.randrange(1, 18 if size == 2 else 8)):
            place = rng.randrange(len(copy))
            copy[place : place + 1] = rng.choice([[], ["also"], [f"w{rng.randrange(300)}"]])
        texts.append(" ".join(copy))
    _, root = linked_by_all_pairs(texts, size, 80)
    assert 2 < len(set(root)) < 200
    got = by_id(near_duplicates(documents(spark, texts), shingle_words=size, percent=80))
    assert [got[k]["component_id"] for k in range(len(texts))] == root


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    got = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(50)]
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [" ".join(rng.choices(words, k=40) + ["slur"] * (2 * t)) for t in toxic] + [None, "", "?!"]
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(documents(spark, texts), labels, known=labels["doc_id"] % 5 != 0))
    held = range(0, 400, 5)
    assert np.mean([(got[k]["score"] >= 0.5) == toxic[k] for k in held]) > 0.95
    assert all(0 <= got[k]["score"] <= 1 for k in range(403))


def test_articles_without_site_parts(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body class='has-sidebar'>"
        "<header>Site</header><nav><a>Home</a></nav><div class=\"ad\">Buy</div><article><header><h1>Head &amp;\n line</h1>"
        "</header><p><b>One<br>two<p>Three</p><aside>Aside</aside><div id=comments>First!</div></article>"
        "<form>Search</form><footer>&copy; x</footer></body></html>"
    )
    plain = "<body><div>Shop of things</div><div>Text {}</div><div>Call us</div></body>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "no url", ""), (3, "http://c.example", "plain text")]
    rows += [(k, f"http://b.example/{k}", plain.format(k)) for k in range(4, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extract_articles(pages).collect()}
    assert got[0] == "Head & line\nOne two\nThree"
    assert (got[1], got[2], got[3]) == ("", "", "plain text")
    assert [got[k] for k in range(4, 8)] == [f"Text {k}" for k in range(4, 8)]
    assert read_blocks("<p>a" * 3_000 + "<") and os.environ["TOKENIZER_DIR"]


def test_articles_without_what_templates_repeat(spark):
    def story(k):
        return f"Story {k} tells at some length of things that only happened on day {k}."

    news = "<div>Daily News</div><article><h1>Day {0}</h1><p>{1}</p><p>Send this to a friend</p></article>"
    sport = "<div>Daily News</div><main><p>All our results</p><p>{1}</p><p>Table of the season</p></main><div>Call us</div>"
    teasers = "<div>Daily News</div><div>{1}</div><article>More {0}</article><div>Call us</div>"
    kinds = [news] * 6 + [sport] * 3 + [teasers] * 2
    rows = [(k, f"http://a.example/{k}", kind.format(k, story(k))) for k, kind in enumerate(kinds)]
    rows += [(20, "http://a.example/20", None), (21, "http://a.example/21", "")]
    # One article at several addresses, and one without a template to tell.
    rows += [(k, f"http://a.example/{k}", news.format("x", story("x")) + f"<!-- {k} -->") for k in (30, 31, 32)]
    rows += [(k, f"http://b.example/{k}", "<p>Same text</p>") for k in (40, 41, 42)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extract_articles(pages).collect()}
    assert [got[k] for k in range(6)] == [f"Day {k}\n{story(k)}" for k in range(6)]
    assert [got[k] for k in range(6, 9)] == [story(k) for k in range(6, 9)]
    assert all(got[k].startswith(story(k)) for k in (9, 10))
    assert (got[20], got[21]) == ("", "")
    assert {got[k] for k in (30, 31, 32)} == {f"Day x\n{story('x')}"}
    assert {got[k] for k in (40, 41, 42)} == {"Same text"}


def test_a_short_article_brings_nothing_along(spark):
    # All pages and readers are made up.
    page = (
        "<div>Daily News</div><article><p>Rain {0}.</p><p>Sun {0}.</p></article>"
        "<div class='{1}'><p>I do not agree at all with what was said about day {0}, and I will say why.</p></div>"
    )
    kinds = ["reader-opinions", "x", "talk", "comments", "y"]
    rows = [(k, f"http://c.example/{k}", page.format(k, kind)) for k, kind in enumerate(kinds)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extract_articles(pages).collect()}
    assert got == {k: f"Rain {k}.\nSun {k}." for k in range(5)}


def test_articles_keep_paragraphs_that_recur(spark):
    # Three of twelve articles quote the same two made-up lines.
    quote = "<p>The quoted first line.</p><p>And its second line.</p>"
    def body(k):
        return f"<div>Site</div><article><h1>No {k}</h1><p>Story number {k} has a text of its own here.</p>{quote * (k < 3)}<p>Share it</p></article>"
    pages = spark.createDataFrame([(k, f"http://d.example/{k}", body(k)) for k in range(12)], "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in extract_articles(pages).collect()}
    story = "No {0}\nStory number {0} has a text of its own here."
    assert got == {k: story.format(k) + "\nThe quoted first line.\nAnd its second line." * (k < 3) for k in range(12)}


def test_pages_with_very_many_open_elements():
    blocks = read_blocks("<div>x</span>" * 40_000 + "</p>" * 40_000)
    assert len(blocks) == 40_000 and {text for _, text, _ in blocks} == {"x"}


def test_articles_keep_parts_named_after_their_subject():
    page = (
        '<article><h2 id="how-to-share-files">How to share files</h2><section id="related-work"><p>Others</p></section>'
        '<p class="menu-of-the-day">Soup</p><h3 id="search">Search</h3><div class="share-buttons">Send</div>'
        '<div class="wide related">More</div><div id="comments">First!</div></article><div id="site-menu">Home</div>'
    )
    assert [text for _, text, _ in read_blocks(page)] == ["How to share files", "Others", "Soup", "Search"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, domain string")
    results = [
        find_secrets(docs),
        drop_common_lines(docs),
        exact_duplicates(docs, DigestIndex(spark, new_run_folder(spark, "empty-index"), buckets=2)),
        near_duplicates(docs),
        toxicity.score_toxicity(docs, labels),
        mixing.mixing_rates(docs, labels, {"a": 1.0}),
        encode(docs, load_vocabulary()),
        extract_articles(spark.createDataFrame([], "page_id long, url string, html string")),
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
