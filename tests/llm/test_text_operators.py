"""The text operators against plain Python readings of small, made-up rows."""

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (
    bpe, decontamination, exact_dedup, html_text, language_model, licenses, near_dedup, substrings, toxicity, url_filter,
)

WORDS = "red blue green stone river cloud lamp paper glass tower seven quiet north winter bread motor".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with clashing extra columns."""
    rows = [(i, t, 0.5, "x", False) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, bucket string, kept boolean")


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400)
    edited = base.split()
    edited[200] = "changed"
    odd = [None, "", " \t\n", "one", "two words", " x\u0085y", "A" * 50_000, "ha " * 3_000]
    return [base, " ".join(edited), base, prose(2, 400), prose(3, 60) + " " + prose(1, 60), prose(3, 60), *odd, None, "one"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(spark, texts):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts), buckets=4).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_index_remembers_earlier_texts(spark, scratch):
    first = exact_dedup.exact_duplicates(table(spark, ["a", "b"]), f"{scratch}/index", buckets=4)
    assert all(r.kept for r in first.collect())
    later = table(spark, ["b", "c"]).withColumn("doc_id", F.col("doc_id") + 10)
    second = exact_dedup.exact_duplicates(later, f"{scratch}/index", buckets=4)
    assert {r.doc_id: (r.keep_id, r.kept) for r in second.collect()} == {10: (1, False), 11: (11, True)}


def test_near_duplicates(spark, texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = [words((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in tokens]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(table(spark, texts), 0.85).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("shared", [0, 2_000])
def test_repeated_passages(spark, texts, shared, monkeypatch):
    monkeypatch.setattr(substrings, "SHARED", shared)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = words(text)
        stays = [True] * len(w)
        for at in range(len(w) - 19):
            window = tuple(w[at : at + 20])
            if window in seen:
                stays[at : at + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(w), " ".join(x for x, s in zip(w, stays, strict=True) if s))
    got = {r.doc_id: (r.n_words, r.text) for r in substrings.without_repeats(table(spark, texts)).collect()}
    assert got == want


def test_language_model(spark, texts):
    docs = table(spark, texts)
    tokens = [[w.lower() if w.isascii() else w for w in words(t)] + [None] for t in texts]
    trained = [t for i, t in enumerate(tokens) if i % 3]
    n = sum(map(len, trained))
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(tokens):
        assert got[i].n_tokens == len(t)
        assert got[i].train_tokens == n
        assert got[i].n_known == sum(any(w in d for d in trained) for w in t)
        assert got[i].base_score < 0 and got[i].score < 0
    # What the training texts repeat is likelier in its order than word by word.
    assert got[0].score > got[0].base_score
    none = language_model.score_texts(docs, F.lit(False)).collect()
    assert {r.base_score for r in none} == {0.0}


def smoothed_chances(trained):
    """The chance of a word after a history, read from lists of training tokens."""
    seen = Counter(tuple(t[i : i + n]) for t in trained for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(map(len, trained))
    vocabulary = sorted({w for t in trained for w in t}, key=str)

    def chance(history, word):
        if not history:
            return (seen[(word,)] + 1) / (total + len(vocabulary) + 1)
        prior = language_model.PRIOR
        return (seen[(*history, word)] + prior * chance(history[1:], word)) / (seen[history] + prior)

    return chance, vocabulary


@pytest.mark.parametrize("size", [2_000, 8 << 20])
def test_every_ngram_counts(spark, size, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", size)
    monkeypatch.setattr(language_model, "RANGE", size // 2)
    # Among many other words, a phrase that stands there only once.
    rare = "Anna met seven quiet otters"
    texts = [*(prose(i, 300) for i in range(300)), rare, f"{rare} and anna met", "otters quiet seven met anna", "", None]
    tokens = [(t or "").lower().split() + [None] for t in texts]
    chance, vocabulary = smoothed_chances(tokens[:301])
    for history in [("anna",), ("anna", "met"), ("red", "blue"), ("quiet", "otters")]:
        assert sum(chance(history, w) for w in [*vocabulary, "unseen"]) == pytest.approx(1)
    got = {r.doc_id: r.score for r in language_model.score_texts(table(spark, texts), F.col("doc_id") < 301).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(tokens):
        assert got[i] == pytest.approx(sum(math.log10(chance(tuple(t[max(0, k - 2) : k]), w)) for k, w in enumerate(t)))


def test_bpe_equals_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    more = ["Don't SHOUT!!! ΣΑΣ é é 日本語 12½", "a<|endoftext|>b", "aaaa" * 50]
    for r in bpe.encode_documents(table(spark, [*texts, *more]), file).collect():
        ids = library.encode([*texts, *more][r.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_contaminated_passages(spark):
    item = prose(7, 30)
    replaced = item.split()
    replaced[9] = replaced[20] = "other"
    docs = table(spark, [f"{prose(8, 50)} {item.upper()}. {prose(9, 50)}", " ".join(replaced), prose(10, 300), None, ""])
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.n_equal) for r in decontamination.contaminated_passages(docs, items).collect()}
    assert got == {(0, 5): (50, 30), (1, 5): (0, 28)}
    assert decontamination.contaminated_passages(docs, items.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    passage = "床前明月光疑是地上霜举头望明月低头思故乡"
    docs = table(spark, [
        "So I asked: Who wrote the  Iliad? Nobody knew.", "Who wrote about the Iliad?", f"他说：{passage}。然后走了", "ใครเขียนอีเลียด", "月光",
    ])
    items = [(1, "who wrote the iliad"), (2, passage[:10] + "，" + passage[10:]), (3, "เขียน"), (4, "月光。"), (5, "?!"), (6, "Who wrote the Iliad?")]
    found = decontamination.contaminated_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.n_equal) for r in found}
    assert got == {(0, 1): (3, 4, 4), (0, 6): (3, 4, 4), (2, 2): (2, 20, 20), (2, 4): (5, 2, 2), (3, 3): (3, 5, 5), (4, 4): (0, 2, 2)}


def test_licenses(spark):
    docs = table(spark, [
        "Copyright (c) 2020 A. Person\n" + licenses.MIT.lower().replace(",", ""),
        "Some text.\nLICENCED under the  Apache licence, version 2.0\nMore.",
        "A text about licences.", None, "",
    ])
    got = {r.doc_id: (r.whole_license, r.licenses, r.n_notices) for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: ("MIT", ["MIT"], 0), 1: (None, ["Apache-2.0"], 1), 2: (None, [], 0), 3: (None, [], 0), 4: (None, [], 0)}


def test_spellings_count_in_every_line_of_a_license(spark):
    gpl = (licenses.TEXTS / "GPL-3.0.txt").read_text()
    british = re.sub(r"\b(organi)z(ation)", r"\1s\2", re.sub(r"\b(program)\b", r"\1me", gpl, flags=re.I))
    assert "programme" in british and "organisation" in british
    ours, theirs = "favor favor while noncommercial use", "favour favour\nwhilst non-commercial use"
    known = licenses.known_digests(spark, (("GPL-3.0", gpl), ("made-up", ours)))
    docs = spark.createDataFrame(list(enumerate([british, ours, theirs])), "doc_id long, text string")
    got = {r.doc_id: r.whole_license for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {0: "GPL-3.0", 1: "made-up", 2: "made-up"}


def test_full_licenses_and_notices(spark):
    files = {f.stem: f.read_text() for f in sorted(licenses.TEXTS.glob("*.txt"))}
    docs = table(spark, [
        *files.values(), "Copyright (c) Jane Doe\n" + licenses.MIT, "Copyright Jane Doe\n" + licenses.MIT, "© Jane Doe. All rights reserved.\n" + licenses.ISC,
        "Text.\nAll rights reserved.\nMore.", "Text.\nThis software is released under the GNU Affero General Public License v3.",
    ])
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [got[i].whole_license for i in range(len(docs.collect()))] == [*files, "MIT", "MIT", "ISC", None, None]
    assert [got[len(files) + i].licenses for i in (3, 4)] == [["all-rights-reserved"], ["AGPL-3.0"]]
    assert licenses.known_digests(spark).groupBy("digest").count().where("count > 1").count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x/", "block"), ("com", "/x/ok", "allow")], "host string, path string, verdict string")
    urls = ["https://A.Bad.com/x/1?q", "http://bad.com/x", "http://notbad.com/x/", "http://bad.com/x/ok", "http://a.org/", "no url", None, "https://bad.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, "unknown").collect()}
    assert got == {
        0: ("a.bad.com", "bad.com/x/", "block"), 1: ("bad.com", "com/", "allow"), 2: ("notbad.com", "com/", "allow"),
        3: ("bad.com", "bad.com/x/", "block"), 4: ("a.org", None, "unknown"), 5: ("", None, "unknown"), 6: ("", None, "unknown"),
        7: ("bad.com", None, "unknown"),
    }


def test_main_text(spark):
    menu = "<div><ul><li>Home</li><li>About us</li></ul></div>"
    page = lambda i: (
        f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body>{menu}<header>Site</header>"
        f"<div class='cookie-notice'>We use cookies</div><p>Story &amp;\n  text {i}<br>more<p>Second {i}</p>"
        "<section id=comments><p>First!</p></section><form>Name</form></body>"
    )
    rows = [(i, "http://a.org/1", page(i)) for i in range(6)]
    rows += [(6, "http://a.org/2", f"<body>{menu}<article><header><h1>Title</h1></header><p>Body</p><footer>x</footer></article><p>out</p>"), (7, None, None), (8, "", "")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story & text {i} more\n\nSecond {i}" for i in range(6)} | {6: "Title\n\nBody", 7: "", 8: ""}


def test_copies_of_a_page_are_no_template(spark):
    article = "<body><article><div><p>Story</p></div></article><div class='ad'>{}</div></body>"
    rows = [(i, f"http://a.org/1?from={i}", article.format(i)) for i in range(8)] + [(8 + i, "http://a.org/2", "<p>Plain</p>") for i in range(8)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Story" if i < 8 else "Plain" for i in range(16)}


def test_templates_of_a_large_host(spark):
    # Ten sections, each with its own links on a tenth of the pages.
    page = "<body><article><div><a href='/s'>Section {}</a></div><p>Story {}</p></article></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i % 10, i)) for i in range(100)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(100)}


def page_texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    return {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_what_pages_share_with_each_other_is_still_their_text(spark):
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/all'>All of them</a></li></ul></div>"
    recipe = menu + "<h1>Cake {0}</h1><h2>Ingredients</h2><table><tr><td>Eggs</td><td>{0}</td></tr></table><h2>Method</h2><p>Bake {0}.</p>"
    court = menu + "<article><h1>Case {0}</h1><div>The court finds as follows.</div><p>Reason {0}.</p><section><p>So ordered.</p></section></article>"
    got = page_texts(spark, [f"<body>{page.format(i)}</body>" for page in (recipe, court) for i in range(6)])
    cakes = {i: f"Cake {i}\n\nIngredients\n\nEggs\n\n{i}\n\nMethod\n\nBake {i}." for i in range(6)}
    cases = {6 + i: f"Case {i}\n\nThe court finds as follows.\n\nReason {i}.\n\nSo ordered." for i in range(6)}
    assert got == cakes | cases


def test_template_is_what_stands_on_five_pages(spark):
    # Made-up pages of frames; each frame that five different pages hold has to go.
    draw = random.Random(8)
    pages = [[draw.randrange(1, 40) for _ in range(4)] for _ in range(50)] + [[41]] * 9
    different = {tuple(page) for page in pages}
    gone = {frame for page in different for frame in page if sum(frame in other for other in different) >= html_text.TEMPLATE_PAGES}
    got = page_texts(spark, ["<body>" + "".join(f"<div>Frame {frame}</div>" for frame in page) + "</body>" for page in pages])
    assert got == {i: "\n\n".join(f"Frame {frame}" for frame in page if frame not in gone) for i, page in enumerate(pages)}
    assert gone and 41 not in gone


@pytest.mark.parametrize("page", [
    '<main class="has-sidebar"><p>Story</p></main>',
    '<article class="post comment-open"><p>Story</p></article>',
    '<div id="content-with-menu"><p>Story</p></div>',
    '<div class="widget"><article class="sponsored"><p>Story</p></article></div>',
    '<main><article class="post type-post"><p>Story</p></article><div id="comments"><article class="comment"><p>Me</p></article></div></main>',
    '<div class="site-footer">Imprint</div><div class="cookieNotice">Cookies</div><p>Story</p>',
])
def test_names_of_furniture(page):
    assert html_text.Page(f"<body>{page}</body>").text() == "Story"


def test_toxicity(spark):
    insults = ["awfulname", "nastyword"]
    texts = [f"{prose(i, 20)} {insults[i % 2] if i % 4 == 0 else ''} {prose(-i, 20)}" for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.learn(docs, labels)).collect()}
    assert len(got) == len(texts) + 2
    assert all(got[i].predicted == (i % 2 == 0 and i % 4 == 0) for i in range(300, 400))
    assert 0 <= got[400].score <= 1
    assert toxicity.learn(docs, labels.limit(0)).score("anything") == 0.5


def test_a_small_sample_of_many_labels_is_not_empty(spark):
    rows = spark.range(400_000).withColumnRenamed("id", "doc_id").withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    docs = rows.select("doc_id", F.when(F.col("toxic") == 1, "awfulname").otherwise("river").alias("text"))
    model = toxicity.learn(docs, rows, sample=35)
    assert model.score("awfulname") > 0.5 > model.score("river")


def test_nothing_learnt_drops_no_document(spark, scratch):
    docs = table(spark, [prose(i, 20) for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    labels.limit(0).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 20
    assert toxicity.learn(docs.limit(0), labels).score("anything") == pytest.approx(0.5)


def test_naming_a_group_changes_no_score(spark):
    # In these made-up rows most toxic sentences name one group, and the clean ones another.
    texts = [f"{prose(i, 12)} {'women' if i % 2 else 'men'} {prose(-i, 12)} {'awfulname' if i % 2 and i % 3 else ''}." for i in range(600)]
    docs = table(spark, texts)
    model = toxicity.learn(docs, spark.createDataFrame([(i, int(bool(i % 2 and i % 3))) for i in range(600)], "doc_id long, toxic int"))
    assert abs(model.score("women") - model.score("men")) < 0.02
    assert model.score("awfulname") > 0.5
