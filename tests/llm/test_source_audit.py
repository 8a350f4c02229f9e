"""Word use of sources against a plain count of every term, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kestrel.llm import source_audit
from kestrel.llm.source_audit import Transducer, source_divergence, term_places


def terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, least, top=50):
    seen, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        seen[lang or ""].update(set(terms(text)))
        groups[lang or "", source or ""].update(terms(text))
    out = []
    for (lang, source), own in groups.items():
        kept = sorted(t for t, n in seen[lang].items() if n >= least)
        shares = {}
        for (other_lang, other), counts in [*groups.items(), ((lang, None), sum((c for (x, _), c in groups.items() if x == lang), Counter()))]:
            if other_lang == lang:
                total = sum(counts[t] for t in kept)
                shares[other] = {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole, mine = shares.pop(None), shares.pop(source)
        pairs = [(sum(abs(mine[t] - p[t]) for t in kept), other) for other, p in shares.items()]
        more = [(mine[t] - whole[t], t) for t in kept if own[t] and mine[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", more, top)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def made_up(n=300):
    """Texts of random letters, in three languages and five sources."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcé漢Zz", k=draw.randint(1, 4))) for _ in range(200)]
    docs = [(draw.choice(" .,-7\n").join(draw.choices(words, k=draw.randint(0, 60))), draw.choice("xxy"), "s" + draw.choice("aaabcd")) for _ in range(n)]
    odd = [(None, "x", "sa"), ("", None, None), ("a a\x00b", "x", None), ("b", None, "sa"), ("7 7", "x", "only digits"), ("é" * 9_000 + " a " * 30_000, "y", "sb")]
    return docs + odd


def table(spark, docs):
    """Documents with clashing extra columns."""
    rows = [(i, *doc, 1, "x", 0.5) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int, term string, p double")


@pytest.mark.parametrize("sizes", [{}, {"TERMS": 13, "HELD": 3_000, "PIECE": 500, "WAITING": 50}])
def test_every_source_is_compared(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(source_audit, name, value)
    docs = made_up()
    got = source_divergence(table(spark, docs), least_documents=5, top_terms=7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, 5, 7)


def test_nothing_is_kept(spark):
    docs = [("one", "x", "a"), ("two", "x", "b")]
    assert sorted(map(tuple, source_divergence(table(spark, docs)).collect())) == brute_force(docs, 30)
    assert source_divergence(table(spark, [])).collect() == []


def test_numbers_follow_byte_order():
    words = sorted({"".join(random.Random(i).choices("abé", k=i % 6 + 1)).encode() for i in range(300)})
    transducer = Transducer(words, first=10)
    text = b" ".join([*words, b"nowhere", b"ab" * 9])
    at, numbers = transducer.find(*term_places(text))
    assert dict(zip(at.tolist(), numbers.tolist(), strict=True)) == {i: 10 + i for i in range(len(words))}


def test_equal_endings_share_nodes():
    assert len(Transducer([b"cold", b"gold", b"hold"]).ends) == len(Transducer([b"gold"]).ends)
