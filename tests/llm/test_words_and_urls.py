"""Spelling variants, ranked search and URL rules against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from feedscope.llm import ranking, spelling, url_filter
from feedscope.llm.url_filter import Rule


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


@pytest.fixture(scope="module")
def variants(spark):
    """Words of many sizes and their misspellings, in odd texts."""
    rng = random.Random(5)
    stems = ["".join(rng.choice("abé") for _ in range(rng.choice((6, 7, 8, 12)))) for _ in range(60)]
    stems += ["ABCDEF" + chr(97 + i) for i in range(26)] + ["x" * 5000, "x" * 5001, "aaaaaaa", "aaaaaa"]
    said = []
    for word in stems:
        said += [word] * rng.choice((5, 30, 200))
        for _ in range(3):
            at = rng.randrange(len(word))
            said += [word[:at] + rng.choice(("", "é", "b" + word[at])) + word[at + 1:]] * rng.choice((1, 5, 7))
    rng.shuffle(said)
    texts = [None, "", "1 2 ÷", *(" ".join(said[i:i + 40]) for i in range(0, len(said), 40)), "Ōabcdefg-x"]
    return spark.createDataFrame([(t, "x") for t in texts], "text string, word string")


def expected_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if counts[f] >= 5 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("tile", [3, 128])
def test_spelling_variants_match_brute_force(variants, monkeypatch, tile):
    monkeypatch.setattr(spelling, "_TILE", tile)
    got = [tuple(r) for r in spelling.spelling_variants(variants).collect()]
    want = expected_variants([r.text for r in variants.collect()])
    assert len(got) == len(want) and set(got) == want
    assert any(r[1] and r[2] != r[1] for r in want)


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def expected_ranks(docs, items, k):
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text))

    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    count, total = len(bags), sum(bag.total() for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, bag in bags:
            length = 100 - 25 + 25 * bag.total() * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * length))
                for t in terms(text)
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        rows += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(found)[:k])]
    return rows


@pytest.mark.parametrize("block, bundle, pass_bytes", [(20, 2, 100), (8192, 256, 1 << 26)])
def test_ranks_match_brute_force(spark, monkeypatch, block, bundle, pass_bytes):
    monkeypatch.setattr(ranking, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", bundle)
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("the", "Éa", "x1", "Ω", "b") for b in range(40)]

    def text(size):
        return " ".join(vocabulary[min(int(rng.expovariate(0.05)), 199)] for _ in range(size))

    docs = [(i, text(rng.choice((1, 5, 30, 80)))) for i in range(200)] + [(200, None), (201, ""), (202, "?!"), (None, "the0 the1")]
    docs += [(300 + i, docs[0][1]) for i in range(40)] + [(5, docs[5][1]), (400, text(50_000))]
    items = [(i, text(12)) for i in range(6)] + [(6, docs[0][1]), (7, None), (8, "unheard"), (9, "the0 THE0 the0")]
    got = ranking.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"),
        k=7, pass_bytes=pass_bytes,
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected_ranks(docs, items, 7))


def test_ranks_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert ranking.rank_documents(none, some).collect() == ranking.rank_documents(some, none).collect() == []


def test_url_rules_match_brute_force(spark):
    rng = random.Random(3)
    hosts = ["", "org", "a.org", "b.a.org", "xa.org", "com", "a.com", "a..org", "org:80"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12/", "//", "/en//1"]
    rules = [Rule(rng.choice(hosts[:6]), rng.choice(paths), rng.choice(("allow", "block"))) for _ in range(25)]
    urls = [f"{s}{h}{p}{q}" for s in ("http://", "x", "a://") for h in hosts for p in paths for q in ("", "?a/b", "#://x.org/")]
    urls += [None, "", "://", "HTTP://A.ORG/EN/1", "http://a.org/en/1\n2", "http://a.org/" + "en/" * 3000]
    rows = [(i % 500, url, "x") for i, url in enumerate(urls)]
    want = []
    for page_id, url, _ in rows:
        found = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fitting = [
            (len(r.host.split(".")) if r.host else 0, len(r.path), r.verdict, r.host + r.path)
            for r in rules
            if (not r.host or f".{host}".endswith(f".{r.host}")) and path.startswith(r.path)
        ]
        best = max(fitting, default=(0, 0, "allow", None))
        want.append((page_id, host, path, best[3], best[2]))
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    for most in (4, 1000):
        got = url_filter.judge_urls(pages, rules, most_rules=most).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert len({r[3] for r in want}) > 8
