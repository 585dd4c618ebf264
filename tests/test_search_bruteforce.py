"""Search results, snippets included, against a plain-Python brute force.

The brute force reads the Parquet files with pyarrow and applies the rules
directly: tokens per field, match trees as set logic, live and status
filters, de-duplication, ordering, limit, labels and the snippet window.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
import regex

from feedscope.functions.text import fold_text
from feedscope.operators.match import (
    And, Near, Not, Or, Phrase, all_of, any_of, but_not, in_fields, near, phrase, prefix, starts_with, term,
)
from feedscope.plans.article_search import search
from feedscope.sources import library

TOKEN = regex.compile(r"[\p{L}\p{N}\p{Co}]+")
FIELDS = ("title", "author", "feed", "body")


def toks(text):
    return TOKEN.findall(fold_text(text)) if text else []


def starts(ph: Phrase, t):
    n = len(ph.toks)
    out = []
    for i in range(len(t) - n + 1):
        ok = all(t[i + k] == w for k, w in enumerate(ph.toks[:-1])) and (
            t[i + n - 1].startswith(ph.toks[-1]) if ph.prefix else t[i + n - 1] == ph.toks[-1]
        )
        if ok:
            out.append(i)
    if ph.initial:
        out = [i for i in out if i == 0]
    return out if ph.toks else []


def selects(m, doc):
    if isinstance(m, Phrase):
        return any(starts(m, doc[f]) for f in m.fields)
    if isinstance(m, Near):
        if not all(p.toks for p in m.phrases):
            return False
        for f in m.fields:
            occ = [starts(p, doc[f]) for p in m.phrases]
            for i, first in enumerate(occ):
                n = len(m.phrases[i].toks)
                if any(all(any(s <= x <= s + n + m.distance for x in o) for j, o in enumerate(occ) if j != i) for s in first):
                    return True
        return False
    if isinstance(m, And):
        return all(selects(o, doc) for o in m.ops)
    if isinstance(m, Or):
        return any(selects(o, doc) for o in m.ops)
    if isinstance(m, Not):
        return selects(m.keep, doc) and not selects(m.drop, doc)
    raise TypeError(m)


def snippet(body, phrases, width=32):
    if not body:
        return ""
    pieces = regex.findall(r"[^\p{L}\p{N}\p{Co}]*[\p{L}\p{N}\p{Co}]+", body)
    t = [fold_text(TOKEN.search(p).group(0)) for p in pieces]
    n = len(t)
    if n == 0:
        return ""
    hits = [(p, len(ph.toks), j) for j, ph in enumerate(phrases) for p in starts(ph, t)]

    def score(s):
        inside = [h for h in hits if h[0] >= s and h[0] + h[1] - 1 <= s + width - 1]
        return (-len({h[2] for h in inside}), -len(inside), s)

    s = min(score(max(0, min(p, n - width))) for p, _, _ in hits)[2] if hits else 0
    e = min(s + width - 1, n - 1)
    def hit(i):
        return any(p <= i < p + ln for p, ln, _ in hits)

    out = []
    for i in range(s, e + 1):
        sep = regex.match(r"[^\p{L}\p{N}\p{Co}]*", pieces[i]).group(0)
        word = pieces[i][len(sep):]
        opens = hit(i) and (i == s or not hit(i - 1))
        closes = hit(i) and (i == e or not hit(i + 1))
        out.append(("" if i == s else sep) + ("[" if opens else "") + word + ("]" if closes else ""))
    return ("..." if s > 0 else "") + "".join(out) + ("..." if e < n - 1 else "")


def utc(s):
    return None if s is None else (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")


def brute_search(base, m, status="all", feed=None, k=20):
    docs = {r["search_id"]: {f: toks(r[f]) for f in FIELDS} | {"raw": r["body"]} for r in pq.read_table(f"{base}/search_docs.parquet").to_pylist()}
    hit_ids = {sid for sid, d in docs.items() if selects(m, d)}
    rows = {}
    for a in pq.read_table(f"{base}/articles.parquet").to_pylist():
        if a["is_archived"] != 0 or a["search_id"] not in hit_ids:
            continue
        if status == "starred" and a["is_starred"] != 1 or status == "read" and a["is_read"] != 1 or status == "unread" and a["is_read"] != 0:
            continue
        if feed and a["feed"] != feed:
            continue
        rows[a["article_id"]] = a
    ordered = sorted(rows.values(), key=lambda a: (a["published_s"] is None, -(a["published_s"] or 0), a["article_id"]))
    phrases = m.hit_phrases()
    out = []
    for a in ordered[:k] if k else ordered:
        out.append((
            a["article_id"], a["title"], a["feed"], a["author"], a["url"], utc(a["published_s"]),
            "read" if a["is_read"] == 1 else "unread", "starred" if a["is_starred"] == 1 else "",
            None if a["summary"] is None else a["summary"][:300],
            snippet(docs[a["search_id"]]["raw"], phrases),
        ))
    return out


CASES = {
    "or_and": (lambda: any_of(term("climate"), all_of(term("thing"), term("change"))), {}),
    "not_starred": (lambda: but_not(term("thing"), term("then")), {"status": "starred", "k": 5}),
    "phrase": (lambda: phrase("of the"), {"k": 7}),
    "prefix_phrase": (lambda: prefix("the clim*"), {"k": None}),
    "near": (lambda: near("climate", "change", distance=3), {"status": "read"}),
    "initial_fields": (lambda: in_fields(starts_with("^the"), exclude=["title"]), {"status": "unread", "k": 30}),
    "feed": (lambda: term("thing"), {"feed": "Morning Ledger Digest", "k": None}),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_search_matches_brute_force(spark, data_root, folder, case):
    base = os.path.join(data_root, folder)
    make, params = CASES[case]
    articles, docs = library(spark, base)
    got = [tuple(r) for r in search(articles, docs, make(), **params).collect()]
    assert got == brute_search(base, make(), **params)


@pytest.mark.parametrize("case", sorted(CASES))
def test_indexed_search_matches_brute_force(spark, data_root, tmp_path_factory, case):
    from feedscope.operators.postings import postings
    from feedscope.sources import read_postings, write_postings

    base = os.path.join(data_root, "odd")
    make, params = CASES[case]
    articles, docs = library(spark, base)
    from feedscope.operators.docstore import read_store, write_store

    path = str(tmp_path_factory.mktemp("postings") / "p")
    write_postings(postings(docs), path)
    store_path = str(tmp_path_factory.mktemp("store") / "s")
    write_store(docs, store_path, 8)
    got = [
        tuple(r)
        for r in search(
            articles, docs, make(), postings=read_postings(spark, path), store=read_store(spark, store_path, 8), **params
        ).collect()
    ]
    assert got == brute_search(base, make(), **params)
