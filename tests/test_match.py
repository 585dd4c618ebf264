import random

import pytest

from feedscope.operators.bitmaps import term_bits
from feedscope.operators.match import (
    all_of, any_of, but_not, in_fields, index_ids, near, phrase, prefix, scan_ids, starts_with, term,
)
from feedscope.operators.postings import postings
from tests.helpers import ids, make_docs


@pytest.fixture(scope="module")
def docs(spark):
    # Invented documents covering the field and NULL rules.
    return make_docs(spark, [
        {"search_id": 1, "title": "climate", "body": "change"},
        {"search_id": 2, "body": "python", "author": "django"},
        {"search_id": 3, "body": "python"},
        {"search_id": 4, "body": "Café, BIKES! biker bike-shed"},
        {"search_id": 5, "title": "The climate change report", "body": "On climate and, later, change."},
        {"search_id": 6, "body": "a b c d e f g h i j k l m n climate"},
        {"search_id": 7, "feed": "für Leser", "body": None},
        {"search_id": 8, "title": "", "author": "", "feed": "", "body": ""},
    ])


@pytest.fixture(scope="module")
def index(spark, docs):
    return postings(docs).cache()


def both(docs, index, m):
    scan, idx = ids(scan_ids(docs, m)), ids(index_ids(index, m))
    assert scan == idx, (m, scan, idx)
    return scan


def test_whole_token(docs, index):
    assert both(docs, index, term("bike")) == [4]
    assert both(docs, index, term("bikes")) == [4]
    assert both(docs, index, term("cafe")) == [4]
    assert both(docs, index, term("fur")) == [7]
    assert both(docs, index, term("bik")) == []


def test_and_across_fields_phrase_within_one(docs, index):
    assert both(docs, index, all_of(term("climate"), term("change"))) == [1, 5]
    assert both(docs, index, phrase("climate change")) == [5]
    assert both(docs, index, phrase("climate, CHANGE")) == [5]


def test_not_excludes_on_any_field_and_keeps_nulls(docs, index):
    assert both(docs, index, but_not(term("python"), term("django"))) == [3]


def test_or_and_laws(docs, index):
    a, b = term("python"), term("climate")
    assert both(docs, index, any_of(a, b)) == both(docs, index, any_of(b, a)) == [1, 2, 3, 5, 6]
    assert both(docs, index, all_of(a, a)) == both(docs, index, a)


def test_prefix(docs, index):
    assert both(docs, index, prefix("bik*")) == [4]
    assert both(docs, index, prefix("climate ch*")) == [5]
    assert both(docs, index, prefix("zzz*")) == []


def test_near(docs, index):
    assert both(docs, index, near("climate", "change", distance=0)) == [5]
    assert both(docs, index, near("change", "climate", distance=2)) == [5]
    assert both(docs, index, near("a", "climate", distance=13)) == [6]
    assert both(docs, index, near("a", "climate", distance=12)) == []


def test_initial_and_fields(docs, index):
    assert both(docs, index, starts_with("^the climate")) == [5]
    assert both(docs, index, starts_with("^climate")) == [1]
    assert both(docs, index, in_fields(term("climate"), fields=["body"])) == [5, 6]
    assert both(docs, index, in_fields(term("climate"), exclude=["body"])) == [1, 5]
    full = in_fields(term("climate"), fields=["title", "author", "feed", "body"])
    assert both(docs, index, full) == both(docs, index, term("climate"))


def test_empty_search_words_match_nothing(docs, index):
    assert both(docs, index, term("...")) == []
    assert both(docs, index, phrase("")) == []


WORDS = ["ab", "abc", "b", "cd", "dé", "e", "ab-cd"]


def _build(rng, depth=0):
    choices = ["term", "phrase", "prefix", "initial", "near"]
    if depth < 2:
        choices += ["and", "or", "not"]
    kind = rng.choice(choices)

    def word():
        return rng.choice(WORDS)

    if kind == "term":
        m = term(word())
    elif kind == "phrase":
        m = phrase(f"{word()} {word()}")
    elif kind == "prefix":
        m = prefix(word()[:1] + "*")
    elif kind == "initial":
        m = starts_with("^" + word())
    elif kind == "near":
        m = near(word(), f"{word()} {word()}", distance=rng.randint(0, 3))
    elif kind == "and":
        m = all_of(_build(rng, depth + 1), _build(rng, depth + 1))
    elif kind == "or":
        m = any_of(_build(rng, depth + 1), _build(rng, depth + 1))
    else:
        m = but_not(_build(rng, depth + 1), _build(rng, depth + 1))
    if rng.random() < 0.25:
        m = in_fields(m, exclude=[rng.choice(["title", "author", "feed", "body"])])
    return m


def test_scan_equals_index_on_random_corpus(spark):
    rng = random.Random(7)

    def text():
        if rng.random() < 0.15:
            return None
        return " ".join(rng.choice(WORDS + [",", "AB", "Dé"]) for _ in range(rng.randint(0, 12)))

    corpus = make_docs(spark, [
        {"search_id": i, "title": text(), "author": text(), "feed": text(), "body": text()} for i in range(60)
    ]).cache()
    idx = postings(corpus).cache()
    bits = term_bits(idx).cache()
    for _ in range(25):
        m = _build(rng)
        assert ids(scan_ids(corpus, m)) == ids(index_ids(idx, m)) == ids(index_ids(idx, m, bits)), m


def test_joined_words_need_no_join_of_ids(spark):
    numbers = [-130, -64, -1, 0, 63, 64, 2**40 + 5]
    corpus = make_docs(spark, [{"search_id": n, "body": f"a {'b' * (i % 2)} {'c' * (i % 3)}"} for i, n in enumerate(numbers)])
    idx = postings(corpus).cache()
    m = any_of(but_not(term("a"), prefix("b*")), all_of(term("b"), term("c")))
    found = index_ids(idx, m, term_bits(idx))
    assert ids(found) == ids(scan_ids(corpus, m))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_stored_tokens_give_the_same_search(spark, docs):
    from feedscope.operators.postings import tokenize

    stored = tokenize(docs, keep_text=True).cache()
    for m in [term("climate"), phrase("climate change"), but_not(term("python"), term("django")), near("a", "climate", distance=13)]:
        assert ids(scan_ids(stored, m, tokenized=True)) == ids(scan_ids(docs, m))
