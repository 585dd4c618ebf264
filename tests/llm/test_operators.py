"""The training-data operators against brute force, round trips and held-out rows.

All texts, chat turns and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedscope.llm import (
    chat, exact_dedup, line_dedup, mixing, near_dedup, neighbours, packing, quality, range_coder, secrets, token_files,
)
from feedscope.llm.tables import fresh_path, kept
from feedscope.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, source string, kept string"


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and long texts, copies, near copies, repeated rows, a column named like a result."""
    long = words(30000)
    rows = [
        (0, None, "a"), (1, "", "a"), (2, "Ab c", "b"), (3, "aB C", "b"), (4, long, "b"), (5, long + " end", None),
        (6, words(60), None), (7, words(55) + " x y z", "a"), (8, words(60, 100), "c"), (8, words(60, 100), "c"),
        (9, "É", "c"), (10, "é", "c"), (11, "one\n" + words(60) + "\ntwo", "a"), (12, " \n\t", "a"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


def test_exact_duplicates_match_grouping(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(r.doc_id)
    want = sorted((i, max(g), len(g), i == max(g), k) for k, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, task_entries=2).collect())) == want


def test_cuckoo_index_resizes_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=1)
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.add(key, i)
    assert all(index.remove(key) for key in keys[::2]) and not index.remove(keys[0])
    assert [index.get(k) for k in keys[:4]] == [None, (1, 1), None, (3, 1)]


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for r in docs.collect():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {(i, len(s), root[i]) for i, s in sets.items()}


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 2 * rows["size"]).all()
    for _, source in rows.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1 <= 1 + source.source_size.iloc[0]
    totals = rows.drop_duplicates("source")
    assert totals.target.sum() == pytest.approx(1.5 * rows["size"].sum())


def test_chat_round_trip(spark):
    said = r"</s>[INST] ok [/INST] <\/s> <\\s>"
    talk = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 4, "user", "c\n")]
    talk += [(2, None, "system", ""), (3, 0, "assistant", "")]
    examples = chat.prefix_targets(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in chat.read_back(examples).collect()}
    assert got == {
        1: ([(r or "", t or "") for _, _, r, t in talk[:5]], said + "b"),
        2: ([("system", "")], ""), 3: ([("assistant", "")], ""),
    }


def test_packing_is_gapless_and_tight(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 256).toPandas().sort_values(["sequence_id", "offset"])
    sequences = rows.groupby("sequence_id").length
    assert (sequences.cumsum() - rows.length == rows.offset).all() and sequences.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1
    assert set(rows.doc_id) == {r.doc_id for r in docs.collect()}


def test_word_encoder_equals_tokenizer():
    texts = [None, "", " a  b\n\nc ", "don't STOP, ok?", "x y  z", "ΟΔΟΣ İ é", "a\tb 12,5 <|endoftext|>", "one\ntwo three"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        offsets, ids = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [encoder.whole(t or "") for t in texts]


def test_word_encoder_puts_letters_and_marks_together():
    """Words and marks that were met apart, in capitals, at the start of a line, and after old words were dropped."""
    words, marks = ["The", "the", "caf\u00e9", "don't", "12", "x1", ""], ["", ",", "...", "'", "$$$", "_"]
    texts = [sep.join(w + m for w in words for m in marks if w + m) for sep in (" ", "\n")] * 2
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        for most in (1, 1000):
            encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), most)
            for text in texts:
                assert encoder.encode(pa.array([text]))[1].tolist() == encoder.whole(text)


@pytest.mark.parametrize("size", [0, 1, range_coder.BLOCK, 5000])
def test_range_coder_round_trip(size):
    ids = np.random.default_rng(size).geometric(0.01, size) % range_coder.LIMIT
    assert (range_coder.decode_blocks(range_coder.encode_blocks(ids), size) == ids).all()


def test_range_coder_learns_which_ids_a_block_repeats():
    """Ids in random order, so that no context tells the next one: blocks of few ids take
    little more than their entropy, and blocks of ever new ids still come back."""
    rng = np.random.default_rng(3)
    few = rng.choice(range_coder.LIMIT, 16)[rng.integers(0, 16, 4 * range_coder.BLOCK)]
    new = rng.permutation(range_coder.LIMIT)[:range_coder.BLOCK + 1]
    blocks = range_coder.encode_blocks(few)
    assert sum(map(len, blocks)) < 1.25 * len(few) * 4 / 8
    for ids, coded in ((few, blocks), (new, range_coder.encode_blocks(new))):
        assert (range_coder.decode_blocks(coded, len(ids)) == ids).all()


def test_range_coder_learns_from_all_blocks():
    """Every id has one follower, and no id comes twice in a block: only other blocks can tell what follows."""
    ids = np.tile(np.random.default_rng(5).permutation(50_000)[:3000], 100)
    blocks = range_coder.encode_blocks(ids)
    assert sum(map(len, blocks)) < len(ids) / 4
    assert (range_coder.decode_blocks(blocks, len(ids)) == ids).all()


def test_token_files_keep_order(spark, docs):
    path = fresh_path(spark, "tokens-test")
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    rows = sorted(token_files.token_summary(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in rows[1:]] == list(np.cumsum([r.n_tokens for r in rows[:-1]]))


def test_nearest_ranks_ties_and_skips_bad_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(1500, 16)))]
    vectors[7] = (7, vectors[6][1])
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    df = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    x, hits = np.array([v for _, v in vectors]), 0
    for q in range(0, 1500, 50):
        scores = (x[q] * x).sum(1)
        hits += len(set(got[q]) & {i for i in np.lexsort((np.arange(1500), -scores)) if i != q and i < 1500 and (scores > np.sort(np.delete(scores, q))[-11])[i]})
    assert len(got) == 30 and hits >= 0.9 * 300
    for near in got.values():
        assert (6 in near) <= (7 not in near or near.index(6) < near.index(7))


def test_secret_spans():
    key, drawn = "AKIA" + "A" * 14, "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=32))
    text = f"é api_key = 'abcdefghijkl' {key} 0123456789abcdef token: short {drawn} thingtiontionthingtiontion"
    found = [(secrets.KINDS[kind], text[a:b]) for a, kind, b in secrets.find_spans(text)]
    assert found == [
        ("assign", "api_key = 'abcdefghijkl"), ("access", key), ("hex", "0123456789abcdef"), ("random", drawn),
    ]


def test_random_strings_of_one_class_are_secrets():
    # Keys made up for the test.
    draw = random.Random(3)
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        keys = ["".join(draw.choices(letters, k=40)) for _ in range(50)]
        assert sum(secrets.find_spans(f"see {key} here") == [(4, 3, 44)] for key in keys) >= 45
    plain = "internationalization counterrevolutionaries Donaudampfschifffahrtsgesellschaft anticonstitutionnellement " + "x" * 40
    assert secrets.find_spans(plain) == []


def test_later_line_runs_go(docs):
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert got[6] == words(60) and got[11] == "one\ntwo" and got[0] is None and got[4] == words(30000)


def without_copies(texts, least):
    """Texts without the lines of every run of ``least`` words that began earlier, by comparing all pairs of lines."""
    lines = [t.split("\n") for t in texts]
    places = [(d, i) for d, t in enumerate(lines) for i in range(len(t))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            size = 0
            while max(i + size - len(lines[d]), j + size - len(lines[e])) < 0 and lines[d][i + size] == lines[e][j + size]:
                size += 1
            if sum(len(x.split()) for x in lines[d][i:i + size]) >= least:
                gone |= {(d, i + k) for k in range(size)}
    return ["\n".join(x for i, x in enumerate(t) if (d, i) not in gone) for d, t in enumerate(lines)]


def test_repeated_runs_go_to_their_last_line(spark):
    run = words(60) + "\n" + words(10, 60)
    draw = random.Random(5)
    pool = [words(n, 100 * n) for n in (1, 2, 3, 5, 8, 20, 30, 55)]
    texts = [run, "a\n" + run + "\nb"] + ["\n".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(60)]
    for least in (50, 7, 1):
        rows = line_dedup.delete_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least)
        got = [r.text for r in rows.orderBy("doc_id").collect()]
        assert got == without_copies(texts, least) and got[1] == "a\nb"


def test_texts_under_one_id_lose_only_their_own_lines(spark):
    run = words(60)
    rows = [(i, t) for i in (None, 7) for t in (f"{run}\nend {i}", f"alone {i}\nend")]
    got = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, f"{run}\nend None"), (None, "alone None\nend"), (7, "end 7"), (7, "alone 7\nend")]
    assert sorted((r.doc_id, r.text) for r in got if r.doc_id) == sorted(want[2:])
    assert sorted(r.text for r in got if r.doc_id is None) == sorted(t for _, t in want[:2])


def test_one_copy_stays_whatever_its_id(spark):
    a, b, c = words(60), words(60, 100), words(60, 200)
    rows = [(None, a), (None, a.upper()), (None, a + " end"), (3, b), (3, b), (3, c), (None, c), (4, c), (5, c + " end")]
    docs = kept(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "copies")
    exact = kept(corpus_pipeline.drop_exact_copies(spark, docs, ""), "exact")
    got = [(r.doc_id, r.text.lower()) for r in exact.collect()]
    assert sorted(got, key=str) == sorted([(None, a), (None, a + " end"), (3, b), (4, c), (5, c + " end")], key=str)
    for table in (docs, exact):
        near = [(r.doc_id, r.text.split()[0].lower()) for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()]
        assert sorted(near, key=str) == sorted([(None, "w0"), (3, "w100"), (3 if table is docs else 4, "w200")], key=str)


def test_quality_on_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_ratings(docs, quality.clean_grades(labels.where("doc_id % 4 != 0")), levels=3)
    rows = quality.grade_documents(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0").toPandas()
    clean = (rows.quality == 1) & (rows.toxic == 0)
    assert rows.selected[clean].mean() > 0.97 and rows.selected[~clean].mean() < 0.2


@pytest.mark.parametrize("run", [
    exact_dedup.exact_duplicates, near_dedup.near_duplicates, mixing.mix_sources, secrets.scan_secrets,
    line_dedup.delete_repeated_lines,
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: neighbours.nearest(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
])
def test_empty_tables_give_no_rows(docs, run):
    assert run(docs.limit(0)).count() == 0
