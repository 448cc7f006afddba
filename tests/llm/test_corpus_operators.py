"""Operators that relate documents to each other, against brute force."""

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from sparknode.llm import hamming_search, lm_scoring, near_dups, sharding, toxicity


def shingles(text, size):
    words = re.findall(r"[^ \x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def groups_by_brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and name[b] < name[a]:
                    name[a], changed = name[b], True
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_near_duplicates(make_docs):
    random.seed(1)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "A b\tc", "é B c d", "É b c d"]
    for _ in range(12):
        words = random.choices(vocabulary, k=random.choice([5, 40, 200, 3000]))
        texts += [" ".join(words)] * 2
        for _ in range(8):  # a chain of copies, each a little further from the first
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            texts.append(" ".join(words))
    rows = list(enumerate(texts, 100))
    random.shuffle(rows)
    for size in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in
               near_dups.near_duplicates(make_docs(rows), size, 80).collect()}
        assert got == groups_by_brute_force(rows, size)
    assert near_dups.near_duplicates(make_docs(rows).limit(0)).count() == 0


def test_links_that_the_hub_misses(make_docs):
    """The smallest document of a band links to none of two others that are linked."""
    words = [f"w{i}" for i in range(400)]
    far = words[:300] + [f"x{i}" for i in range(55)]
    rows = [(1, " ".join(words[:300] + [f"y{i}" for i in range(55)])), (2, " ".join(far)), (3, " ".join(far + ["z"]))]
    got = {r.doc_id: r.component_id for r in near_dups.near_duplicates(make_docs(rows), 4, 80).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_near_misses_in_a_group_are_not_listed(make_docs, monkeypatch):
    """Sixty edits of one text, each too far from the others, and a copy of the last with a word more."""
    random.seed(5)
    rows = []
    for i in range(60):
        words = [f"w{k}" for k in range(400)]
        for k in random.sample(range(3, 397, 8), 7):
            words[k] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows.append((60, rows[-1][1] + " more"))
    listed, prune = [], near_dups.prune

    def counted(pairs, *rest):
        listed.append(pairs.count())
        return prune(pairs, *rest)

    monkeypatch.setattr(near_dups, "prune", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_dups.near_duplicates(make_docs(rows), 4, 80).collect()}
    assert got == groups_by_brute_force(rows, 4)
    assert listed[-1] <= len(rows)


def test_sequential_bounds_keep_similar_pairs():
    rng = np.random.default_rng(3)
    n = near_dups.BANDS * near_dups.ROWS
    left = np.zeros((20_000, n), np.uint16)
    for similarity, least, most in ((0.8, 0.9999, 1), (0.4, 0, 0.01)):
        right = (rng.random(left.shape) >= similarity).astype(np.uint16)
        assert least <= near_dups.plausible(left, right, 80).mean() <= most


def test_shards(make_docs):
    random.seed(2)
    texts = [None, ""] + ["x" * random.randrange(900) for _ in range(700)] + ["same"] * 200 + ["é"] * 3
    rows = sharding.assign_shards(make_docs(enumerate(texts)), 16).collect()
    assert len(rows) == len(texts)
    bytes_, slots, home = [0] * 16, {}, {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r["size"] == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
        assert home.setdefault(text, r.shard) == r.shard
        bytes_[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_) < 1.1 * sum(bytes_) / 16
    assert sharding.assign_shards(make_docs([(1, "x")]).limit(0)).count() == 0


def test_minimax_cuts():
    def best(sizes, parts):
        if parts == 1 or len(sizes) < 2:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], parts - 1)) for i in range(1, len(sizes)))

    random.seed(3)
    for _ in range(200):
        sizes = [random.randrange(12) for _ in range(random.randrange(1, 9))]
        parts = random.randrange(1, 5)
        cuts = [0, *sharding.minimax_cuts(sizes, parts), len(sizes)]
        assert len(cuts) <= parts + 1 and cuts == sorted(cuts)
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, parts)
    even = sharding.minimax_cuts([1] * 50 + [1000] + [1] * 50, 5)  # a giant does not unbalance the rest
    assert len(even) == 4 and {50, 51} <= set(even)


def test_hamming_search(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(-2 ** 63, 2 ** 63, 400)
    codes = [int(c) for c in codes] + [int(codes[0])] * 30 + [int(codes[1]) ^ (1 << b) for b in range(40)] + [0, -1]
    rows = spark.createDataFrame(list(enumerate(codes)) + [(0, codes[0])], "id long, code long")
    got = {}
    for r in hamming_search.top_k(rows.filter("id % 10 = 0"), rows, k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.neighbor_id))
    for q in range(0, len(codes), 10):
        want = sorted(((codes[q] ^ c) & (2 ** 64 - 1)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, *divmod(x, 1000)) for n, x in enumerate(want)]
    few = rows.filter("id in (3, 400)").distinct()
    assert hamming_search.top_k(few, few, k=5).count() == 2
    assert hamming_search.top_k(rows.limit(0), rows).count() == 0


def test_hamming_search_ranks_alternating_ids(spark):
    """Two codes at one distance, the first of them with more ids than are asked for."""
    rows = [(0, 0), (1, 1), (2, 2)] + [(i, 1) for i in range(100, 110)]
    rows = spark.createDataFrame(rows, "id long, code long")
    got = hamming_search.top_k(rows.filter("id = 0"), rows, k=10).orderBy("rank").collect()
    assert [r.neighbor_id for r in got] == [1, 2, *range(100, 108)]


def test_sign_codes(spark):
    rows = [(1, [1.0, -1.0] * 32), (2, None), (3, [1.0]), (4, [float("nan")] * 63 + [2.0]), (None, [1.0] * 64)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.id: r.code & (2 ** 64 - 1) for r in hamming_search.sign_codes(df, "vec_id", "embedding").collect()}
    assert got == {1: 0x5555555555555555, 4: 1 << 63}


def test_cross_entropy_difference(spark, make_docs):
    random.seed(5)
    speak = lambda words: " ".join(random.choices(words.split(), k=60))
    near = [speak("the sea and the shore at night") for _ in range(40)]
    far = [speak("0x1f 0b11 ;; {} == != 99 __") for _ in range(40)]
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    rows = lm_scoring.cross_entropy_difference(make_docs(enumerate(near + far + [None, "é"])), labels).collect()
    score = {r.doc_id: r.difference for r in rows}
    assert max(score[i] for i in range(40)) < min(score[i] for i in range(40, 80))
    assert score[80] is None and score[81] is not None
    # losses are proper: the chances of all next symbols sum to one
    chances = 2.0 ** -lm_scoring.losses(np.bincount(lm_scoring.trigrams(near[0]), minlength=lm_scoring.GRAMS))
    assert np.allclose(chances.reshape(-1, lm_scoring.SYMBOLS).sum(axis=1), 1, atol=1e-3)


def test_toxicity_on_unseen_texts(spark, make_docs):
    """Made-up insults of an invented language are learned from labels."""
    random.seed(6)
    filler = [a + b for a in ("ba", "ro", "ti", "mu", "ke") for b in ("lan", "vis", "dor", "pem", "su", "gra")]
    rows, toxic = [], []
    for i in range(600):
        words = random.choices(filler, k=50)
        if i % 4 == 0:
            for _ in range(3):
                words[random.randrange(50)] = random.choice(["idiot", "grunzkopf", "grunzelig", "st0pid", "schnodder"])
        rows.append((i, " ".join(words)))
        toxic.append(int(i % 4 == 0))
    docs = make_docs(rows + [(600, None), (601, "")])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] + [(600, None)], "doc_id long, toxic int")
    scored = toxicity.fit_toxicity(docs, labels).score(docs)
    assert scored.columns == [*docs.columns, "score", "predicted"]
    got = {r.doc_id: r for r in scored.collect()}
    right = sum(got[i].predicted == toxic[i] for i in range(400, 600))
    assert right >= 190 and got[600].predicted == got[601].predicted == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = toxicity.fit_toxicity(docs, labels.limit(0)).score(docs.filter("doc_id < 5")).collect()
    assert len(untaught) == 5
