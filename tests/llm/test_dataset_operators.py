"""Phrases, hash trees and token files, against plain Python versions of their rules."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparknode.llm import jobs, merkle, phrases, token_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, n int"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes rows (doc_id, text, lang, source, n_chars) as a documents table, with two
    more columns whose names the operators use, and returns its folder."""
    def write(rows):
        folder = tmp_path / f"tables-{len(list(tmp_path.iterdir()))}"
        spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3) \
            .write.parquet(str(folder / "documents.parquet"))
        return str(folder)
    return write


# ---------------------------------------------------------------- phrases

def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_texts(n, seed):
    random.seed(seed)
    words = ["the", "Old", "mill", "river", "naïve", "漢字", "a", "b", "\x00", "B-c", "😀"]
    return [random.choice([" ", "\t", ". ", "  "]).join(random.choices(words, k=random.randrange(60)))
            + random.choice(["", "\n", " new york city hall!", "a a a a a a a"]) for _ in range(n)]


def test_collocations_match_plain_counts(spark, tables, monkeypatch):
    rows = [(i, t, ["en", "de", None][i % 3], "s", 1) for i, t in enumerate(made_up_texts(300, 5))]
    rows += [(900, None, "en", "s", 1), (901, "", None, "s", 1), (902, " .\n;", "fr", None, 1), rows[0], rows[0]]
    docs = spark.read.parquet(tables(rows) + "/documents.parquet")
    for size in (phrases.SHARD_BYTES, 700):  # one shard a language, then many
        monkeypatch.setattr(phrases, "SHARD_BYTES", size)
        got = phrases.collocations(docs, least=5, top=40).collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, 5, 40)


def test_phrase_index_counts_longer_phrases():
    random.seed(6)
    ids = np.array([0] + random.choices([0, 1, 2, 3, 3], k=2000) + [0])
    plain = Counter(tuple(ids[i:i + n]) for n in range(1, 7) for i in range(len(ids) - n + 1))
    index, seen = phrases.PhraseIndex(ids, 5), 0
    for places, counts in index.phrases(6):
        for phrase, count in zip(zip(*places), counts):
            assert plain[phrase] == count
            seen += 1
    assert seen == sum(0 not in phrase for phrase in plain)


def test_collocations_of_nothing(spark, tables):
    assert jobs.phrase_collocations(spark, tables([])).collect() == []
    assert jobs.phrase_collocations(spark, tables([(1, None, None, None, None)])).collect() == []


# ---------------------------------------------------------------- hash trees

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and per leaf the siblings (left, right) of each level."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 3 * 3
            paths[leaf].append((nodes[run:place], nodes[place + 1:run + 3]))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def plain_proofs(rows):
    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[3]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r, r[1]) for r in groups[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    result = []
    for source, top in zip(order, tops):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            cut = row[1] and zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = leaf(row, row[1].replace("\n", "") if cut else row[1])
            for left, right in path + top:
                node = sha(*left, node, *right)
            siblings = [h for left, right in path + top for h in left + right]
            result.append((row[0], leaf(row, row[1]), subroot, root, sha(*siblings), node, node == root))
    return sorted(result)


@pytest.mark.parametrize("digits", [1, 2, 6])
def test_proofs_match_plain_trees(spark, tables, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "SPAN", 3 ** digits)
    random.seed(digits)
    sources = [None, "", "a", "b", "é", "=", "big", "big", "big", "big"]
    rows = [(i * 7, random.choice([None, "", "x\ny", "naïve\n\n", "plain"]), random.choice([None, "en"]),
             random.choice(sources), random.choice([None, 5])) for i in range(90)] + [(5, "alone", "en", "once", 5)]
    got = jobs.dataset_proofs(spark, tables(rows)).collect()
    assert sorted(map(tuple, got)) == plain_proofs(rows)
    assert {r.verified for r in got} == {True, False}


def test_proofs_of_one_row_none_and_repeats(spark, tables):
    assert jobs.dataset_proofs(spark, tables([])).collect() == []
    one = (None, "text", None, None, None)
    row, = jobs.dataset_proofs(spark, tables([one])).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha()
    assert [r.verified for r in jobs.dataset_proofs(spark, tables([one] * 5)).collect()] == [True] * 5


# ---------------------------------------------------------------- token files

@pytest.mark.parametrize("ids", [
    [], [7], [5] * 1001, [1, 2] * 500, [1, 2, 1] * 333, random.Random(1).choices(range(6), k=5000),
    random.Random(2).choices(range(50_000), k=3000), list(range(300)) * 20])
def test_grammar_unfolds_to_its_ids(ids):
    ids = np.array(ids, np.uint32)
    grammar = token_shards.compress(ids)
    assert np.array_equal(token_shards.unfold(grammar), ids)
    for start, stop in [(0, 1), (3, 40), (len(ids) // 2, len(ids) // 2 + 17), (len(ids) - 1, len(ids) + 5), (9, 9)]:
        if start >= 0:
            assert np.array_equal(token_shards.unfold(grammar, start, stop), ids[start:stop])


def test_grammar_shortens_what_repeats():
    phrase = list(range(100, 140))
    ids = np.array(sum(([i] + phrase for i in range(90)), []), np.uint32)
    assert len(token_shards.compress(ids).symbols) < 300


def test_token_files_round_trip(spark, tables, tmp_path, tokenizer_dir, monkeypatch):
    """Ids equal those of the ``tokenizers`` library, in order of doc_id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = made_up_texts(60, 8) + [None, "", "word " * 30_000, "<|endoftext|> don't", "\r\n \t"] + ["copy of this text"] * 40
    rows = [(i * 3 % 1009, t, "en", "s", 1) for i, t in enumerate(texts)]
    folder = tables(rows)
    monkeypatch.setattr(token_shards, "SHARD_IDS", 2000)
    got = {r.doc_id: r for r in jobs.token_files(spark, folder).collect()}
    assert len(got) == len(rows)
    start, ids = 0, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids[doc_id] = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[doc_id][1:] == (start, len(ids[doc_id]), zlib.crc32(ids[doc_id].tobytes()))
        start += len(ids[doc_id])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = token_shards.write_shards(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", str(tmp_path / "shards"))
    wanted = [(doc_id, at, 9) for doc_id in list(ids)[::5] for at in (0, 4, 100)]
    parts = token_shards.read_stretches(shards, spark.createDataFrame(wanted, "doc_id long, start long, length long"))
    found = {(r.doc_id, r.start): np.frombuffer(r.token_ids, "<u4").tolist() for r in parts.collect()}
    assert found == {(d, at): ids[d][at:at + n].tolist() for d, at, n in wanted}


def test_token_files_of_nothing_and_repeats(spark, tables, tokenizer_dir):
    assert jobs.token_files(spark, tables([])).collect() == []
    rows = jobs.token_files(spark, tables([(None, "a b", None, None, None)] * 3)).collect()
    assert sorted(r.start for r in rows) == [0, 3, 6]
