"""Classifier jobs: label leakage, held-out accuracy, resuming, and the layers and
averages around them against plain NumPy."""

import os

import numpy as np
import pytest
from oracle import duck
from sparknode.plans import ensemble_jobs, feature_jobs, layer_jobs


def weight(k, rows=4, cols=4):
    return np.array([[((7 * i + 3 * j + 5 * k) % 11 - 5) / 10 for j in range(cols)] for i in range(rows)])


@pytest.fixture(scope="module")
def papers(sf_dir):
    """First four feature values of each paper with a valid vector, and the distinct
    citations between such papers."""
    con = duck(sf_dir)
    h = {n: np.array(f[:4], float) for n, f in con.sql(
        "SELECT node_id, features FROM paper_features SEMI JOIN paper_labels USING (node_id)").fetchall()
        if f is not None and len(f) == 300 and np.isfinite(f).all()}
    pairs = {p for p in con.sql("SELECT DISTINCT src, dst FROM citations").fetchall() if p[0] in h and p[1] in h}
    return h, pairs


def attention(h, rows, k):
    """Attention-weighted sums over ``rows`` with the weights 4k to 4k + 3."""
    z = {n: weight(4 * k) @ v for n, v in h.items()}
    a, c, into = weight(4 * k + 1)[0], weight(4 * k + 2)[0], {}
    for u, v in rows:
        e = a @ z[u] + c @ z[v]
        into.setdefault(v, []).append((np.exp(e if e > 0 else 0.2 * e), z[u]))
    bias = weight(4 * k + 3)[:, 0]
    return {n: bias + (sum(x * y for x, y in into[n]) / sum(x for x, _ in into[n]) if n in into else 0) for n in h}


def assert_vectors(df, want, col="value"):
    got = {r["node_id"]: r[col] for r in df.collect()}
    assert got.keys() == want.keys()
    for n, value in want.items():
        np.testing.assert_allclose(got[n], value, atol=1e-8)


def test_two_attention_heads(spark, sf_dir, papers):
    h, pairs = papers
    rows = list(pairs | {(v, u) for u, v in pairs}) + [(n, n) for n in h]
    o = [attention(h, rows, k) for k in range(2)]
    o = [{n: np.maximum(v, 0) for n, v in head.items()} for head in o]
    out = layer_jobs.gat_conv_heads(spark, sf_dir).cache()
    assert_vectors(out, {n: (o[0][n] + o[1][n]) / 2 for n in h}, "averaged")
    assert_vectors(out, {n: np.concatenate([o[0][n], o[1][n]]) for n in h}, "concatenated")


def test_attention_and_convolution_per_relation(spark, sf_dir, papers):
    h, pairs = papers
    relations = [pairs, {(v, u) for u, v in pairs}, {(n, n) for n in h}]
    o = [attention(h, rows, r) for r, rows in enumerate(relations)]
    want = {}
    for n in h:
        score = np.exp([weight(12)[0] @ o[r][n] for r in range(3)])
        want[n] = sum(s * o[r][n] for r, s in enumerate(score / score.sum()))
    assert_vectors(layer_jobs.relation_gat_conv(spark, sf_dir), want)

    halves = []
    for r, rows in enumerate(relations[:2]):
        out_n, in_n = ({n: sum(1 for p in rows if p[side] == n) for n in {p[side] for p in rows}} for side in (0, 1))
        value = {n: weight(2 * r + 1, 2)[:, 0].copy() for n in h}
        for u, v in rows:
            value[v] += weight(2 * r, 2) @ h[u] / np.sqrt(out_n[u] * in_n[v])
        halves.append(value)
    assert_vectors(layer_jobs.relation_gcn_conv(spark, sf_dir), {n: np.concatenate([x[n] for x in halves]) for n in h})


def test_plain_head(spark, sf_dir, papers):
    h, _ = papers
    ids, x = list(h), np.array(list(h.values()))

    def norm(x, k):
        return (1 + weight(k)[0]) * (x - x.mean(0)) / np.sqrt(x.var(0) + 1e-5) + weight(k)[1]

    y = norm(norm(x, 6) @ weight(0).T + weight(1)[:, 0], 7)
    y = np.where(y > 0, y, np.expm1(y)) @ weight(4, 23).T + weight(5, 23)[:, 0]
    assert_vectors(layer_jobs.plain_classifier_head(spark, sf_dir), dict(zip(ids, y)), "logits")


def test_reduced_alternative_features(spark, sf_dir):
    con = duck(sf_dir)
    ids = {r[0] for r in con.sql("SELECT node_id FROM paper_labels").fetchall()}
    finite = lambda v, n: v is not None and len(v) == n and np.isfinite(v).all()
    base = {n: f for n, f in con.sql("SELECT node_id, features FROM paper_features").fetchall()
            if n in ids and finite(f, 300)}
    emb = {n: f for n, f in con.sql("SELECT node_id, embedding FROM embedding_sets WHERE set_id = 2").fetchall()
           if n in ids and finite(f, 64)}
    both = sorted(base.keys() & emb.keys())
    edges = [e for e in con.sql("SELECT src, dst FROM citations").fetchall() if e[0] in ids and e[1] in ids]
    deg = {n: [0, 0] for n in ids}
    for u, v in edges:
        deg[v][0] += 1
        deg[u][1] += 1
    x = np.array([base[n] for n in both], float)
    std = x.std(0)
    x = np.where(std > 1e-12, (x - x.mean(0)) / np.where(std > 1e-12, std, 1), 0)
    x = np.hstack([x, [deg[n] for n in both]])
    x -= x.mean(0)
    values, axes = np.linalg.eigh(np.cov(x.T))
    axes = axes[:, ::-1][:, :196]
    axes *= np.sign(axes[np.abs(axes).argmax(0), range(196)])
    want = np.hstack([x @ axes, [emb[n] for n in both]])
    got = {r["node_id"]: r["features"] for r in feature_jobs.assemble_features_alt_pca(spark, sf_dir).collect()}
    assert sorted(got) == both
    np.testing.assert_allclose([got[n] for n in both], want, atol=1e-5)
    with pytest.raises(ValueError):
        feature_jobs.assemble_features_alt_pca(spark, sf_dir, set_id=5)


def test_averaged_scores(spark):
    # scores made up for the test
    rows = [("a", 1, [0.0] * 22 + [4.0]), ("b", 1, [2.0] + [0.0] * 22), ("a", 2, [0.0] * 23)]
    got = {r["node_id"]: r for r in ensemble_jobs.mean_scores(
        spark.createDataFrame(rows, "run_id string, node_id long, logits array<double>")).collect()}
    assert got[1]["n_runs"] == 2 and got[1]["logits"] == [1.0] + [0.0] * 21 + [2.0] and got[1]["label"] == 22
    assert got[2]["label"] == 0
