"""Network scores and the linear classifier, against dense NumPy versions."""

import numpy as np
import pytest

from sparknode.operators import loge
from sparknode.operators import splits as SP
from sparknode.plans import feature_jobs, graph_jobs, label_jobs
from sparknode.plans import network_jobs as J


def weight(k, rows, cols):
    return np.array([[((13 * i * j + 31 * i + 17 * j + 7 * k) % 101 - 50) / (30 * cols ** 0.5)
                      for j in range(cols)] for i in range(rows)])


def elu(x):
    return np.where(x > 0, x, np.exp(np.minimum(x, 0)) - 1)


def norm(x):
    return x / np.sqrt(1 + 1e-5)


@pytest.fixture(scope="module")
def dense(spark, sf_dir):
    """Ids, features, label vectors (capped and not), the adjacency matrix with
    multiplicities, adjacency[v, u] for rows u -> v, and the test papers."""
    features = {r.node_id: r.features for r in feature_jobs.assemble_features(spark, sf_dir).collect()}
    labels = {r.node_id: r for r in label_jobs.embed_labels(spark, sf_dir).collect()}
    table = {r.token: r.vec for r in SP.formula_label_table(spark).collect()}
    ids = sorted(features)
    place = {node: i for i, node in enumerate(ids)}
    adjacency = np.zeros((len(ids), len(ids)))
    for r in graph_jobs.prepared_graph(spark, sf_dir).collect():
        if r.src in place and r.dst in place:
            adjacency[place[r.dst], place[r.src]] += 1
    x = np.array([features[i] for i in ids])
    test = {r.node_id for r in spark.read.parquet(f"{sf_dir}/paper_labels.parquet").filter("split = 'test'").collect()}
    return (ids, np.hstack([x, [labels[i].label_vec for i in ids]]),
            np.hstack([x, [table[labels[i].token] for i in ids]]), adjacency, test)


def check(got, ids, test, want):
    got = {r.node_id: r.logits for r in got.collect()}
    assert set(got) == test & set(ids)
    for node, logits in zip(ids, want):
        if node in got:
            assert np.allclose(got[node], logits, rtol=1e-8, atol=1e-9)


def residual_head(g):
    f = norm(g)
    p = f + 0.618 ** 2 * elu(norm(f @ weight(20, 64, 64).T + weight(20, 64, 64)[:, 0]))
    q = p + 0.618 ** 3 * elu(norm(p @ weight(21, 64, 64).T + weight(21, 64, 64)[:, 0]))
    return q @ weight(22, 23, 64).T + weight(22, 23, 64)[:, 0]


def gate(h, s, k):
    w = weight(k, 1, 64)
    return h + s / (1 + np.exp(-(s @ w.T + w[:, 0])))


def test_sage_scores(spark, sf_dir, dense):
    ids, x, _, adjacency, test = dense
    mean = adjacency / adjacency.sum(axis=1, keepdims=True)

    def layer(y, k):
        own = weight(k, 64, y.shape[1])
        return y @ own.T + mean @ y @ weight(k + 1, 64, y.shape[1]).T + own[:, 0]

    h = np.maximum(layer(x, 0), 0)
    check(J.score_label_sage(spark, sf_dir), ids, test, residual_head(gate(h, layer(h, 2), 4)))


def test_gcn_scores(spark, sf_dir, dense):
    ids, x, _, adjacency, test = dense
    spread = adjacency / np.sqrt(np.outer(adjacency.sum(axis=1), adjacency.sum(axis=0)))

    def layer(y, k):
        own, skip = weight(k, 64, y.shape[1]), weight(k + 1, 64, 64 + y.shape[1])
        found = np.maximum(spread @ y @ own.T + own[:, 0], 0)
        return norm(elu(np.hstack([found, y]) @ skip.T + skip[:, 0]))

    h = np.maximum(layer(x, 0), 0)
    check(J.score_label_gcn(spark, sf_dir), ids, test, residual_head(gate(h, layer(h, 2), 4)))


def test_gat_scores(spark, sf_dir, dense):
    ids, _, x, adjacency, test = dense

    def head(y, k):
        own = weight(k, 64, y.shape[1])
        z = y @ own.T
        e = (z @ weight(k + 1, 1, 64).T).T + z @ weight(k + 2, 1, 64).T
        e = np.where(e > 0, e, 0.2 * e)
        alpha = adjacency * np.exp(e - e.max(axis=1, keepdims=True))
        return np.maximum(alpha / alpha.sum(axis=1, keepdims=True) @ z + own[:, 0], 0)

    def layer(y, k, skip):
        w = weight(skip, 64, 64 + y.shape[1])
        return norm(elu(np.hstack([(head(y, k) + head(y, k + 4)) / 2, y]) @ w.T + w[:, 0]))

    h = layer(x, 0, 16)
    g = gate(h, layer(h, 8, 17), 18)
    last = elu(norm(norm(g) @ weight(20, 64, 64).T + weight(20, 64, 64)[:, 0]))
    check(J.score_label_gat(spark, sf_dir), ids, test, last @ weight(22, 23, 64).T + weight(22, 23, 64)[:, 0])


def test_loge_gradient_is_the_slope_of_the_loss():
    random = np.random.default_rng(3)
    x, labels, weights = random.normal(size=(30, 5)), random.integers(0, 4, 30), random.normal(size=(4, 5))
    _, gradient = loge.loss_and_gradient(weights, x, labels)
    for i, j in [(0, 0), (1, 3), (3, 4)]:
        step = np.zeros_like(weights)
        step[i, j] = 1e-5
        up, down = (loge.loss_and_gradient(weights + s, x, labels)[0] for s in (step, -step))
        assert abs((up - down) / 2e-5 - gradient[i, j]) < 1e-6


def test_loge_classifier(spark, sf_dir, tmp_path):
    """Weights are a minimum, judged on rows that the test prepares itself."""
    out = str(tmp_path / "out")
    weights = np.array([r.weights for r in J.fit_loge_classifier(spark, sf_dir, out).orderBy("label").collect()])
    assert weights.shape == (23, 367)
    features = feature_jobs.assemble_features(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/paper_labels.parquet"), "node_id").collect()
    train = [r for r in features if r.split == "train" and r.label is not None and 0 <= r.label <= 22]
    x, labels = np.array([r.features for r in train]), np.array([r.label for r in train])
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std < 1e-12] = np.inf
    x = np.hstack([(x - mean) / std, np.ones((len(x), 1))])
    loss, gradient = loge.loss_and_gradient(weights, x, labels)
    assert loss / len(x) < 2.4175 / 2
    assert np.abs(gradient / len(x) + 1e-4 * weights).max() <= 0.002
    val = [r for r in features if r.split == "val" and r.label is not None and 0 <= r.label <= 22]
    scores = np.hstack([(np.array([r.features for r in val]) - mean) / std, np.ones((len(val), 1))]) @ weights.T
    right = (scores.argmax(axis=1) == [r.label for r in val]).mean()
    assert right >= 2 * max(np.bincount([r.label for r in val])) / len(val)
    written = {r.node_id: r.logits for r in spark.read.parquet(f"{out}/logits").collect()}
    assert all(np.allclose(written[r.node_id], s) for r, s in zip(val, scores))
