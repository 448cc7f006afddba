"""Layer jobs against a dense NumPy computation on the same graph."""

import numpy as np
import pytest
from oracle import assert_same_rows, duck

from sparknode.operators.layers import formula_bias, formula_weight
from sparknode.plans import layer_jobs as J
from sparknode.plans.feature_jobs import BASE_CTE
from sparknode.plans.graph_jobs import NODES_CTE


def Wn(k, r=4, c=4):
    return formula_weight(k, r, c)


def bn(k, r=4):
    return formula_bias(k, r)


@pytest.fixture(scope="module")
def dense(sf_dir):
    con = duck(sf_dir)
    base = con.sql(f"WITH {NODES_CTE}, {BASE_CTE} SELECT node_id, x[1:4] FROM base").fetchall()
    ids = sorted(r[0] for r in base)
    h = {r[0]: np.array(r[1]) for r in base}
    idset = set(ids)
    cit = con.sql("SELECT src, dst FROM citations").fetchall()
    edges = [(s, d) for s, d in cit if s in idset and d in idset]
    pairs = set(edges)
    sym = pairs | {(d, s) for s, d in pairs}
    selfc = {s for s, d in pairs if s == d}
    rows = [(s, d, 0) for s, d in sym] + [(v, v, 1 if v in selfc else 0) for v in ids]
    return dict(ids=ids, h=h, rows=rows, pairs=pairs, con=con)


def _mean(dense, rows=None):
    rows = rows if rows is not None else dense["rows"]
    acc = {v: [] for v in dense["ids"]}
    for s, d, *_ in rows:
        acc[d].append(dense["h"][s])
    return {v: (np.mean(x, axis=0) if x else np.zeros(4)) for v, x in acc.items()}


def _check(got_df, want, col="value", tol=1e-9):
    got = {r["node_id"]: np.array(r[col]) for r in got_df.collect()}
    assert set(got) == set(want)
    for v in want:
        assert np.allclose(got[v], want[v], atol=tol, rtol=1e-9), (v, got[v], want[v])


def test_neighbor_mean_and_sage(spark, sf_dir, dense):
    m = _mean(dense)
    _check(J.neighbor_mean(spark, sf_dir), m)
    h = dense["h"]
    _check(J.sage_conv(spark, sf_dir), {v: Wn(0) @ h[v] + Wn(1) @ m[v] + bn(2) for v in m})


def test_gcn(spark, sf_dir, dense):
    out = {v: 0 for v in dense["ids"]}
    inn = {v: 0 for v in dense["ids"]}
    for s, d, _ in dense["rows"]:
        out[s] += 1
        inn[d] += 1
    acc = {v: bn(1).copy() for v in dense["ids"]}
    for s, d, _ in dense["rows"]:
        acc[d] = acc[d] + Wn(0) @ dense["h"][s] / np.sqrt(max(out[s], 1) * max(inn[d], 1))
    _check(J.gcn_conv(spark, sf_dir), acc)


def _attention(dense):
    z = {v: Wn(0) @ x for v, x in dense["h"].items()}
    al, ar = Wn(1)[0], Wn(2)[0]
    e = {}
    for s, d, c in dense["rows"]:
        x = al @ z[s] + ar @ z[d]
        e[(s, d, c)] = x if x > 0 else 0.2 * x
    tot = {}
    mx = {}
    for (s, d, c), x in e.items():
        mx[d] = max(mx.get(d, -np.inf), x)
    for (s, d, c), x in e.items():
        tot[d] = tot.get(d, 0) + np.exp(x - mx[d])
    alpha = {k: np.exp(x - mx[k[1]]) / tot[k[1]] for k, x in e.items()}
    return z, alpha


def test_edge_softmax_and_gat(spark, sf_dir, dense):
    z, alpha = _attention(dense)
    got = {(r["src"], r["dst"], r["copy"]): r["alpha"] for r in J.edge_softmax(spark, sf_dir).collect()}
    assert set(got) == set(alpha)
    assert all(abs(got[k] - alpha[k]) < 1e-9 for k in alpha)
    want = {v: bn(3).copy() for v in dense["ids"]}
    for (s, d, c), a in alpha.items():
        want[d] = want[d] + a * z[s]
    _check(J.gat_conv(spark, sf_dir), want)


def _relation_outputs(dense):
    pairs = dense["pairs"]
    rel_rows = [[(s, d) for s, d in pairs], [(d, s) for s, d in pairs], [(v, v) for v in dense["ids"]]]
    outs = {}
    for r, rows in enumerate(rel_rows):
        m = _mean(dense, rows)
        for v in dense["ids"]:
            outs.setdefault(v, []).append(Wn(3 * r) @ dense["h"][v] + Wn(3 * r + 1) @ m[v] + bn(3 * r + 2))
    return outs


def test_relation_conv_and_attention(spark, sf_dir, dense):
    outs = _relation_outputs(dense)
    _check(J.relation_conv(spark, sf_dir), {v: sum(o) for v, o in outs.items()})
    w, c = Wn(9)[0], Wn(9)[1][0]
    want = {}
    for v, o in outs.items():
        s = np.array([w @ x + c for x in o])
        beta = np.exp(s - s.max()) / np.exp(s - s.max()).sum()
        want[v] = sum(bt * x for bt, x in zip(beta, o))
    _check(J.relation_attention(spark, sf_dir), want)


def test_gated_residual_skip_concat_head(spark, sf_dir, dense):
    h = dense["h"]
    m = _mean(dense)
    new = {v: Wn(0) @ h[v] + Wn(1) @ m[v] + bn(2) for v in m}
    gate = {v: 1 / (1 + np.exp(-(Wn(4)[0] @ new[v] + Wn(4)[1][0]))) for v in m}
    got = {r["node_id"]: (r["gate"], np.array(r["value"])) for r in J.gated_residual(spark, sf_dir).collect()}
    for v in m:
        assert abs(got[v][0] - gate[v]) < 1e-9
        assert np.allclose(got[v][1], h[v] + gate[v] * new[v], atol=1e-9)
    def elu(x):
        return np.where(x > 0, x, np.expm1(x))
    y = {v: elu(Wn(5, 4, 8) @ np.concatenate([m[v], h[v]]) + bn(6)) for v in m}
    ys = np.array(list(y.values()))
    mu, var = ys.mean(axis=0), ys.var(axis=0)
    _check(J.skip_concat(spark, sf_dir), {v: (y[v] - mu) / np.sqrt(var + 1e-5) for v in y}, tol=1e-8)
    nrm = 1 / np.sqrt(1 + 1e-5)

    def mlp(x, k):
        return elu((Wn(k) @ x + bn(k + 1)) * nrm)
    want = {}
    for v in m:
        g = h[v] + 0.618 ** 2 * mlp(h[v], 0)
        f = g + 0.618 ** 3 * mlp(g, 2)
        want[v] = Wn(4, 23, 4) @ f + bn(5, 23)
    _check(J.classifier_head(spark, sf_dir), want, col="logits")


def test_batch_norm_and_running_stats(spark, sf_dir, dense):
    con = dense["con"]
    seeds = con.sql("""SELECT node_id, ((row_number() OVER (ORDER BY
        ('0x' || substr(md5('367:shuffle:0:' || node_id), 1, 8))::BIGINT, node_id) - 1) // 1024) AS b
        FROM paper_labels WHERE split = 'train' AND label BETWEEN 0 AND 22""").fetchall()
    h = dense["h"]
    batches = {}
    for v, bt in seeds:
        if v in h:
            batches.setdefault(bt, []).append(v)
    want = {}
    mean, var = np.zeros(4), np.ones(4)
    for bt in sorted(batches):
        x = np.array([h[v] for v in batches[bt]])
        for v in batches[bt]:
            want[(bt, v)] = (h[v] - x.mean(0)) / np.sqrt(x.var(0) + 1e-5)
        mean = 0.9 * mean + 0.1 * x.mean(0)
        if len(x) > 1:
            var = 0.9 * var + 0.1 * x.var(0, ddof=1)
    got = {(r["batch_id"], r["node_id"]): np.array(r["value"]) for r in J.batch_norm(spark, sf_dir).collect()}
    assert set(got) == set(want)
    assert all(np.allclose(got[k], want[k], atol=1e-8) for k in want)
    rs = {r["dim"]: r for r in J.batch_norm_running_stats(spark, sf_dir).collect()}
    for d in range(4):
        assert abs(rs[d]["running_mean"] - mean[d]) < 1e-9
        assert abs(rs[d]["running_var"] - var[d]) < 1e-9


def test_relation_aggregates(spark, sf_dir, dense):
    from sparknode.operators import layers as LY
    outs = _relation_outputs(dense)
    x = J.LayerInputs(spark, sf_dir)
    wide = J._relation_outputs(x)
    for how, fn in [("mean", lambda o: sum(o) / 3), ("max", lambda o: np.max(o, axis=0)),
                    ("min", lambda o: np.min(o, axis=0)), ("stack", lambda o: np.concatenate(o))]:
        _check(LY.relation_sum(wide, J.RELS, how), {v: fn(o) for v, o in outs.items()})


def test_layer_sql_oracles(spark, sf_dir):
    con = duck(sf_dir)
    assert_same_rows(J.neighbor_mean(spark, sf_dir), con, J.NEIGHBOR_MEAN_SQL, tol=1e-9)
    assert_same_rows(J.sage_conv(spark, sf_dir), con, J.SAGE_CONV_SQL, tol=1e-9)
    assert_same_rows(J.gcn_conv(spark, sf_dir), con, J.GCN_CONV_SQL, tol=1e-9)
    assert_same_rows(J.edge_softmax(spark, sf_dir), con, J.EDGE_SOFTMAX_SQL, tol=1e-9)
    assert_same_rows(J.gat_conv(spark, sf_dir), con, J.GAT_CONV_SQL, tol=1e-9)
    assert_same_rows(J.relation_conv(spark, sf_dir), con, J.RELATION_CONV_SQL, tol=1e-9)
    assert_same_rows(J.gated_residual(spark, sf_dir), con, J.GATED_RESIDUAL_SQL, tol=1e-9)
    assert_same_rows(J.classifier_head(spark, sf_dir), con, J.CLASSIFIER_HEAD_SQL, tol=1e-9)
    assert_same_rows(J.batch_norm(spark, sf_dir), con, J.BATCH_NORM_SQL, tol=1e-8)
    assert_same_rows(J.skip_concat(spark, sf_dir), con, J.SKIP_CONCAT_SQL, tol=1e-8)
    assert_same_rows(J.relation_attention(spark, sf_dir), con, J.RELATION_ATTENTION_SQL, tol=1e-9)
    assert_same_rows(J.batch_norm_running_stats(spark, sf_dir), con, J.BATCH_NORM_RUNNING_STATS_SQL,
                     tol=1e-9)


def test_attention_weighs_edges_without_their_vectors(spark):
    """Edges are joined to their targets before they get a vector, as that join moves them."""
    from sparknode.operators import layers as LY
    z = spark.createDataFrame([(0, [[1.0, 2.0]], [0.5], [0.1]), (1, [[3.0, 5.0]], [0.5], [0.2])],
                              "node_id long, _z array<array<double>>, _sl array<double>, _sr array<double>")
    edges = spark.createDataFrame([(0, 1), (1, 1)], "src long, dst long")
    assert all("_z" not in side.columns for side in LY._attention(edges, z, 1, 0.2))
    (row,) = LY.attend(edges, z, 1, 2).collect()
    assert row["node_id"] == 1 and row["heads"] == [[2.0, 3.5]]
