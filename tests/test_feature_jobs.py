import numpy as np
from oracle import assert_same_rows, duck

from sparknode.plans import feature_jobs as J

CASES = [
    (J.feature_moments, J.FEATURE_MOMENTS_SQL),
    (J.standardize_features, J.STANDARDIZE_FEATURES_SQL),
    (J.concat_features, J.CONCAT_FEATURES_SQL),
    (J.assemble_features, J.ASSEMBLE_FEATURES_SQL),
    (J.assemble_features_alt, J.ASSEMBLE_FEATURES_ALT_SQL),
    (J.feature_ingest, J.FEATURE_INGEST_SQL),
    (J.embedding_set_ingest, J.EMBEDDING_SET_INGEST_SQL),
]


def test_feature_jobs_match_sql(spark, sf_dir):
    con = duck(sf_dir)
    for job, sql in CASES:
        assert_same_rows(job(spark, sf_dir), con, sql, tol=1e-6)


def test_feature_jobs_match_sql_on_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    for job, sql in CASES:
        assert_same_rows(job(spark, odd_dir), con, sql, tol=1e-6)


def test_pca_matches_numpy(spark, sf_dir):
    con = duck(sf_dir)
    base = con.sql(J.FEATURE_INGEST_SQL).fetchall()
    ids = [r[0] for r in base]
    x = np.array([r[1] for r in base])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = 20
    for j in range(k):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    want = dict(zip(ids, xc @ vecs[:, :k]))
    got = {r["node_id"]: np.array(r["features"]) for r in J.pca_features(spark, sf_dir, k=k).collect()}
    assert set(got) == set(want)
    scale = np.sqrt(vals[:k])
    for node, v in got.items():
        assert np.all(np.abs(v - want[node]) <= 1e-4 * scale + 1e-9)
    proj = np.array([got[i] for i in ids])
    assert np.all(np.diff(proj.var(axis=0)) <= 1e-9)


def test_vectors_with_a_missing_value_are_rejected(spark):
    """A made-up vector with one NULL element is no valid vector."""
    from sparknode.operators import features as FE
    nodes = spark.range(3).toDF("node_id")
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, None]), (2, [float("nan"), 1.0])],
                                 "node_id long, v array<double>")
    tagged = {r["node_id"]: r["reason"] for r in FE.tag_vectors(rows, "v", nodes, 2).collect()}
    assert tagged == {0: None, 1: "non-finite", 2: "non-finite"}
    assert [r["node_id"] for r in FE.valid_vectors(rows, "v", nodes, 2).collect()] == [0]


def test_feature_blocks_are_written_as_the_floats_they_are_read_as(spark, tmp_path, monkeypatch):
    from sparknode.plans.common import Tables

    data, out = tmp_path / "tables", str(tmp_path / "blocks")
    random = np.random.default_rng(2)
    base, emb = (random.normal(size=(3, width)).astype(np.float32).astype(float).tolist() for width in (300, 64))
    for name, rows, schema in (
            ("paper_labels", [(i, 0, "train") for i in range(3)], "node_id long, label int, split string"),
            ("paper_features", list(enumerate(base)) * 2, "node_id long, features array<float>"),
            ("embedding_sets", [(i, 1, e) for i, e in enumerate(emb)], "node_id long, set_id int, embedding array<float>"),
            ("citations", [(0, 1, None)], "src long, dst long, loaded_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(str(data / f"{name}.parquet"))
    monkeypatch.setattr(J, "work_dir", lambda session, name: out)
    blocks = J.feature_blocks(Tables(spark, str(data)))
    assert {c: kind for c, kind in blocks.dtypes if c in ("base", "emb")} == {c: "array<double>" for c in ("base", "emb")}
    assert {r["node_id"]: (r["base"], r["emb"]) for r in blocks.collect()} == dict(enumerate(zip(base, emb)))
    written = dict(spark.read.parquet(out).dtypes)
    assert written["base"] == written["emb"] == "array<float>"
