from oracle import assert_same_rows, duck

from sparknode.plans import graph_jobs as J
from sparknode.plans import submission_jobs as S

CASES = [
    (J.to_bidirected, J.TO_BIDIRECTED_SQL),
    (J.add_self_loops, J.ADD_SELF_LOOPS_SQL),
    (J.node_degrees, J.NODE_DEGREES_SQL),
    (J.graph_summary, J.GRAPH_SUMMARY_SQL),
    (J.typed_edges, J.TYPED_EDGES_SQL),
    (J.degree_histogram, J.DEGREE_HISTOGRAM_SQL),
    (J.top_cited_papers, J.TOP_CITED_PAPERS_SQL),
    (J.class_homophily, J.CLASS_HOMOPHILY_SQL),
    (J.graph_ingest, J.GRAPH_INGEST_SQL),
    (J.prepared_graph, J.PREPARED_GRAPH_SQL),
    (S.neighbor_vote_submission, S.NEIGHBOR_VOTE_SUBMISSION_SQL),
    (S.submission_from_logits, S.SUBMISSION_FROM_LOGITS_SQL),
    (S.logits_export, S.LOGITS_EXPORT_SQL),
]


def _run_cases(spark, data_dir):
    con = duck(data_dir)
    for job, sql in CASES:
        assert_same_rows(job(spark, data_dir), con, sql)


def test_graph_jobs_match_sql(spark, sf_dir):
    _run_cases(spark, sf_dir)


def test_graph_jobs_match_sql_on_odd_rows(spark, odd_dir):
    _run_cases(spark, odd_dir)


def test_degree_quantiles_within_rank_bounds(spark, sf_dir):
    deg = [r["in_degree"] for r in J.node_degrees(spark, sf_dir).collect()]
    out = {(r["direction"], r["quantile"]): r["value"] for r in J.degree_quantiles(spark, sf_dir).collect()}
    assert len(out) == 8
    n = len(deg)
    for q in (0.5, 0.9, 0.99, 0.999):
        v = out[("in", q)]
        assert v in deg
        assert sum(d < v for d in deg) / n <= q + 0.01
        assert sum(d <= v for d in deg) / n >= q - 0.01
