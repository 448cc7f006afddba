import os
import tempfile

from oracle import assert_same_rows, duck

from sparknode.plans import graph_jobs as G
from sparknode.plans import stream_jobs as J


def test_restart_neither_loses_nor_repeats(spark, sf_dir):
    con = duck(sf_dir)
    out = tempfile.mkdtemp(prefix="stream-restart-")
    for _ in range(2):
        got = J.streaming_citation_intake(spark, sf_dir, out)
        assert_same_rows(got, con, J.STREAMING_CITATION_INTAKE_SQL)
        deg = J.streaming_degree_upsert(spark, sf_dir, out)
        assert_same_rows(deg, con, G.NODE_DEGREES_SQL)


def test_stream_from_a_growing_folder(spark, sf_dir, tmp_path):
    """Rows arriving as new files in a table folder are appended exactly once."""
    import pyarrow.parquet as pq

    src = tmp_path / "tables"
    (src / "citations.parquet").mkdir(parents=True)
    table = pq.read_table(f"{sf_dir}/citations.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "citations.parquet" / "part-0.parquet")
    import shutil
    shutil.copy(f"{sf_dir}/paper_labels.parquet", src / "paper_labels.parquet")
    out = str(tmp_path / "out")
    first = J.streaming_citation_intake(spark, str(src), out).count()
    pq.write_table(table.slice(half), src / "citations.parquet" / "part-1.parquet")
    con = duck(sf_dir)
    assert_same_rows(J.streaming_citation_intake(spark, str(src), out), con,
                     J.STREAMING_CITATION_INTAKE_SQL)
    assert 0 < first


def test_monitor_runs_with_any_state_store_setting(spark, sf_dir, tmp_path):
    """A session that keeps streaming state in Spark's default store runs the monitor
    too, and has its own setting afterwards."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, default)
    try:
        got = J.streaming_early_stopping_monitor(spark, sf_dir, str(tmp_path / "out"))
        assert_same_rows(got, duck(sf_dir), J.STREAMING_EARLY_STOPPING_MONITOR_SQL)
        assert spark.conf.get(key) == default
    finally:
        spark.conf.set(key, before)


def test_monitor_state_loads_without_the_package(tmp_path):
    """Spark sets the state up in a process of its own, which may not find this package."""
    import subprocess
    import sys

    from pyspark.serializers import CloudPickleSerializer

    from sparknode.streaming.intake import latest_by_epoch
    (tmp_path / "processor").write_bytes(CloudPickleSerializer().dumps(latest_by_epoch()))
    load = "import pickle, sys; print(type(pickle.load(open('processor', 'rb'))).__name__, 'sparknode' in sys.modules)"
    done = subprocess.run([sys.executable, "-I", "-c", load], cwd=tmp_path, capture_output=True, text=True)
    assert done.stdout.split() == ["LatestByEpoch", "False"], done.stderr
