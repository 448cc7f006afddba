"""Streaming jobs with restart-exact results.

Every job keeps its progress in a checkpoint folder.  Appends go through the
file sink, whose commit log makes them exactly-once; results that change as
rows arrive are written by ``foreachBatch`` under the micro-batch id, so a
replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from sparknode.operators import graph as G
from sparknode.operators.metrics import accuracy_rule, stopping_points
from sparknode.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, data_dir: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir``: the files
    of a folder ``name.parquet`` as they arrive, or a single file of that
    name."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def citation_intake(stream: DataFrame, nodes: DataFrame, out: str) -> None:
    """Tag each arriving row with the unknown endpoint, if any, and append it
    to ``out/citations/outcome=clean`` or ``outcome=quarantine``."""
    tagged = G.tag_dangling(stream, nodes).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    writer = (tagged.writeStream.format("parquet").outputMode("append")
              .partitionBy("outcome").option("path", os.path.join(out, "citations")))
    _run(writer, os.path.join(out, "_checkpoint_intake"))


DEGREE_BUCKETS = 64


def degree_upsert(stream: DataFrame, nodes: DataFrame, out: str, n_buckets: int = DEGREE_BUCKETS) -> None:
    """Keep ``out/degrees`` current: running per-node totals from a stateful
    aggregation are merged into the table by ``node_id`` each micro-batch.

    The table is split into ``n_buckets`` hash buckets of ``node_id``.  A
    micro-batch writes new versions of only the buckets it touches, under
    ``v=<batch id>/bucket=<b>``, each built from that bucket's previous
    version; replaying a batch rebuilds the same files, so restarts never
    double count, and readers take each bucket's latest complete version.
    """
    spark = stream.sparkSession
    table = os.path.join(out, "degrees")
    known = G.known_edges(stream.select("src", "dst"), nodes)
    contrib = known.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("c")).select("c.*")
    totals = contrib.groupBy("node_id").agg(F.sum("i").cast("long").alias("in_degree"),
                                            F.sum("o").cast("long").alias("out_degree"))
    bucket = F.pmod(F.xxhash64("node_id"), F.lit(n_buckets)).cast("int")
    if not _exists(spark, os.path.join(table, "v=-1", "_SUCCESS")):
        (nodes.select("node_id", F.lit(0).cast("long").alias("in_degree"),
                      F.lit(0).cast("long").alias("out_degree"), bucket.alias("bucket"))
         .repartition(n_buckets, "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(os.path.join(table, "v=-1")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select("node_id", F.col("in_degree").alias("_i"), F.col("out_degree").alias("_o"),
                           bucket.alias("bucket"))
        touched = sorted(r["bucket"] for r in upd.select("bucket").distinct().collect())
        if not touched:
            return
        latest = _bucket_versions(spark, table, below=batch_id)
        current = _read_buckets(spark, table, {b: latest[b] for b in touched})
        merged = current.join(upd.drop("bucket"), "node_id", "left").select(
            "node_id", F.coalesce("_i", "in_degree").alias("in_degree"),
            F.coalesce("_o", "out_degree").alias("out_degree"), "bucket")
        (merged.repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(os.path.join(table, f"v={batch_id}")))

    writer = totals.writeStream.outputMode("update").foreachBatch(merge)
    _run(writer, os.path.join(out, "_checkpoint_degrees"))


def _read_buckets(spark: SparkSession, table: str, versions: dict) -> DataFrame:
    """Union of chosen bucket versions, each with its ``bucket`` column."""
    parts = [spark.read.parquet(os.path.join(table, f"v={v}", f"bucket={b}"))
             .withColumn("bucket", F.lit(b)) for b, v in sorted(versions.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bucket_versions(spark: SparkSession, table: str, below: int | None = None) -> dict:
    """Latest complete version of every bucket (optionally before a batch)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest: dict[int, int] = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("v="):
            continue
        v = int(name[2:])
        if below is not None and v >= below:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        for sub in fs.listStatus(st.getPath()):
            sub_name = sub.getPath().getName()
            if sub_name.startswith("bucket="):
                b = int(sub_name[len("bucket="):])
                latest[b] = max(latest.get(b, v), v)
    return latest


def latest_degrees(spark: SparkSession, out: str) -> DataFrame:
    table = os.path.join(out, "degrees")
    return _read_buckets(spark, table, _bucket_versions(spark, table)) \
        .select("node_id", "in_degree", "out_degree")


def daily_intake(stream: DataFrame, out: str) -> None:
    """Per UTC day of ``loaded_at``: rows, and distinct citing and cited
    papers.  Row counts are per-batch deltas; distinct papers pass a
    streaming de-duplication (exact state) before being counted."""
    # days since 1970 in UTC, whatever the session's time zone is
    days = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days).alias("day")

    def rows_delta(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(day).agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}")))

    _run(stream.writeStream.foreachBatch(rows_delta), os.path.join(out, "_checkpoint_rows"))

    keyed = stream.select(day, F.explode(F.array(
        F.struct(F.lit("src").alias("kind"), F.col("src").alias("paper")),
        F.struct(F.lit("dst").alias("kind"), F.col("dst").alias("paper")))).alias("k"))
    distinct = keyed.select("day", "k.kind", "k.paper").dropDuplicates(["day", "kind", "paper"])

    def distinct_delta(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(os.path.join(out, "distinct", f"batch={batch_id}")))

    _run(distinct.writeStream.foreachBatch(distinct_delta), os.path.join(out, "_checkpoint_distinct"))


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out, "rows")).groupBy("day") \
        .agg(F.sum("n").alias("n_rows"))
    dist = (spark.read.parquet(os.path.join(out, "distinct")).groupBy("day")
            .agg(F.sum(F.when(F.col("kind") == "src", F.col("n"))).alias("n_citing"),
                 F.sum(F.when(F.col("kind") == "dst", F.col("n"))).alias("n_cited")))
    return rows.join(dist, "day").select("day", F.col("n_rows").cast("long"),
                                         F.col("n_citing").cast("long"), F.col("n_cited").cast("long"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, the only store that takes map
    state, whatever the session's own setting is; that setting is put back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def latest_by_epoch() -> StatefulProcessor:
    """A processor that keeps one map entry per validated epoch of a run, the row logged
    last, and emits the run's history in epoch order whenever it changes.  Its class is
    made here, so Spark sends it whole to processes that cannot import this package."""
    class LatestByEpoch(StatefulProcessor):
        def init(self, handle) -> None:
            self.latest = handle.getMapState("latest", "epoch int", "at long, accuracy double")

        def handleInputRows(self, key, rows, timer_values):
            for row in rows:
                epoch = (row["epoch"],)
                if not self.latest.containsKey(epoch) or row["at"] >= self.latest.getValue(epoch)[0]:
                    self.latest.updateValue(epoch, (row["at"], row["accuracy"]))
            history = sorted((epoch[0], value[1]) for epoch, value in self.latest.iterator())
            yield Row(run_id=key[0], h=[Row(epoch=epoch, v=value) for epoch, value in history])

        def close(self) -> None:
            pass

    return LatestByEpoch()


def early_stopping_monitor(stream: DataFrame, out: str, patience: int = 10) -> None:
    """Per run, fold arriving validation rows into a state with one entry per
    epoch (bounded by the epoch limit), and write the current best epoch and
    stop signal whenever the run changes.  The stopping rule is that of the
    batch job, applied to each history that the state emits."""
    vals = stream.filter((F.col("phase") == "val") & F.col("run_id").isNotNull() & F.col("epoch").isNotNull()) \
        .select("run_id", "epoch", F.unix_micros("logged_at").alias("at"), "accuracy")
    histories = vals.groupBy("run_id").transformWithState(
        latest_by_epoch(), "run_id string, h array<struct<epoch: int, v: double>>", "update", "none")
    status = stopping_points(histories, accuracy_rule, patience).select(
        "run_id", "best_epoch", F.col("best_value").alias("best_accuracy"), "stop_epoch")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(os.path.join(out, "status", f"batch={batch_id}"))

    with _rocksdb_state(stream.sparkSession):
        _run(status.writeStream.outputMode("update").foreachBatch(emit),
             os.path.join(out, "_checkpoint_monitor"))


def monitor_status(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted status per run."""
    s = spark.read.parquet(os.path.join(out, "status"))
    latest = s.groupBy("run_id").agg(F.max_by(F.struct("best_epoch", "best_accuracy", "stop_epoch"),
                                              "batch").alias("s"))
    return latest.select("run_id", "s.best_epoch", "s.best_accuracy", "s.stop_epoch")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
