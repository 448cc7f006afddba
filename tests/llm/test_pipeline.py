"""Every stage of the corpus pipeline on a small table with odd rows."""

import random

import corpus_pipeline

# Columns named like those that the operators work with.
SCHEMA = ("doc_id long, text string, source string, n_chars long, score double, features string, kept string, "
          "spans int, prediction int")
EXTRA = ("made up", None, 0.25, "f", "k", 7, 9)


def write(spark, folder, rows, labels):
    rows = [(doc_id, text, EXTRA[0], *EXTRA[1:]) for doc_id, text in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_stages(spark, tmp_path, tokenizer_dir):
    """The texts are made up; "zonkface" stands in for an insult."""
    random.seed(11)
    words = [a + b for a in "the of mar lin sto bek ru".split() for b in "a en ito sal um or ing".split()]
    texts = [" ".join(random.choices(words, k=90)) for _ in range(80)]
    texts = [t + " you zonkface zonkface" if i < 30 else t for i, t in enumerate(texts)]
    texts[40] += " mail a.b@mail.example.com"
    rows = [*enumerate(texts), (41, texts[41]), (200, texts[42]), (201, None), (202, ""), (203, "too short")]
    docs = write(spark, tmp_path, rows, [(i, 1, int(i < 30)) for i in range(80)])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        found = docs.collect()
        assert all((r.source, r.score, r.features, r.kept, r.spans, r.prediction) == (EXTRA[0], *EXTRA[2:]) for r in found)
        kept[name] = sorted(r.doc_id for r in found)
    clean = list(range(30, 80))
    assert kept["toxicity"] == sorted([*clean, 41, 200, 201, 202, 203])
    assert kept["quality"] == sorted([*clean, 41, 200])
    assert kept["near_duplicates"] == kept["personal_data"] == clean
    row, = docs.filter("doc_id = 40").collect()
    assert row.text.endswith("mail <EMAIL>") and row.n_chars == len(row.text)
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(clean)


def test_empty_table_passes_through(spark, tmp_path, tokenizer_dir):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
