from sparknode.functions.hashing import h32_py
from sparknode.plans import label_jobs as L


def test_hash_check_value():
    assert h32_py("367:fold:0") == 2694561727


def test_fold_sizes_balanced(spark, sf_dir):
    rows = L.stratified_kfold(spark, sf_dir).collect()
    sizes = {}
    for r in rows:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
