import math

from sparknode.operators import metrics as M


def walk(values, better, patience):
    """Plain Python early-stopping walk over (epoch, value) pairs."""
    best = best_epoch = stop = None
    counter = n = 0
    for i, (epoch, v) in enumerate(values):
        n += 1
        if i == 0 or better(v, best):
            best, best_epoch, counter = v, epoch, 0
        else:
            counter += 1
        if counter >= patience:
            stop = epoch
            break
    return best_epoch, best, stop, n


def _num(x):
    return x is not None and not math.isnan(x)


def acc_better(v, best):
    return _num(v) and _num(best) and v >= best


def loss_better(delta):
    return lambda v, best: _num(v) and _num(best) and v <= best - delta


def _history_df(spark, rows):
    return spark.createDataFrame(rows, "run_id string, epoch int, v double")


def test_early_stopping_fixtures(spark):
    acc = [0.5, 0.6, 0.55, 0.6, 0.58, 0.59, 0.9]
    loss = [2.0, 1.875, 1.75, 1.625, 1.5625]
    rising = [0.1, 0.2, 0.3]
    df = _history_df(spark, [("a", e, v) for e, v in enumerate(acc)]
                     + [("c", e, v) for e, v in enumerate(rising)])
    got = {r["run_id"]: r for r in M.early_stopping(df, "v", M.accuracy_rule, 2).collect()}
    assert (got["a"]["best_epoch"], got["a"]["stop_epoch"]) == (3, 5)
    assert (got["c"]["best_epoch"], got["c"]["stop_epoch"]) == (2, None)
    df = _history_df(spark, [("b", e, v) for e, v in enumerate(loss)])
    got = M.early_stopping(df, "v", M.loss_rule(0.25), 2).first()
    assert (got["best_epoch"], got["stop_epoch"]) == (2, 4)


def _val_histories(con):
    rows = con.sql("""SELECT run_id, epoch, arg_max(accuracy, logged_at), arg_max(loss, logged_at)
                      FROM train_log WHERE phase = 'val' GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    hist = {}
    for run, epoch, a, l in rows:
        hist.setdefault(run, []).append((epoch, a, l))
    return hist
