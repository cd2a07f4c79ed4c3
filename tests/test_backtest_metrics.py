"""The worked backtest and metric example, plus laws of the curve and the distributed ranking."""

import datetime as dt
import math

import numpy as np

from tidemark.operators import backtest as B
from tidemark.operators import metrics as M
from tidemark.operators.ordering import row_positions, running_totals
from tidemark.operators.split import balanced_weights

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
EXAMPLE = [(D1, "A", 0.9, 1), (D1, "B", 0.5, 1), (D2, "A", 0.5, 0), (D2, "B", 0.2, 1), (D3, "A", 0.7, 1),
           (D3, "B", 0.1, 0)]


def _scored(spark):
    rows = [(1, t, d, a, int(p >= 0.5), p) for d, t, p, a in EXAMPLE]
    return spark.createDataFrame(rows, "model_id long, ticker string, date date, actual int, predicted int, score double")


def test_backtest_example(spark):
    rows = B.backtest_rows(_scored(spark))
    out = {(r["date"], r["ticker"]): r for r in B.signal_backtest(rows).collect()}
    assert [out[(D1, "A")]["daily_strategy_return"], out[(D1, "B")]["daily_strategy_return"]] == [0.02, 0.02]
    assert out[(D2, "A")]["predicted_opportunity"] == 1 and out[(D2, "A")]["daily_strategy_return"] == 0.0
    for d, want in ((D1, 0.04), (D2, 0.04), (D3, 0.0608)):
        assert math.isclose(out[(d, "A")]["cumulative_strategy_return"], want, rel_tol=1e-12)
        assert out[(d, "A")]["cumulative_strategy_return"] == out[(d, "B")]["cumulative_strategy_return"]
    total = B.total_return(B.cumulative_return(rows)).first()
    assert total["last_date"] == D3 and math.isclose(total["cumulative_strategy_return"], 0.0608)


def test_metric_example(spark):
    counts = M.confusion_counts(_scored(spark))
    c = counts.first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 1, 3)
    assert math.isclose(M.accuracy(counts).first()["accuracy"], 4 / 6)
    prf = M.precision_recall_f1(counts).first()
    assert (prf["precision"], prf["recall"], prf["f1"]) == (0.75, 0.75, 0.75)
    report = {r["label"]: r for r in M.classification_report(counts).collect()}
    assert (report["0"]["precision"], report["0"]["recall"], report["0"]["f1"]) == (0.5, 0.5, 0.5)
    assert math.isclose(report["macro avg"]["f1"], 0.625)
    assert math.isclose(report["weighted avg"]["f1"], 4 / 6)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 6
    cells = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion_matrix(counts).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    assert M.roc_auc(_scored(spark)).first()["roc_auc"] == 0.8125
    assert abs(M.roc_auc_binned(_scored(spark)).first()["roc_auc_approx"] - 0.8125) <= 0.005


def test_balanced_weight_example(spark):
    train = spark.createDataFrame([(1,)] * 4 + [(0,)] * 2, "target int")
    w = {r["target"]: r["weight"] for r in balanced_weights(train).collect()}
    assert w == {0: 1.5, 1: 0.75}


def test_one_class_auc_is_null_and_no_signal_pays_nothing(spark):
    rows = [(1, "A", D1, 1, 0, 0.1), (1, "A", D2, 1, 0, 0.2)]
    scored = spark.createDataFrame(rows, "model_id long, ticker string, date date, actual int, predicted int, score double")
    assert M.roc_auc(scored).first()["roc_auc"] is None
    prf = M.precision_recall_f1(M.confusion_counts(scored)).first()
    assert (prf["precision"], prf["recall"], prf["f1"]) == (0.0, 0.0, 0.0)
    assert B.total_return(B.cumulative_return(B.backtest_rows(scored))).first()["cumulative_strategy_return"] == 0.0


def test_exact_auc_equals_pair_count_brute_force(spark):
    rng = np.random.default_rng(2)
    scores = np.round(rng.random(400), 2)
    actual = (rng.random(400) < scores).astype(int)
    rows = [(7, f"T{i}", D1, int(a), 0, float(s)) for i, (a, s) in enumerate(zip(actual, scores))]
    df = spark.createDataFrame(rows, "model_id long, ticker string, date date, actual int, predicted int, score double")
    pos, neg = scores[actual == 1], scores[actual == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    want = wins / (len(pos) * len(neg))
    assert math.isclose(M.roc_auc(df).first()["roc_auc"], want, rel_tol=1e-12)
    assert abs(M.roc_auc_binned(df).first()["roc_auc_approx"] - want) <= 0.005


def test_binned_auc_holds_for_tiny_scores(spark):
    """Scores below a millionth, separating the classes, with a third of the rows tied."""
    rows = [(1, f"T{i}", D1, int(i >= 2000), 0, 1e-9 * max(i, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "model_id long, ticker string, date date, actual int, predicted int, score double")
    assert abs(M.roc_auc_binned(df).first()["roc_auc_approx"] - 1.0) <= 0.005


def test_longest_dry_spell(spark):
    days = [dt.date(2020, 1, 1 + 3 * i) for i in range(6)]
    rows = [(1, d, h) for d, h in zip(days, [1, 0, 0, 2, 0, 0])] + [(2, days[0], 1)]
    out = B.dry_spells(spark.createDataFrame(rows, "model_id long, date date, hits long")).orderBy("model_id").collect()
    assert [tuple(r) for r in out] == [(1, 6, 4, 2, days[1], days[2]), (2, 1, 0, 0, None, None)]


def test_curve_never_falls_and_overflow_gives_null(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(700)]
    rows = [(1, f"T{k}", d, 1, 1, 0.9) for d in days for k in range(100)]
    scored = spark.createDataFrame(rows, "model_id long, ticker string, date date, actual int, predicted int, score double")
    curve = B.cumulative_return(B.backtest_rows(scored)).orderBy("date").collect()
    growth = [r["log_growth"] for r in curve]
    assert all(b >= a for a, b in zip(growth, growth[1:]))
    assert growth[-1] > 709 and curve[-1]["cumulative_strategy_return"] is None


def test_positions_match_row_number_on_skewed_groups(spark):
    rows = [("big", i, f"k{i:05d}") for i in range(3000)] + [("small", i, f"k{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, o long, k string").repartition(5)
    got = {(r["g"], r["o"]): r["position"] for r in row_positions(df, ["g"], ["o", "k"], partitions=6).collect()}
    want = {(g, o): o + 1 for g, o, _ in rows}
    assert got == want


def test_running_totals_match_cumulative_sum(spark):
    rng = np.random.default_rng(4)
    vals = rng.integers(0, 10, 500).tolist()
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(vals)], "g string, o long, v long")
    got = {r["o"]: r["before"] for r in running_totals(df, ["g"], ["o"], {"before": "v"}, partitions=4).collect()}
    cum = np.concatenate([[0], np.cumsum(vals)[:-1]])
    assert all(got[i] == cum[i] for i in range(500))


def test_latest_score_wins_and_repeats_count_once(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 3, 10)
    rows = [(1, "A", D1, 0.3, 0, t1), (1, "A", D1, 0.3, 0, t1), (1, "A", D1, 0.8, 1, t2), (1, "A", D1, None, 1, t2)]
    df = spark.createDataFrame(rows, "model_id long, ticker string, date date, probability double, prediction int, "
                                     "scored_at timestamp")
    out = B.latest_signal_scores(df).collect()
    assert len(out) == 1 and out[0]["probability"] == 0.8 and out[0]["scored_at"] == t2
    assert B.chronological_sort(B.backtest_rows(_scored(spark))).select("position").collect() == [
        (i,) for i in range(1, 7)]
