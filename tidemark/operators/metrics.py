"""Classification metrics of scored rows, per model, from one set of counts.

All metrics take a DataFrame with a grouping key, the actual class, the
predicted class and (for ROC) a score. Accuracy, precision, recall, F1, the
confusion matrix and the per-class report all derive from the four counts
TN, FP, FN and TP of each group, computed in one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_totals

#: Score bins of the approximate ROC area, each holding about the same number of rows.
ROC_BINS = 1 << 10


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(scored: DataFrame, keys=("model_id",), actual="actual", predicted="predicted") -> DataFrame:
    """Per key: tn, fp, fn, tp and rows."""
    a, p = F.col(actual), F.col(predicted)
    return scored.groupBy(*keys).agg(
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.lit(1)).alias("rows"))


def confusion_matrix(counts: DataFrame, keys=("model_id",)) -> DataFrame:
    """Four rows per key, one per (actual, predicted) cell; read as [[TN, FP], [FN, TP]]."""
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("count"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*keys, F.inline(cells))


def accuracy(counts: DataFrame, keys=("model_id",)) -> DataFrame:
    correct = F.col("tn") + F.col("tp")
    return counts.select(*keys, "rows", correct.alias("correct"), _ratio(correct, F.col("rows")).alias("accuracy"))


def precision_recall_f1(counts: DataFrame, keys=("model_id",)) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(*keys, "tp", "fp", "fn",
                         _ratio(tp, tp + fp).alias("precision"),
                         _ratio(tp, tp + fn).alias("recall"),
                         _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def classification_report(counts: DataFrame, keys=("model_id",)) -> DataFrame:
    """Per key: rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg'."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio(tn + tp, n)
    null = F.lit(None).cast("double")

    def wavg(a, b):
        return F.when(n == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / n)

    def row(label, precision, recall, f1_score, support):
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1_score.alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return counts.select(*keys, F.inline(rows))


def class_report(counts: DataFrame, areas: DataFrame, key: str = "evaluation") -> DataFrame:
    """Two rows per key, one for each actual class, with its counts and metrics beside those of the whole key."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def row(actual, as_0, as_1, right, called):
        support = as_0 + as_1
        return F.struct(F.lit(actual).alias("actual_class"), support.alias("support"), as_0.alias("predicted_0"),
                        as_1.alias("predicted_1"), _ratio(right, called).alias("precision"),
                        _ratio(right, support).alias("recall"), _ratio(2 * right, called + support).alias("f1"))

    classes = F.inline(F.array(row(0, tn, fp, tn, tn + fn), row(1, fn, tp, tp, tp + fp)))
    return counts.select(key, _ratio(tn + tp, F.col("rows")).alias("accuracy"), classes).join(
        areas.select(key, "roc_auc"), key).select(key, "actual_class", "support", "predicted_0", "predicted_1", "precision",
                                                  "recall", "f1", "accuracy", "roc_auc")


def roc_auc(scored: DataFrame, keys=("model_id",), actual="actual", score="score") -> DataFrame:
    """Exact ROC area per key; ties count half. NULL when a class is absent.

    Rows are first reduced to (key, score) counts, then the negatives ranked
    below each score come from a distributed running total, so neither a key
    nor its distinct scores are gathered in one task.
    """
    a = F.col(actual)
    per_score = scored.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count(F.when(a == 1, 1)).alias("_pos"), F.count(F.when(a == 0, 1)).alias("_neg"))
    ranked = running_totals(per_score, list(keys), ["_s"], {"_neg_below": "_neg"})
    credit = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    out = ranked.groupBy(*keys).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                    F.sum(credit).alias("_credit"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return out.select(*keys, "positives", "negatives",
                      F.when(pairs > 0, F.col("_credit") / pairs).alias("roc_auc"))


def roc_auc_binned(scored: DataFrame, keys=("model_id",), actual="actual", score="score",
                   bins: int = ROC_BINS) -> DataFrame:
    """Approximate ROC area per key from about ``bins`` (a power of two) bins at the quantiles of its scores.

    Scores equal to a quantile have a bin of their own, so frequent scores are
    ranked exactly. Other pairs falling in one bin count half, which is off by about
    ``1 / bins`` at most, whatever range the scores have. Each key holds at most
    ``2 * bins`` rows after the first aggregation, so the ranking window is bounded.
    """
    a = F.col(actual)
    shares = [i / bins for i in range(1, bins)]
    edges = scored.groupBy(*keys).agg(F.percentile_approx(score, shares, 20 * bins).alias("_edges"))
    # Binary search for the number of edges below the score.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bins.bit_length() - 1))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get("_edges", at + step - 1) < F.col(score), step).otherwise(0))
    placed = scored.join(edges, list(keys)).select(*keys, a.alias("_a"), F.col(score).alias("_s"), "_edges",
                                                   below.alias("_below_edges"))
    b = 2 * F.col("_below_edges") + F.get("_edges", F.col("_below_edges")).eqNullSafe(F.col("_s")).cast("int")
    per_bin = placed.groupBy(*keys, b.alias("_b")).agg(
        F.count(F.when(F.col("_a") == 1, 1)).alias("_pos"), F.count(F.when(F.col("_a") == 0, 1)).alias("_neg"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.select("*", F.coalesce(F.sum("_neg").over(w), F.lit(0)).alias("_below"))
    credit = F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)
    out = ranked.groupBy(*keys).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                    F.sum(credit).alias("_credit"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return out.select(*keys, "positives", "negatives",
                      F.when(pairs > 0, F.col("_credit") / pairs).alias("roc_auc_approx"))
