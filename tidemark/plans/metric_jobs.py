"""Jobs evaluating the stored model scores against the 30-bar label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest as B
from tidemark.operators import metrics as M
from tidemark.plans.backtest_jobs import _SCORES, load_scored
from tidemark.plans.sql_parts import with_ctes
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources import tables


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(load_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class per model, empty cells as zero."""
    return M.confusion_matrix(_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, a AS actual, p AS predicted,
       CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS count
FROM counts, (SELECT CAST(a AS INTEGER) AS a, CAST(p AS INTEGER) AS p
              FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)) cells""")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored rows whose stored class equals the label, per model."""
    return M.accuracy(_counts(spark, data_dir))


ACCURACY_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, rows, tn + tp AS correct, CASE WHEN rows = 0 THEN 0.0 ELSE (tn + tp) / rows END AS accuracy
FROM counts""")


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 per model."""
    return M.precision_recall_f1(_counts(spark, data_dir))


PRECISION_RECALL_F1_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts""")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model."""
    return M.classification_report(_counts(spark, data_dir))


CLASSIFICATION_REPORT_SQL = with_ctes(*_SCORES, body="""
, m AS (
    SELECT model_id, rows AS n, tn + fp AS s0, tp + fn AS s1,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           CASE WHEN rows = 0 THEN 0.0 ELSE (tn + tp) / rows END AS acc
    FROM counts
)
SELECT model_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m
UNION ALL SELECT model_id, '1', p1, r1, f1, s1 FROM m
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT model_id, 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM m""")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each model's scores, ties counted half."""
    return M.roc_auc(load_scored(spark, data_dir))


ROC_AUC_SQL = with_ctes(*_SCORES, body="SELECT model_id, positives, negatives, roc_auc FROM auc")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC area per model from a bounded number of score bins."""
    return M.roc_auc_binned(load_scored(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered model side by side: metrics of its stored scores and backtest growth."""
    ensure_checkpoint_dir(spark)
    scored = load_scored(spark, data_dir).checkpoint()
    counts = M.confusion_counts(scored)
    prf = M.precision_recall_f1(counts).select("model_id", "precision", "recall", "f1")
    acc = M.accuracy(counts).select("model_id", "rows", "accuracy")
    auc = M.roc_auc(scored).select("model_id", "roc_auc")
    growth = B.total_return(B.cumulative_return(B.backtest_rows(scored))).select("model_id", "log_growth")
    models = tables.model_versions(spark, data_dir).select("model_id", "kind")
    out = models.join(acc, "model_id", "left").join(prf, "model_id", "left") \
        .join(auc, "model_id", "left").join(growth, "model_id", "left")
    return out.select("model_id", "kind", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                      "accuracy", "precision", "recall", "f1", "roc_auc", "log_growth")


MODEL_COMPARISON_SQL = with_ctes(*_SCORES, body="""
SELECT v.model_id, v.kind, coalesce(c.rows, 0) AS rows,
       CASE WHEN c.rows = 0 THEN 0.0 ELSE (c.tn + c.tp) / c.rows END AS accuracy,
       CASE WHEN c.tp + c.fp = 0 THEN 0.0 ELSE c.tp / (c.tp + c.fp) END AS precision,
       CASE WHEN c.tp + c.fn = 0 THEN 0.0 ELSE c.tp / (c.tp + c.fn) END AS recall,
       CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0 ELSE 2 * c.tp / (2 * c.tp + c.fp + c.fn) END AS f1,
       a.roc_auc,
       (SELECT log_growth FROM curve WHERE curve.model_id = v.model_id ORDER BY date DESC LIMIT 1) AS log_growth
FROM model_versions v LEFT JOIN counts c ON c.model_id = v.model_id
LEFT JOIN auc a ON a.model_id = v.model_id""")
