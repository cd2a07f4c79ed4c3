"""The feature table kept current by its tail, against full builds."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import compare_rows
from tidemark.operators.features import feature_table
from tidemark.operators.indicators import ewm_mean
from tidemark.operators.panel import align_calendar, canonical_price_panel
from tidemark.plans.feature_tail import TAIL_COLUMNS, apply_runs


def full_build(downloads):
    panel = canonical_price_panel(downloads)
    return feature_table(panel).join(ewm_mean(align_calendar(panel)), ["ticker", "date"]).select(*TAIL_COLUMNS)


@pytest.fixture(scope="module")
def downloads(spark):
    """Made-up runs: a long first one, then new days, a restated price, a late bar, a new ticker and an inserted date."""
    rng, start = np.random.default_rng(5), dt.date(2023, 1, 2)
    prices = {t: 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 420))) for t in "ABCDE"}
    traded = {"A": range(420), "B": range(0, 420, 4), "C": [*range(90), *range(330, 420)], "D": range(350, 420), "E": range(420)}

    def bar(run, ticker, day, factor=1.0):
        price = None if day % 37 == 5 else float(prices[ticker][day] * factor)
        return run, dt.datetime(2024, 6, run), ticker, start + dt.timedelta(days=day), price, 100 + day

    known = [(t, d) for t, days in traded.items() for d in days if d not in (260, 380) and (t, d) != ("A", 300)]
    rows = [bar(1, t, d) for t, d in known if d < 400]
    rows += [bar(2, t, d) for t, d in known if 400 <= d < 405]
    rows += [bar(3, "E", 200, 1.1), bar(3, "A", 300), bar(3, "A", 405)]
    rows += [bar(4, "B", 260)]
    rows += [bar(5, t, d) for t, d in known if d >= 405] + [bar(5, "E", 10, 0.9)]
    return spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, ticker string, date date, adj_close double, "
                                       "volume long").cache()


def test_tail_equals_full_build_and_leaves_older_months(spark, downloads, tmp_path):
    root, stored = str(tmp_path), {}
    for run in range(1, 6):
        features = apply_runs(spark, downloads.where(f"batch_id <= {run}"), root)
        want = full_build(downloads.where(f"batch_id <= {run}")).collect()
        assert want and not compare_rows(features.read().collect(), want, TAIL_COLUMNS, rel=1e-9, abs_=1e-12), run
        before, stored = stored, features.table.manifest()["partitions"]
        rewritten = {m for m in before if stored[m] != before[m]}
        if run == 2:
            # The thirty priced bars before the first new one may go back months for a ticker that trades rarely.
            assert rewritten and min(rewritten) >= "2023-09"
        if run == 4:
            assert min(rewritten) <= "2023-09"
    at_once = apply_runs(spark, downloads, str(tmp_path / "at-once"))
    assert not compare_rows(at_once.read().collect(), want, TAIL_COLUMNS, rel=1e-9, abs_=1e-12)
    version = features.table.manifest()["version"]
    assert apply_runs(spark, downloads, root).table.manifest()["version"] == version


def test_a_row_outside_the_tail_is_not_recomputed(spark, downloads, tmp_path):
    root = str(tmp_path)
    features = apply_runs(spark, downloads.where("batch_id = 1"), root)
    # A mark on the stored rows of one ticker shows which of them are written anew.
    marked = features.table.read().withColumn("volume", F.lit(-1).cast("bigint"))
    months = list(features.table.manifest()["partitions"])
    features.table.replace_partitions(marked.selectExpr("*", "date_format(date, 'yyyy-MM') AS month"), months, {})
    rows = apply_runs(spark, downloads.where("batch_id <= 2"), root).read().where("ticker = 'A'").collect()
    old, new = ({r.date for r in rows if (r.volume == -1) == marked} for marked in (True, False))
    assert old and new and max(old) < min(new) and len(old) > len(new)
