"""tidemark: daily price panels to trading signals, on Spark.

The library turns raw daily bar downloads into a canonical long price panel
keyed by (ticker, date), derives per-ticker risk and momentum features with
window functions, labels each bar by its 30-bar forward return, trains a
class-balanced random forest with MLlib, and backtests stored model scores.

Every operator is a plain ``DataFrame -> DataFrame`` function; the jobs in
``tidemark.plans`` read the stored tables from a folder and chain them.
"""

__version__ = "0.1.0"
