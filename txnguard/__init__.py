"""Distributed fraud analytics for card transactions on Apache Spark.

The package profiles transaction tables, weights the rare fraud class, splits,
assembles and scales features, trains and evaluates logistic-regression and
random-forest models, scores tables, CSV exports and message streams, and
reports alerts and per-batch summaries. Every function takes and returns
DataFrames; only model parameters and small aggregates reach the driver.
"""

from txnguard.layout import FEATURES, ID, LABEL, TRANSACTION_SCHEMA

__all__ = ["FEATURES", "ID", "LABEL", "TRANSACTION_SCHEMA"]
