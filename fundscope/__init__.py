"""fundscope: fund and brokerage-account analytics on Spark DataFrames.

Every job reads the long-format tables (holdings, valuation sheets, NAV,
account assets, positions, trades, quotes) and covers all funds or
accounts in one distributed plan.  Jobs live in ``fundscope.plans``;
each public job is a function ``job(spark, root, **params) -> DataFrame``
where ``root`` is the folder holding one Parquet file per table.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
