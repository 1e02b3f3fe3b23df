"""tablewright: composable PySpark operators for loading raw curve data into clean, audited tables.

Operators are plain functions from DataFrames to DataFrames (compose them with
``DataFrame.transform``); side effects live only in :mod:`tablewright.sinks` and
:mod:`tablewright.streaming`.  Jobs that combine them over the curve tables live in
:mod:`tablewright.plans`.
"""

__version__ = "0.1.0"
