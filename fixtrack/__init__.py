"""fixtrack: issue-tracker analytics on Spark.

Ingest fixed issues from tracker exports, derive a contributor table,
attribute contributors to organizations with ordered rules, and report who
fixed what. Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
