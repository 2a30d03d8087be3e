"""stoplens: traffic-stop ledger analytics on Apache Spark.

The package turns raw checkpoint CSV logs into a typed stop ledger, keeps it
current (batch and streaming), and computes the dashboard metrics, the twenty
insight reports, data-quality checks and outcome predictions over it. Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so one code path serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
