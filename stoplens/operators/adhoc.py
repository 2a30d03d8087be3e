"""Analyst SQL over the stop ledger.

The ledger is exposed to Spark SQL as the temporary views ``stop_ledger`` and
``traffic_stops``; the text is planned and optimised by Spark like any query
in this library (filters and columns reach the scan, aggregations are
two-phase).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# An example analyst query: the five violations with the highest arrest rate.
SAMPLE_SQL = """
SELECT violation,
       COUNT(*) AS total,
       COUNT_IF(is_arrested) AS arrests,
       ROUND(COUNT_IF(is_arrested) * 100.0 / COUNT(*), 2) AS arrest_rate
FROM stop_ledger
GROUP BY violation
ORDER BY arrest_rate DESC, violation
LIMIT 5
"""

# Another: what searches looked for, and whether drugs were involved.
SEARCH_SQL = """
SELECT search_type, drugs_related_stop, COUNT(*) AS stops
FROM traffic_stops
WHERE search_conducted
GROUP BY search_type, drugs_related_stop
"""


def ledger_sql(spark: SparkSession, ledger: DataFrame, sql_text: str) -> DataFrame:
    """Run Spark SQL text with the ledger registered under its table names."""
    ledger.createOrReplaceTempView("stop_ledger")
    ledger.createOrReplaceTempView("traffic_stops")
    return spark.sql(sql_text)


def sql_query(spark: SparkSession, sql_text: str, ledger: DataFrame | None = None) -> DataFrame:
    """Run Spark SQL text; with ``ledger`` it is first registered by name."""
    if ledger is not None:
        return ledger_sql(spark, ledger, sql_text)
    return spark.sql(sql_text)
