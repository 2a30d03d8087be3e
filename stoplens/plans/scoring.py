"""The prediction job: score a table of requests and store the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stoplens.operators.prediction import score_requests
from stoplens.sources.tables import VersionedTable

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("invalid_reason", T.StringType()),
        T.StructField("match_count", T.LongType()),
        T.StructField("predicted_outcome", T.StringType()),
        T.StructField("predicted_violation", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)


def score_stop_requests(spark: SparkSession, requests: DataFrame, ledger: DataFrame,
                        form_choices: DataFrame, result_root: str) -> DataFrame:
    """Validate, predict and summarise every request; store and return them.

    The ledger is only read: the form stores nothing. The scored requests are
    written as a new version of the result table at ``result_root``.
    """
    table = VersionedTable(spark, result_root, SCORED_SCHEMA)
    version = table.replace(score_requests(requests, ledger, form_choices))
    return spark.read.schema(SCORED_SCHEMA).parquet(version)
