"""A twelve-row ledger small enough to check by hand.

It covers both sides of every age and hour boundary, null keys, a mixed-case
outcome, an outcome text that says arrest without the flag, and a duration
label without a leading number. All rows are invented for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from stoplens.schema import LEDGER_SCHEMA, REQUEST_SCHEMA

BOUNDARY_CSV = """\
1,2020-01-01,04:59:59,Canada,M,17,White,Speeding,false,None,Warning,false,0-15 Min,false,V1
2,2020-01-01,05:00:00,Canada,F,18,Black,Speeding,false,None,Ticket,false,0-15 Min,false,V2
3,2020-06-15,06:00:00,Canada,M,25,Asian,DUI,true,Frisk,Arrest,true,30+ Min,true,V3
4,2020-12-31,11:59:59,USA,M,25,Asian,Speeding,true,Frisk,Warning,false,30+ Min,true,V3
5,2021-01-01,12:00:00,USA,F,26,Hispanic,Seatbelt,false,None,No Arrest,false,16-30 Min,false,V4
6,2021-03-10,16:59:59,USA,M,40,White,DUI,true,Vehicle Search,ARREST,true,16-30 Min,false,V5
7,2021-07-04,17:00:00,India,F,41,Other,Signal,false,None,Ticket,false,0-15 Min,false,V6
8,2021-11-30,19:59:59,India,M,60,Asian,Speeding,false,None,Written warning,false,16-30 Min,false,V7
9,2022-02-28,20:00:00,Canada,F,61,White,DUI,false,None,Ticket,false,30+ Min,true,V8
10,2022-02-28,21:00:00,India,M,24,Black,Seatbelt,false,None,,false,unknown,false,V9
11,,,Canada,,,White,Speeding,true,Frisk,Arrest,true,,false,
12,2022-08-08,00:00:00,,F,30,Other,,false,None,Ticket,false,0-15 Min,false,V10
"""

REQUESTS_CSV = """\
1,2023-01-05,00:05:00,India,M,25,White,true,Frisk,true,30+ Min,V3
2,2023-01-05,12:05:00,USA,F,18,Other,false,,false,0-15 Min,V2
3,2023-01-05,18:30:00,USA,M,25,Asian,true,Frisk,true,30+ Min,v3
4,2023-01-05,09:00:00,India,M,24,Black,false,,false,unknown,V9
5,2023-01-05,09:00:00,Canada,M,15,White,false,,false,0-15 Min,V1
"""


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind == "bigint" or kind == "int":
        return int(text)
    if kind == "boolean":
        return text == "true"
    if kind == "date":
        return datetime.date.fromisoformat(text)
    return text


def _rows(csv_text: str, schema) -> list[tuple]:
    kinds = [f.dataType.simpleString() for f in schema.fields]
    return [
        tuple(_value(v, k) for v, k in zip(line.split(","), kinds))
        for line in csv_text.strip().splitlines()
    ]


def boundary_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(_rows(BOUNDARY_CSV, LEDGER_SCHEMA), LEDGER_SCHEMA)


REQUEST_FIELDS = [
    "request_id", "stop_date", "stop_time", "country_name", "driver_gender", "driver_age",
    "driver_race", "search_conducted", "search_type", "drugs_related_stop", "stop_duration",
    "vehicle_number",
]


def boundary_requests(spark: SparkSession) -> DataFrame:
    by_name = {f.name: f for f in REQUEST_SCHEMA.fields}
    from pyspark.sql import types as T

    schema = T.StructType([by_name[n] for n in REQUEST_FIELDS])
    rows = _rows(REQUESTS_CSV, schema)
    # An empty search type is given as the empty string, not as null.
    rows = [tuple("" if (f == "search_type" and v is None) else v for f, v in zip(REQUEST_FIELDS, r)) for r in rows]
    df = spark.createDataFrame(rows, schema)
    return df.select(*[f.name for f in REQUEST_SCHEMA.fields if f.name in REQUEST_FIELDS])


FORM_CHOICES = [
    ("country_name", 1, "Canada"), ("country_name", 2, "USA"), ("country_name", 3, "India"),
    ("driver_gender", 1, "M"), ("driver_gender", 2, "F"),
    ("driver_race", 1, "White"), ("driver_race", 2, "Black"), ("driver_race", 3, "Hispanic"),
    ("driver_race", 4, "Asian"), ("driver_race", 5, "Other"),
    ("search_conducted", 1, "0"), ("search_conducted", 2, "1"),
    ("drugs_related_stop", 1, "0"), ("drugs_related_stop", 2, "1"),
]


def form_choices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FORM_CHOICES, "field_name string, display_order int, choice string")
