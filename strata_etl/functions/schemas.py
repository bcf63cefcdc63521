"""Column lists and types of the order and customer data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine order columns, in the order of the order schema.
ORDER_COLUMNS = [
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
]

# Also the frozen schema of landing CSV files.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DecimalType(18, 2)),
        T.StructField("o_orderdate", T.DateType()),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("o_clerk", T.StringType()),
        T.StructField("o_shippriority", T.IntegerType()),
        T.StructField("o_comment", T.StringType()),
    ]
)

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
QUARANTINE_FLAG = "_is_quarantined"
INSERT_DATE = "_insert_date"

# Order columns of the bronze union and everything derived from it.
UNION_COLUMNS = ORDER_COLUMNS + [INGESTED_AT, SOURCE_FILE]
FLAGGED_COLUMNS = UNION_COLUMNS + [QUARANTINE_FLAG]

CUSTOMER_KEY = "c_custkey"
# Customer attributes that make up a change's image, in comparison order.
CUSTOMER_IMAGE = [
    "c_name",
    "c_address",
    "c_nationkey",
    "c_phone",
    "c_acctbal",
    "c_mktsegment",
    "c_comment",
]
CUSTOMER_COLUMNS = [CUSTOMER_KEY] + CUSTOMER_IMAGE
ACTION = "_src_action"
SEQUENCE = "_src_insert_dt"
CHANGE_COLUMNS = CUSTOMER_COLUMNS + [ACTION, SEQUENCE]
FEED_COLUMNS = CHANGE_COLUMNS + [INGESTED_AT]

START_AT = "__START_AT"
END_AT = "__END_AT"
SCD2_COLUMNS = CUSTOMER_COLUMNS + [START_AT, END_AT]

CUSTOMER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", T.DecimalType(12, 2)),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
        T.StructField("_src_action", T.StringType()),
        T.StructField("_src_insert_dt", T.TimestampType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

SALES_TYPE = T.DecimalType(28, 2)
