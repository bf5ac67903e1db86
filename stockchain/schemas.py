"""Schemas of the input tables and of the stored pipeline tables."""

from pyspark.sql import types as T

MOVEMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("item_cd", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("insert_datetime", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
])

STOCK = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("current_stock", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ENVELOPES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

DEMAND_STATES = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("insert_month", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("state_index", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("upper", T.LongType()),
])

STATE_COUNTS = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
])

TRANSITION_COUNTS = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("status_head", T.StringType()),
    T.StructField("status_tail", T.StringType()),
    T.StructField("count", T.LongType()),
])

TRANSITION_MATRIX = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("xAxis", T.StringType()),
    T.StructField("yAxis", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])

# The twelve columns of the published report and of its dated backup.
BACKUP_COLUMNS = [
    "item_cd", "item_desc", "insert_date", "inventory", "maxQuantity", "demand",
    "currentQuantity", "currentStatusX", "currentUpper", "inventoryStatusY",
    "inventoryUpper", "probability",
]

# The report adds the numeric coverage and two flags to the backup columns.
REPORT_COLUMNS = BACKUP_COLUMNS + ["coverage", "stock_missing", "out_of_range"]

BACKUP = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("insert_date", T.StringType()),
    T.StructField("inventory", T.DoubleType()),
    T.StructField("maxQuantity", T.DoubleType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("currentQuantity", T.DoubleType()),
    T.StructField("currentStatusX", T.StringType()),
    T.StructField("currentUpper", T.DoubleType()),
    T.StructField("inventoryStatusY", T.StringType()),
    T.StructField("inventoryUpper", T.DoubleType()),
    T.StructField("probability", T.StringType()),
])

REPORT = T.StructType(BACKUP.fields + [
    T.StructField("coverage", T.DoubleType()),
    T.StructField("stock_missing", T.BooleanType()),
    T.StructField("out_of_range", T.BooleanType()),
])
