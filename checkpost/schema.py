"""Schemas of the stop ledger, the raw stop log and the submission stream."""

from pyspark.sql import types as T

# The typed stop ledger: one row per logged stop, every column nullable, no key.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("stop_date", T.DateType()),
        T.StructField("stop_time", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("driver_gender", T.StringType()),
        T.StructField("driver_age", T.IntegerType()),
        T.StructField("driver_race", T.StringType()),
        T.StructField("violation", T.StringType()),
        T.StructField("search_conducted", T.BooleanType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("stop_outcome", T.StringType()),
        T.StructField("is_arrested", T.BooleanType()),
        T.StructField("stop_duration", T.StringType()),
        T.StructField("drugs_related_stop", T.BooleanType()),
        T.StructField("vehicle_number", T.StringType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Columns of the raw log that exist only before cleaning and are always dropped.
RAW_ONLY_COLUMNS = ["driver_age_raw", "violation_raw"]

# The raw log as exported: every value is text. Column order in a real file is
# not fixed, so readers bind by header name.
RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LEDGER_COLUMNS + RAW_ONLY_COLUMNS]
)

# A stop submitted through the entry form. Delivery is at least once: copies of a
# submission share request_id and are identical.
SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("stop_date", T.DateType()),
        T.StructField("stop_time", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("driver_gender", T.StringType()),
        T.StructField("driver_age", T.IntegerType()),
        T.StructField("driver_race", T.StringType()),
        T.StructField("search_conducted", T.StringType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("drugs_related_stop", T.StringType()),
        T.StructField("stop_duration", T.StringType()),
        T.StructField("vehicle_number", T.StringType()),
    ]
)

SUBMISSION_COLUMNS = [f.name for f in SUBMISSION_SCHEMA.fields]
