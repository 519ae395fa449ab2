"""Declared schemas of the records the pipeline and the batch jobs handle."""

from __future__ import annotations

from pyspark.sql import types as T

# A person record as the producer publishes it and the consumer decodes it.
PERSON = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob_year", T.IntegerType()),
        T.StructField("dob_month", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("salary", T.IntegerType()),
    ]
)
PERSON_FIELDS = [f.name for f in PERSON.fields]

# A stored person row: the record plus the message publish time.
STORED_PERSON = T.StructType(PERSON.fields + [T.StructField("timestamp", T.TimestampType())])
STORED_PERSON_FIELDS = [f.name for f in STORED_PERSON.fields]

# A person record as older and newer producers write it to files: with one name or its parts.
PERSON_FILE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("middlename", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("dob_year", T.IntegerType()),
    T.StructField("dob_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

# The message envelope of a topic, as Spark's Kafka source yields it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A web-shop order row.
SHOP_ORDER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("order_key", T.StringType()),
        T.StructField("created_via", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("date_modified", T.TimestampType()),
        T.StructField("discount_total", T.IntegerType()),
        T.StructField("discount_tax", T.IntegerType()),
        T.StructField("shipping_total", T.IntegerType()),
        T.StructField("shipping_tax", T.IntegerType()),
        T.StructField("cart_tax", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("total_tax", T.IntegerType()),
    ]
)

# A user profile as the user service exports it.
USER = T.StructType(
    [T.StructField("registration_dttm", T.TimestampType()), T.StructField("id", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in (
        "first_name", "last_name", "email", "gender", "ip_address", "cc", "country", "birthdate")]
    + [T.StructField("salary", T.DoubleType()), T.StructField("title", T.StringType()), T.StructField("comments", T.StringType())]
)

# A car of a train.
CAR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("train_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("shape", T.StringType()),
        T.StructField("len", T.StringType()),
        T.StructField("sides", T.StringType()),
        T.StructField("roof", T.StringType()),
        T.StructField("wheels", T.IntegerType()),
        T.StructField("load_shape", T.StringType()),
        T.StructField("load_num", T.IntegerType()),
    ]
)

# Nested color documents: a code object with a hex string and an RGBA array.
COLOR = T.StructType(
    [
        T.StructField("color", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "code",
            T.StructType(
                [
                    T.StructField("hex", T.StringType()),
                    T.StructField("rgba", T.ArrayType(T.LongType())),
                ]
            ),
        ),
        T.StructField("other", T.StructType([T.StructField("type", T.StringType())])),
    ]
)
