"""Column layout of a card transaction and the names every job agrees on.

One description drives the readers, the JSON decoder, the CSV parser, the
feature assembler and the scorers, so that batch and stream jobs see the same
record.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Row key carried beside the features; never a model input.
ID = "txn_id"
#: Label column: 1 fraud, 0 normal.
LABEL = "Class"
#: Model inputs in their fixed order: Time, V1..V28, Amount.
FEATURES: tuple[str, ...] = ("Time", *(f"V{i}" for i in range(1, 29)), "Amount")
#: Columns a job may add that must never become features.
NON_FEATURES: tuple[str, ...] = (ID, LABEL, "weight", "split")

#: The 31 fields of a transaction record as exported and published.
RECORD_FIELDS: tuple[str, ...] = (*FEATURES, LABEL)

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())]
)

#: Layout of one delivered record of a message-broker topic.
TOPIC_RECORD_SCHEMA = T.StructType(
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

TOPIC = "transactions"

#: Split settings: seed text prefix, bucket count and the training share.
SPLIT_SEED = 42
SPLIT_BUCKETS = 10000
SPLIT_TRAIN_BUCKETS = 8000
