"""Shared helpers for document operators."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

WHITE_SPACE = " \t\n\x0b\x0c\r"


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object along with its class definition. Each worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def document_key() -> Column:
    """Return the join key for per-document results. Rows with the same id (null-safe) and text share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
