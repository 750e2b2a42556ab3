"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_labels(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """`doc_id` of at most `most` documents of every label: those with the smallest hashes of their ids.

    The number of documents of a label sets a bound for the hashes that come
    into question, so a label that most documents have does not fill a task.
    The bound lets through six standard deviations more than are wanted.
    """
    rows = labelled.select("doc_id", label, F.xxhash64("doc_id").alias("hash"))
    enough = most + 6 * math.sqrt(most) + 36
    bound = (F.least(F.lit(1.0), enough / F.col("n")) - 0.5) * 2.0**64
    # One row a label, and the models that are trained hold more than that for each.
    bounds = labelled.groupBy(F.col(label).alias("of")).agg(F.count("*").alias("n")).select("of", bound.alias("bound"))
    thinned = rows.join(F.broadcast(bounds), F.col(label) == F.col("of")).where(F.col("hash") <= F.col("bound"))
    order = Window.partitionBy(label).orderBy("hash", "doc_id")
    return thinned.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("doc_id")
