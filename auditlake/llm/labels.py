"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label rows up to which the labels travel to the documents; beyond it both
#: sides are shuffled on the key.  A row takes some 20 bytes in a hash table.
BROADCAST_ROWS = 3_000_000


def fold(key: Column, folds: int) -> Column:
    """The fold of a key: CRC-32 of its text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def clean_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """One row per labelled key; of contradictory rows the larger label holds."""
    return (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
            .groupBy(key).agg(F.max(label).cast("int").alias("label")))


def attach_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents that have a label, with it in the column ``label``."""
    small = labels.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(labels) if small else labels, key)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int,
                    key: str = "doc_id") -> DataFrame:
    """About ``most`` labelled documents, or all if there are fewer.

    The choice follows a hash of the key, so it is the same in every run and
    keeps the shares of the labels.
    """
    share = min(1.0, most / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) / 1_000_000
    return docs.join(F.broadcast(labels.where(draw < share)), key)
