"""From raw documents to tokens for training, in five stages.

Each stage reads what the one before kept, as Parquet below ``spark.checkpoint.dir``.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import line_dedup, mixing, near_copies, pieces, quality_trees
from auditlake.session import materialize
from auditlake.sources.tables import read_table

#: Documents less likely than this to be of good quality are dropped.
KEEP_FROM = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_trees.fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    rows = quality_trees.score_quality(docs, model, output="__score").where(F.col("__score") >= KEEP_FROM)
    return rows.drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus."""
    return line_dedup.remove_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    return docs.withColumn("ids", pieces.piece_ids(spark, "text", vocabulary))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_by_weight),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.split()[0])
    return STAGES[-1][1](spark, docs, sf_dir)
