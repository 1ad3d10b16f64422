"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..session import materialize
from . import (alignment, fingerprints, html_text, licenses, line_dedup, mixing, near_copies, personal_data, pieces,
               quality_rules, quality_trees, spelling, toxicity)
from .labels import fold


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "ratio")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = quality_trees.fit_quality_trees(docs, labels)
    return quality_trees.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and misspelt notices of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page, found by the vote of its host's pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how far an edit and the next document change it."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def piece_encodings(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding restores its text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = pieces.read_vocabulary(model_file or pieces.default_model())
    rows = docs.withColumn("ids", pieces.piece_ids(spark, "text", vocabulary))
    return (rows.withColumn("restored", pieces.piece_text(spark, "ids", vocabulary).eqNullSafe(F.col("text")))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "restored"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of each document, with its links and exact copies."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents")).drop("text_hash", "root")


def repeated_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an equal or similar line precedes in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    gone = line_dedup.repeated_lines(docs)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"))
    on = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (docs["text_hash"] == gone["text_hash"])
    none = F.array().cast("array<int>")
    return docs.join(gone, on, "left").select(
        docs["doc_id"], "n_lines", F.coalesce("removed", none).alias("removed"),
        F.size(F.coalesce("removed", none)).cast("long").alias("n_removed"))


def token_alignment(spark: SparkSession, folder: str, byte_level_file: str | None = None,
                    piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    tokenizers = alignment.read_tokenizers(byte_level_file, piece_file)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = alignment.align_tokens(docs, tokenizers).withColumns(
        {"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups")
    return alignment.rate_links(materialize(rows, "aligned"), len(tokenizers.bytes_b)).select(
        "doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: numbers by kind, and all places."""
    docs = personal_data.mark_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    always = F.filter("spans", lambda s: s["kind"].isin(personal_data.ALWAYS))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, personal_data.ALWAYS), F.sha2(write(always), 256).alias("base_sha256"),
                       write(F.col("spans")).alias("spans"),
                       F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with their most frequent spelling variant."""
    return spelling.variant_groups(spelling.word_counts(read_table(spark, folder, "documents")))
