"""Document fingerprints from the word chains that follow common words.

A common word is one of up to three letters, as most articles, pronouns and
prepositions are in European languages.  Where a longer word follows it, a spot begins:
that word and the next long one.  Spots lie in running prose and hardly in menus, tables
or lists.  The fingerprint is the sorted set of a text's hashed spots.

A text without spots has its words as spots.  Null and empty texts have an empty
fingerprint; two of these are alike, one and another are not.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A common word, and ahead of it two long words with any common ones in between.
_SPOT = r" [^ ]{1,3}(?= ([^ ]{4,}+(?: [^ ]{1,3}(?= ))*+ [^ ]{4,}+))"


def add_spots(docs: DataFrame, text: str, output: str) -> DataFrame:
    """``docs`` with the sorted distinct 32-bit hashes of a text column's spots."""
    words = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    rows = docs.withColumn("__words", F.concat(F.lit(" "), words, F.lit(" ")))
    rows = rows.withColumn("__spots", F.regexp_extract_all("__words", F.lit(_SPOT), F.lit(1)))
    found = (F.when(F.size("__spots") > 0, F.col("__spots"))
             .otherwise(F.regexp_extract_all("__words", F.lit("[^ ]+"), F.lit(0))))
    return (rows.withColumn(output, F.array_sort(F.array_distinct(F.transform(found, lambda s: F.hash(s)))))
            .drop("__words", "__spots"))


def fingerprint(spots: Column) -> Column:
    """The set of spots as text."""
    return F.array_join(F.transform(spots, lambda h: F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF))), ".")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets of spots.

    The smaller set's share of the larger bounds it from above; pairs bounded below
    ``least`` are not compared and count as 0.
    """
    low, high = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(high == 0, 1.0).when((low == 0) | (low < high * least), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def next_in_order(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Window]:
    """Rows cut into ranges of a numeric key, and the window that steps through them.

    Within the window, ``lead`` gives the row next in descending order, and the first
    row after the last.  Each range ends with a copy of the next one's first row, marked
    by ``__guest``, so no range has to see another.  Null keys come last; equal keys
    follow a hash of the text.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    place = F.when(F.col(key).isNull(), n + 1).otherwise(F.size(F.filter(cuts, lambda c: c >= F.col(key))))
    rows = docs.withColumns({"__range": place, "__tie": F.xxhash64("text"), "__guest": F.lit(0)})

    # One row per range, so at most as many as partitions.
    heads = sorted(rows.groupBy("__range").agg(F.max(key)).collect())
    hosts = [(r, k, heads[i - 1][0]) for i, (r, k) in enumerate(heads)]
    hosts = docs.sparkSession.createDataFrame(hosts, f"r int, k {dict(docs.dtypes)[key]}, host int")
    ties = Window.partitionBy("__range").orderBy("__tie")
    guests = (rows.join(F.broadcast(hosts), (F.col("__range") == F.col("r")) & F.col(key).eqNullSafe(F.col("k")))
              .withColumn("__first", F.row_number().over(ties)).where("__first = 1")
              .withColumns({"__range": F.col("host"), "__guest": F.lit(1)}).drop("r", "k", "host", "__first"))
    order = Window.partitionBy("__range").orderBy("__guest", F.col(key).desc_nulls_last(), "__tie")
    return rows.unionByName(guests), order


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its second half replaced by the beginning of the next
    document's.  ``docs`` needs ``doc_id`` and ``text``.
    """
    rows, order = next_in_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = add_spots(rows.withColumn("next", F.lead("text").over(order)), "text", "spots")
    rows = rows.withColumn("next_spots", F.lead("spots").over(order)).where("__guest = 0")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - floor(n_chars / 2) as int))"), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    rows = add_spots(rows, "edited", "edited_spots")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
