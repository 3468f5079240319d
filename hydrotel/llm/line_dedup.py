"""Removes lines that many documents share, such as navigation and legal boilerplate.

Lines are compared by a hash of their stripped, ASCII lower-cased text.  The
hashes are range-partitioned and sorted by document and position, so that one
pass over the sorted rows marks where each document first has a line.  What
travels back to the documents is a compressed bitmap of the lines to keep, never
text.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hydrotel.session import ensure_checkpoint_dir

#: Each hash is spread over so many slices of documents, so that no task gets all rows of a common line.
SLICES = 64
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text cut at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.trim(line, F.lit(_BLANKS))
    # lower() changes letters beyond ASCII too, but is much faster where there are none.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """doc_id, text_hash and keep for every document that loses lines.

    A line is lost when at least `min_docs` documents have its key; lines without a
    key, being blank, always stay.  With `keep_first`, the first document (by id,
    then text hash) keeps its first such line.  `keep` maps a group of 64 lines to
    a bit for each, 1 for lines that stay; groups without a loss are left out.
    Every row counts as a document, rows with equal id and text as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = F.transform(lines_of(F.col("text")), lambda line: F.struct(
        F.xxhash64(line_key(line)).alias("hash"), (F.trim(line, F.lit(_BLANKS)) != "").alias("filled")))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(keys).alias("at", "line"))
             .where("line.filled").select("line.hash", "doc_id", "text_hash", "at").checkpoint())
    ranged = (lines.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLICES)))
              .repartitionByRange("hash", "slice"))
    in_order = Window.partitionBy("hash", "slice").orderBy("doc_id", "text_hash", "at")
    place = F.struct("doc_id", "text_hash", "at")
    document = F.struct("doc_id", "text_hash")
    first_in_document = ~document.eqNullSafe(F.lag(document).over(in_order))
    common = (ranged.withColumn("first", first_in_document).where("first")
              .groupBy("hash", "slice").agg(F.count("*").alias("docs"), F.min(place).alias("place"))
              .groupBy("hash").agg(F.sum("docs").alias("docs"), F.min("place").alias("place"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    lost = lines.join(common, "hash")
    if keep_first:
        lost = lost.where(~place.eqNullSafe(F.col("place")))
    bit = F.expr("shiftleft(1L, at % 64)")
    return (lost.groupBy("doc_id", "text_hash", F.expr("at div 64").cast("int").alias("group"))
            .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("group", "bits"))).alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, count: str | None = None) -> DataFrame:
    """The documents with all their columns and `text` without the lines that `bitmaps` drops.

    Documents without a bitmap are returned as they are.  `count` names a column to
    add with the number of dropped lines.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = whole.join(bitmaps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    kept = F.expr("""filter(split(doc.text, '\\n', -1),
        (line, at) -> coalesce(shiftright(element_at(keep, cast(at div 64 as int)), at % 64) & 1, 1) = 1)""")
    text = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    lost = F.aggregate(F.map_values("keep"), F.lit(0), lambda n, bits: n + 64 - F.bit_count(bits))
    return joined.select(*[text.alias(n) if n == "text" else F.col("doc")[n].alias(n) for n in docs.columns],
                         *([F.coalesce(lost, F.lit(0)).alias(count)] if count else []))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """The documents, with all their columns, without lines that at least `min_docs` documents have."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_docs, keep_first))
