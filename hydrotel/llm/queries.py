"""One function per corpus job, `(spark, folder) -> DataFrame`, over a folder of Parquet tables.

Each applies an operator to a whole table and adds digests of what the operator
returns, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import byte_bpe, decontamination, language_id, licenses, line_dedup, near_duplicates as near_dup, quality, repeated_passages as passages, secrets, sharding, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of at least 50 words of another document."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of the training.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out).select("text", "lang"))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are linked by near-equal texts."""
    return near_dup.near_duplicate_classes(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by kind, with digests of their spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    spans = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", _sha256(spans(base)).alias("base_sha256"),
                        spans(F.col("found")).alias("spans"), F.transform("found", lambda s: s["cost"]).alias("guess_costs"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted faults and the classifier's verdict for every document."""
    docs = _table(spark, folder, "documents")
    return quality.assess_quality(docs, quality.train_quality_model(docs, _table(spark, folder, "labels")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in tokens and back, with digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                         _sha256(byte_bpe.decode_ids(tokens["ids"], ranks, spark)).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    joined = lambda name: F.array_join(name, ",").alias(name)
    return licenses.scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels"), joined("labels"), "score", "notices")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least 10 documents share, as a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    before = docs.select("doc_id", "text", F.size(line_dedup.lines_of(F.col("text"))).alias("n_lines"))
    return line_dedup.apply_bitmaps(before, line_dedup.keep_bitmaps(docs), count="n_dropped").select(
        "doc_id", F.col("n_lines").cast("bigint"), F.col("n_dropped").cast("bigint"),
        _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items these are."""
    found = decontamination.mark_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(items).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards with equal numbers of documents, in random order."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the first principal components, each with variance 1."""
    vectors = whitening.whole_steps(_table(spark, folder, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
