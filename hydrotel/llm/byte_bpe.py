"""Byte-level BPE over a whole corpus, encoding each distinct word only once.

Texts are cut into blocks.  A block keeps its distinct pre-tokens ("words") apart
from their places in the texts.  The words are shuffled by hash, so that equal
words of all blocks meet and are encoded once; their ids go back to each block,
which puts them in the words' places.  Decoding looks ids up in the token-byte table.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .words import release_memory, slice_ranges

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of about so many bytes make a block.
BLOCK_BYTES = 8 << 20
#: About so many words are put in their places, and so many tokens decoded, at once.
PLACED_WORDS = DECODED_TOKENS = 1 << 18
#: Stands between words; no UTF-8 text holds this byte.
_BETWEEN = b"\xff"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens with their ids, from a file with a base64 token and its id on each line."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line[0].split() for line in lines if line[0])}


def _pack(numbers: np.ndarray) -> bytes:
    """Compresses int32 numbers, the low bytes of all first."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


_BLOCK = "doc_ids array<bigint>, sizes binary, places binary, words array<binary>"


def _block(texts: pa.Array, doc_ids: pa.Array, split: regex.Pattern, buckets: int) -> dict:
    """Distinct words in one packed list per bucket; texts as numbers of words, counted over all buckets."""
    pieces = [pa.array(split.findall(text) if text else [], pa.string()) for text in texts.to_pylist()]
    coded = pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
    number, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary()).to_pylist()
    bucket = np.fromiter((zlib.crc32(word) for word in words), np.uint32, len(words)) % np.uint32(buckets)
    # Frequent words get the lowest numbers of their bucket, which packs well.
    order = np.lexsort((-np.bincount(number, minlength=len(words)), bucket))
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return {"doc_ids": doc_ids.to_pylist(), "sizes": _pack(np.fromiter(map(len, pieces), np.int32, len(pieces))),
            "places": _pack(place[number]),
            "words": [zstandard.compress(_BETWEEN.join(words[i] for i in order[a:b]), 3) if b > a else None
                      for a, b in zip(bounds, bounds[1:])]}


def _split_blocks(docs: DataFrame, pattern: str, buckets: int) -> DataFrame:
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("places", pa.binary()),
                        ("words", pa.list_(pa.binary()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = regex.compile(pattern)
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for a, b in slice_ranges(texts.cast(pa.binary()), BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist(
                    [_block(texts.slice(a, b - a), doc_ids.slice(a, b - a), compiled, buckets)], schema)
                release_memory()
            del batch, texts, doc_ids
            release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(split, _BLOCK)


def _word_encoder(ranks: dict[bytes, int], pattern: str):
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """doc_id and ids of every row: the whole text in tokens, as encoding it at once would give.

    A null or empty text has no tokens; repeated rows give repeated results.  The
    vocabulary travels to the executors as a broadcast, its size being fixed.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    # Both uses below read all columns, so that they share one shuffle: texts are split once, and places are stored once.
    blocks = _split_blocks(docs, pattern, buckets).withColumn("block", F.monotonically_increasing_id()).repartition("block")

    def encode(table: pa.Table) -> pa.Table:
        release_memory()
        encoder, known, results = _word_encoder(vocabulary.value, pattern), {}, []
        for packed in table.column("words").to_pylist():
            ids = []
            for word in zstandard.decompress(packed).split(_BETWEEN):
                if word not in known:
                    known[word] = encoder.encode_ordinary(word.decode())
                ids.append(known[word])
            results.append({"lengths": _pack(np.fromiter(map(len, ids), np.int32, len(ids))),
                            "ids": _pack(np.fromiter(chain.from_iterable(ids), np.int32))})
        packed = pa.Table.from_pylist(results, pa.schema([("lengths", pa.binary()), ("ids", pa.binary())]))
        return table.select(["block", "bucket"]).append_column("lengths", packed["lengths"]).append_column("ids", packed["ids"])

    encoded = (blocks.mapInArrow(_words_by_bucket, "block bigint, bucket int, words binary")
               .groupBy("bucket").applyInArrow(encode, "block bigint, bucket int, lengths binary, ids binary"))
    return (blocks.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_place_ids, "doc_id bigint, ids array<int>"))


def _words_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each bucket in which a block has words."""
    for batch in batches:
        words = batch.column("words")
        buckets = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        rows = pa.RecordBatch.from_arrays(
            [batch.column("block").take(pc.list_parent_indices(words)),
             pa.array(np.concatenate([np.zeros(0, np.int32), *map(np.arange, buckets)]), pa.int32()), words.flatten()],
            ["block", "bucket", "words"])
        yield rows.filter(rows.column("words").is_valid())


def _place_ids(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Puts the ids of a block's words in the words' places, some texts at a time."""
    release_memory()
    block, words = blocks.to_pylist()[0], words.sort_by("bucket")
    none = np.zeros(0, np.int32)
    lengths = np.concatenate([none, *map(_unpack, words["lengths"].to_pylist())])
    ids = np.concatenate([none, *map(_unpack, words["ids"].to_pylist())])
    starts, places = np.cumsum(lengths) - lengths, _unpack(block["places"])
    first = np.concatenate([[0], np.cumsum(_unpack(block["sizes"]), dtype=np.int64)])
    cuts = np.searchsorted(first, np.arange(0, len(places), PLACED_WORDS), "right") - 1
    cuts = np.unique(np.concatenate([[0], cuts, [len(first) - 1]]))
    parts = []
    for a, b in zip(cuts, cuts[1:]):
        own = places[first[a]:first[b]]
        size = lengths[own]
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        tokens = ids[np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], size)]
        parts.append(pa.ListArray.from_arrays(pa.array(ends[first[a:b + 1] - first[a]], pa.int32()), pa.array(tokens)))
    return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()), "ids": pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()})


def decode_ids(ids: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that an array of ids stands for, by a lookup in the token-byte table; null for null."""
    table = spark.sparkContext.broadcast([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(table.value, pa.binary())
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, DECODED_TOKENS), "right")
            cuts = np.unique(np.concatenate([[0], cuts, [len(batch)]]))
            for a, b in zip(cuts, cuts[1:]):
                yield _decoded(batch.slice(a, b - a), tokens)
            del batch
            release_memory()

    return decode(ids)


def _decoded(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """Looks all ids up at once; their bytes then stand in order, and only the bounds between texts are new."""
    found = tokens.take(ids.flatten())
    counts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset:][counts] if len(found) else np.zeros(len(counts), np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(offsets)), found.buffers()[2] or pa.py_buffer(b"")])
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.binary())) if ids.null_count else texts
