"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A set of token files is a Parquet folder.  Each row is one block of whole
documents in ascending id order, readable on its own:

- ``shard``, ``block``: position of the block; shards hold ascending id ranges.
- ``doc_ids``, ``lengths``: the documents of the block and their token counts.
- ``ranked_ids``: the token ids of the block (little-endian uint32), most
  frequent first.  The code below stores positions in this list.
- ``controls``: two bits for each value, four values in a byte, lowest bits
  first: the number of data bytes less one.
- ``data``: one to four little-endian bytes for each value.

Frequent ids take one byte.  Controls lie apart from the data, so a reader
finds all value lengths with one table lookup for every four values.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.text_batches import id_and_text, slices
from barsmith.llm.tokenize_texts import ENCODED_BYTES, END_ID, encoder_for

BLOCK_TOKENS = 1_000_000

BLOCK_SCHEMA = ("shard long, block long, doc_ids array<long>, lengths array<long>, "
                "ranked_ids binary, controls binary, data binary")

# Data bytes of the four values of each control byte.
VALUE_BYTES = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked ids, control bytes and data bytes of one block of token ids."""
    if len(ids) == 0:
        return b"", b"", b""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    values = rank_of[ids]
    extra = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF))
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    codes = codes.reshape(-1, 4)
    controls = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    wide = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = wide[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    return ranked.astype("<u4").tobytes(), controls.astype(np.uint8).tobytes(), data.tobytes()


def unpack_ids(ranked_ids: bytes, controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The token ids that ``pack_ids`` stored."""
    if count == 0:
        return np.zeros(0, np.uint32)
    sizes = VALUE_BYTES[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    raw = np.frombuffer(data, np.uint8)
    values = raw[starts].astype(np.uint32)
    for byte in range(1, int(sizes.max())):
        longer = np.flatnonzero(sizes > byte)
        values[longer] |= raw[starts[longer] + byte].astype(np.uint32) << (8 * byte)
    return np.frombuffer(ranked_ids, "<u4")[values]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID,
                      shards: int | None = None) -> None:
    """Encode whole texts and write them as token files below ``path``, in ascending id order.

    Each document ends in ``end_id``.  Null texts count as empty, so they store
    the end id alone; documents with a null id come first.  Repeated ids are
    stored once per row.  An empty table gives a folder without blocks.  Other
    columns are ignored.  ``shards`` defaults to the session's shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(tokenizer_json) as encoder:
            yield from encoded(encoder, batches)

    def encoded(encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        number, doc_ids, lengths, held = 0, [], [], []

        def block() -> pa.RecordBatch:
            ranked, controls, data = pack_ids(np.concatenate(held))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "block": pa.array([number], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "ranked_ids": pa.array([ranked], pa.binary()),
                "controls": pa.array([controls], pa.binary()),
                "data": pa.array([data], pa.binary())})

        for batch in batches:
            for part in slices(batch, limit=ENCODED_BYTES):
                ids, offsets = encoder.encode(part.column("text"), end_id)
                doc_ids += part.column("doc_id").to_pylist()
                lengths.append(np.diff(offsets))
                held.append(ids)
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    yield block()
                    number, doc_ids, lengths, held = number + 1, [], [], []
        if held:
            yield block()

    (id_and_text(docs, id_col, text_col)
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a set of token files."""
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


def document_checksums(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, from the decoded ids.

    ``start`` counts the tokens of all documents before it.  Only one number per
    shard is summed over the whole set; everything else is added up within shards.
    """
    sized = blocks.withColumn(
        "n", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = (sized.groupBy("shard").agg(F.sum("n").alias("n"))
                    .select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shard_start")))
    block_starts = (
        sized.select("shard", "block", "n")
        .withColumn("block_start", F.coalesce(F.sum("n").over(
            Window.partitionBy("shard").orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(F.broadcast(shard_starts), "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, block, doc_ids, lengths, ranked, controls, data = (
                    batch.column(name)[row] for name in batch.schema.names)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack_ids(ranked.as_py(), controls.as_py(), data.as_py(), int(ends[-1]))
                raw = memoryview(ids.astype("<u4").tobytes())
                checks = [zlib.crc32(raw[4 * (end - n): 4 * end])
                          for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                count = len(lengths)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard.as_py()] * count, pa.int64()),
                    "block": pa.array([block.as_py()] * count, pa.int64()),
                    "doc_id": doc_ids.values,
                    "before": pa.array(ends - lengths), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array(checks, pa.int64())})

    decoded = blocks.mapInArrow(
        decode, "shard long, block long, doc_id long, before long, n_tokens long, ids_crc32 long")
    return (decoded.join(block_starts, ["shard", "block"])
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
