"""Token ids of a corpus in directly addressable files.

Ids are written with a variable number of eight-bit chunks.  The lowest chunk
of every token makes up the first level; a bitmap marks the tokens that have
more, their next chunks make up the second level, and so on.  A rank directory
holds the number of marks before each stretch of 512 tokens, so the place of
any token's next chunk follows from one count within a stretch: any token can
be read by itself, without decoding those before it.

The store is a Parquet table in document order.  Each row is a segment with
the levels of whole documents, written by Spark's own committed writer, so a
lost executor leaves neither gaps nor copies.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.pretokens import LATIN_END, PieceEncoder, byte_symbols
from meterflow.llm.staging import read_table
from meterflow.session import scratch_path

END_OF_TEXT = 0
#: A segment is closed once it has so many tokens; it always holds whole documents.
SEGMENT_TOKENS = 1 << 18
STRETCH = 512

_LEVEL = "struct<chunks:binary,marks:binary,ranks:binary>"
SEGMENT = f"part int, segment int, doc_ids array<long>, starts array<long>, levels array<{_LEVEL}>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of token ids (not negative), lowest chunk first."""
    levels = []
    left = ids.astype(np.uint32)
    while len(left) or not levels:
        more = left > 0xFF
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), STRETCH)))]) if len(more) else [0]
        levels.append(
            {
                "chunks": left.astype(np.uint8).tobytes(),
                "marks": np.packbits(more, bitorder="little").tobytes(),
                "ranks": np.asarray(ranks, np.uint32).tobytes(),
            }
        )
        left = left[more] >> np.uint32(8)
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All token ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["marks"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One token of a segment, read from one chunk of each of its levels."""
    token = 0
    for shift, level in enumerate(levels):
        token |= level["chunks"][position] << 8 * shift
        marks = level["marks"]
        if not marks[position >> 3] >> (position & 7) & 1:
            break
        stretch = position // STRETCH
        before = int(np.frombuffer(level["ranks"], np.uint32, 1, 4 * stretch)[0])
        own = int.from_bytes(marks[stretch * STRETCH >> 3 : (position >> 3) + 1], "little")
        position = before + (own & (1 << position - stretch * STRETCH) - 1).bit_count()
    return token


@functools.cache
def _encoder(file: bytes) -> PieceEncoder:
    tokenizer = Tokenizer.from_buffer(file)
    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    model = tokenizer.model

    symbols = byte_symbols()

    def encode(piece: str) -> list[int]:
        # A single word goes straight to the merges; anything else may be cut once more.
        if piece.removeprefix(" ").isalpha() and max(piece) < LATIN_END:
            return [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(symbols))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return PieceEncoder(encode, specials)


def _segments(file: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        part, number, doc_ids, ids, total = 0, 0, [], [], 0
        for batch in batches:
            part, names = batch["part"][0].as_py(), iter(batch["doc_id"].to_pylist())
            for found, counts in encoder.batches(batch["text"]):
                for own in np.split(found, np.cumsum(counts)[:-1]):
                    doc_ids.append(next(names))
                    ids.append(np.append(own, np.int32(END_OF_TEXT)))
                    total += len(ids[-1])
                    if total >= SEGMENT_TOKENS:
                        yield _segment(part, number, doc_ids, ids)
                        number, doc_ids, ids, total = number + 1, [], [], 0
        if doc_ids:
            yield _segment(part, number, doc_ids, ids)

    return write


def _segment(part: int, number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    level = pa.struct([(name, pa.binary()) for name in ("chunks", "marks", "ranks")])
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "segment": pa.array([number], pa.int32()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "starts": pa.array([starts], pa.list_(pa.int64())),
            "levels": pa.array([pack(np.concatenate(ids))], pa.list_(level)),
        }
    )


def write_token_store(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write the store to ``path``.

    Ids follow each other in ascending order of ``doc_id``, each document's
    closed by id 0; a null or empty text has that id only.  Other columns are
    ignored, and an empty table gives an empty store.
    """
    with open(tokenizer_file, "rb") as f:
        write = _segments(f.read())
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    ordered.mapInArrow(write, SEGMENT).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, starts = unpack(row["levels"]), np.array(row["starts"])
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts[:-1] + row["offset"],
                    "n_tokens": np.diff(starts),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def read_document_spans(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place, length and checksum, from the files.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` its
    own with the closing id, and ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit integers.
    """
    store = spark.read.schema(SEGMENT).parquet(path)
    # The number of segments of a part and of parts is small beside the tokens;
    # sums over parts first keep the running total short.
    sizes = store.select("part", "segment", F.element_at("starts", -1).alias("tokens"))
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("tokens")
    offsets = sizes.withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
    offsets = offsets.select("part", "segment", (F.col("before") + F.col("within")).alias("offset"))
    return store.join(offsets, ["part", "segment"]).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_document_spans(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus to a token store and list its documents from there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), path)
    return read_document_spans(spark, path)
