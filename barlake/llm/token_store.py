"""Token ids on disk: blocks of separately compressed documents with an offset index.

A store is a folder of two Parquet tables.  `blocks` holds runs of documents in
id order: the written part, the ids before the block in it (`start`) and in the
block (`n_ids`), `first_id` and `last_id`, the hash of the dictionary, `index` (id,
byte offset and number of ids of each document) and `frames`, the documents'
compressed ids back to back.  `dictionary` holds the shared compression
dictionary and its hash.  One document is read by finding its block through
the Parquet statistics and decompressing its own frame.
"""

from __future__ import annotations

import hashlib
import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.best_fit_packing import END_ID, default_tokenizer
from barlake.llm.sampling import hashed_sample
from barlake.llm.token_ids import TextEncoder, ship_tokenizer, worker_encoder
from barlake.llm.words import row_slices
from barlake.session import new_work_dir
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About so many documents train the dictionary, chosen by a hash of their id,
#: each with so many characters.  All documents are stored whole.
SAMPLE_DOCUMENTS = 500
SAMPLE_CHARS = 10_000
DICTIONARY_BYTES = 64 << 10
BLOCK_TEXT_BYTES = 4 << 20
_INDEX = "array<struct<id: bigint, at: bigint, n: bigint>>"


def write_store(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, each followed by `end_id`, in ascending id order.

    A null text is empty.  Rows without an id come first; rows that share an id
    are all stored, next to each other.
    """
    import zstandard

    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = [r.text for r in hashed_sample(docs, "id", SAMPLE_DOCUMENTS)
              .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()]
    dictionary = _train(sample, TextEncoder(tokenizer), end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, bytes binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    name = ship_tokenizer(spark, tokenizer)
    shared = spark.sparkContext.broadcast(dictionary)

    def pack(batches):
        encoder, part, start = worker_encoder(name), TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for batch in batches:
            for begin, end in row_slices(batch["text"], BLOCK_TEXT_BYTES):
                ids, sizes = encoder.encode(batch["text"].slice(begin, end - begin), end_id)
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                upto = 4 * np.cumsum(sizes)
                frames = [packer.compress(data[b:e]) for b, e in
                          zip((upto - 4 * sizes).tolist(), upto.tolist())]
                own = batch["id"].slice(begin, end - begin)
                at = np.cumsum([0, *map(len, frames)])[:-1]
                index = pa.StructArray.from_arrays(
                    [own, pa.array(at), pa.array(sizes)], names=["id", "at", "n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([start]), pa.array([len(ids)]),
                     (own.drop_null() if own[-1].is_valid else own)[:1], own[-1:], pa.array([digest]),
                     pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), index),
                     pa.array([b"".join(frames)], pa.binary())],
                    names=["part", "start", "n_ids", "first_id", "last_id", "dictionary", "index",
                           "frames"])
                start += len(ids)

    (docs.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(pack, f"part long, start long, n_ids long, first_id long, last_id long, dictionary string, index {_INDEX}, frames binary")
     .write.parquet(f"{path}/blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: `id`, `start` (ids of all documents before it) and `ids` (binary)."""
    return _decoded(spark, path, "id long, start long, ids binary",
                    lambda data: pa.array(data, pa.binary()))


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The `ids` of one document, from its own frame."""
    blocks = spark.read.parquet(f"{path}/blocks").where(
        (F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    dictionary = _dictionary(spark, path)
    entries = blocks.select(F.posexplode("index"), "frames", F.size("index").alias("size"), "index")
    frame = (entries.where(F.col("col.id") == doc_id)
             .select(F.expr("substring(frames, int(col.at) + 1, int(if(pos + 1 < size, "
                            "index[least(pos + 1, size - 1)].at, length(frames)) - col.at))").alias("frame")))

    def unpack(batches):
        opener = _opener(dictionary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([opener.decompress(x.as_py()) for x in batch["frame"]], pa.binary())], names=["ids"])

    return frame.mapInArrow(unpack, "ids binary")


def store_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all `documents` of a table folder to a new store, and describe what it reads back.

    Returns per document: `doc_id`, `start` (ids of all documents before it),
    `n_tokens` (with the end id) and `ids_crc32` (of its little-endian ids).
    """
    path = new_work_dir(spark, "token-store")
    write_store(spark.read.parquet(table_path(folder, "documents")), path,
                tokenizer or default_tokenizer())
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long",
                    lambda data: pa.array([crc32(x) for x in data], pa.int64()))


def _decoded(spark: SparkSession, path: str, schema: str, value) -> DataFrame:
    """Decompress every block; `value` makes the last column from the documents' raw ids."""
    blocks = spark.read.parquet(f"{path}/blocks")
    # Parts hold ascending ranges of ids and know their own running count; what
    # lies before a part takes one row per part, however many documents it has.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    dictionary = _dictionary(spark, path)
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def decode(batches):
        opener = _opener(dictionary)
        for batch in batches:
            for k in range(len(batch)):
                index = batch["index"][k].values
                at, n = (index.field(f).to_numpy() for f in ("at", "n"))
                frames = memoryview(batch["frames"][k].as_buffer())
                data = [opener.decompress(frames[b:e]) for b, e in
                        zip(at.tolist(), [*at[1:].tolist(), len(frames)])]
                columns = [index.field("id"), pa.array(batch["start"][k].as_py() + np.cumsum(n) - n)]
                columns += [pa.array(n)] * ("n_tokens" in names) + [value(data)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return (blocks.join(F.broadcast(parts), "part")
            .select("index", "frames", (F.col("start") + F.col("before")).alias("start"))
            .mapInArrow(decode, schema))


def _train(texts: list[str], encoder: TextEncoder, end_id: int) -> bytes:
    """A compression dictionary for ids in binary form; empty if the texts give too little."""
    import zstandard

    ids, sizes = encoder.encode(pa.array(texts, pa.string()), end_id)
    ends = 4 * np.cumsum(sizes)
    data = ids.astype("<u4", copy=False).tobytes()
    samples = [data[e - 4 * n:e] for e, n in zip(ends.tolist(), sizes.tolist())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().bytes)


def _opener(dictionary: bytes):
    import zstandard
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
