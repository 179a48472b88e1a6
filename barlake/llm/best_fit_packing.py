"""Pack tokenised documents into sequences of fixed capacity, best fit first.

The plan is made on the histogram of lengths, not on documents: a sequence's
free space is known from the lengths in it, and documents of one length are
interchangeable.  Documents then take the planned slots by their rank within
their length.
"""

from __future__ import annotations

import os
import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.token_ids import ship_tokenizer, worker_encoder
from barlake.llm.words import row_slices
from barlake.session import cut_lineage
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
END_ID = 1


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Place every document's token ids in sequences of at most `capacity` ids.

    A document is its text's ids and then `end_id`; a null text is empty.  Only
    longer documents are cut, into pieces of `capacity` and a rest.  Returns one
    row per piece: the id, `piece` (from 0), `start` (ids of the document before
    it), `length`, `ids_crc32` (of the ids as little-endian 32-bit integers),
    `sequence_id` and `offset` (the piece's place in the sequence); pieces fill
    their sequence from 0 without gaps.  `with_ids` adds the ids themselves, in
    that binary form, for writing the sequences.  Rows that repeat an id are
    packed one by one.

    Only the histogram, with at most `capacity` rows, reaches the driver; the
    plan sent back is bounded by the capacity too, whatever the number of
    documents.
    """
    spark = documents.sparkSession
    pieces = cut_lineage(_pieces(documents, ship_tokenizer(spark, tokenizer), capacity, end_id,
                                 id_col, text_col, with_ids))
    # A rank within each length without gathering a length in one task: a count
    # within each task, after the counts of the tasks before it.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in
                 counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_slots(histogram, capacity))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    kept = ["doc", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def take_slots(batches):
        firsts, sequences, offsets = plan.value
        for batch in batches:
            lengths, ranks = (batch[name].to_numpy() for name in ("length", "rank"))
            at = np.searchsorted(firsts, _slot_key(lengths, ranks), "right") - 1
            sequence = sequences[at] + ranks - (firsts[at] & _RANK_MASK)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sequence), pa.array(offsets[at])],
                names=[*kept, "sequence_id", "offset"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in ranked.select(kept).schema]
    return ranked.select(*kept, "rank").mapInArrow(
        take_slots, ", ".join([*fields, "sequence_id long", "offset long"])
    ).withColumnRenamed("doc", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All `documents` of a table folder, packed with the vocabulary in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")),
                          tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_RANK_BITS = 44
_RANK_MASK = (1 << _RANK_BITS) - 1


def _slot_key(length, rank):
    return (length << _RANK_BITS) | rank


def plan_slots(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign runs of equal lengths to runs of sequences with equal free space.

    Longest lengths go first, each into the sequences with the least free space
    that holds them, else into new ones.  Returns for each run, in the order of
    (length, first rank): that pair as one number, the first sequence and the
    offset in all of the run's sequences.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = min((s for s in free if s >= length), default=None)
            if space is None:
                space, first, n = capacity, sequences, left
                sequences += n
            else:
                first, n = free[space].pop()
                if n > left:
                    free[space].append((first + left, n - left))
                    n = left
                if not free[space]:
                    del free[space]
            runs.append((_slot_key(length, rank), first, capacity - space))
            if space > length:
                free.setdefault(space - length, []).append((first, n))
            rank, left = rank + n, left - n
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()


def _pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int,
            id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    def cut(batches):
        encoder = worker_encoder(tokenizer)
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for begin, end in row_slices(batch["text"], 8 << 20):
                ids, sizes = encoder.encode(batch["text"].slice(begin, end - begin), end_id)
                ids = ids.astype("<u4", copy=False)
                parts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = np.cumsum(length)
                data = memoryview(ids).cast("B")
                raw = [data[4 * (e - n):4 * e] for e, n in zip(at.tolist(), length.tolist())]
                # The place among the task's pieces of the same length.
                order = np.argsort(length, kind="stable")
                _, first, many = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - np.repeat(first, many)
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(begin, end - begin).take(pa.array(row)),
                     pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.array([crc32(x) for x in raw], pa.int64()), pa.array(nth)]
                    + [pa.array([bytes(x) for x in raw], pa.binary())] * with_ids,
                    names=["doc", "piece", "start", "length", "ids_crc32", "nth"] + ["ids"] * with_ids)

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"doc {kind}, piece int, start long, length long, ids_crc32 long, nth long"
                        + ", ids binary" * with_ids)
            .withColumn("task", F.spark_partition_id()))
