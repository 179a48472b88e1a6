"""Near-duplicate documents by order MinHash, verified by banded alignment.

Documents are compared as sequences of five-word shingles.  Two documents are
near-duplicates when the shingles that they share in the same order are at
least 80 % of all their shingles (shared over union, repeats counted).

Each sketch entry samples the two smallest hashes among a document's shingles,
where the second occurrence of a shingle counts as another one, and keeps them
in text order.  Equal entries make documents candidates; two documents at the
limit share one of the eight entries with a chance above 99.9 %.
"""

from __future__ import annotations

import sys
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.words import label_repeats, mix, row_slices, shingle_hashes, word_hashes
from barlake.session import cut_lineage, with_row_keys
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = 8
#: Shingles compared in one task; a larger bucket is compared block against block.
BLOCK_SHINGLES = 150_000
_TOP = np.uint64(2**64 - 1)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of `documents`: the id, `class_id` (the smallest id
    that near-duplicates connect it with, itself included) and `kept` (whether
    it is that smallest one).  Texts without a word, null ones included, are
    duplicates of nothing.  Rows that share an id count as one document.  A row
    without an id keeps a null class and stays.

    Texts with equal words collapse to one representative before anything is
    compared, so copies never multiply work.  Only texts that share a sketch
    entry are read again, and a task returns its groups, not its pairs.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(docs.mapInArrow(
        _sketch_batches, "id long, size long, d1 long, d2 long, entries array<long>"))
    worded = sketches.where("size > 0 AND id IS NOT NULL")
    copies = worded.groupBy("d1", "d2").agg(F.min("id").alias("low"))
    members = cut_lineage(worded.join(copies, ["d1", "d2"])
                          .select("id", "low", "size",
                                  F.when(F.col("id") == F.col("low"), F.col("entries")).alias("entries")))

    entries = (members.where("entries IS NOT NULL")
               .select("id", "size", F.explode("entries").alias("entry")).distinct())
    # Entries often hold the same documents; one of them is enough.
    buckets = (entries.groupBy("entry")
               .agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("id").alias("first"),
                    F.max("id").alias("last"), F.bit_xor(F.xxhash64("id")).alias("all"))
               .where("n > 1").groupBy("n", "total", "first", "last", "all")
               .agg(F.min("entry").alias("entry"))
               .select("entry", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", "entry"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    compared = (entries.join(buckets, "entry").withColumn("own", own)
                .select("id", "entry", "own", F.explode(others).alias("other"))
                .select("id", "entry", F.least("own", "other").alias("i"),
                        F.greatest("own", "other").alias("j")))
    links = (compared.join(docs, "id")
             .groupBy("entry", "i", "j").applyInArrow(_link_group, "a long, b long"))
    classes = connected_components(links.unionByName(
        members.select(F.col("id").alias("a"), F.col("low").alias("b"))))
    return (sketches.select("id").join(classes, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("class_id"),
                    F.col("component").isNull().alias("kept")))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """`documents` with one row of each group of near-duplicates: one with the smallest id.

    Every row counts by itself, also where rows share an id; those without one
    stay only if their whole group has none.
    """
    rows = with_row_keys(documents, "__row")
    classes = cut_lineage(near_duplicates(rows, "__row", text_col))
    several = classes.where("NOT kept").select("class_id").distinct()
    grouped = (classes.join(several, "class_id")
               .join(rows.select("__row", F.col(id_col).alias("__id")), "__row")
               .select("class_id", "__row", F.struct(F.isnull("__id"), "__id", "__row").alias("rank")))
    first = grouped.groupBy("class_id").agg(F.min("rank")["__row"].alias("first"))
    gone = grouped.join(first, "class_id").where("__row != first").select("__row")
    return rows.join(gone, "__row", "left_anti").select(documents.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all `documents` of a table folder."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))


def sketch(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sketch entries of each row, from its labelled shingles; every row has one at least."""
    starts = np.cumsum(counts) - counts
    several = counts > 1
    out = np.empty((len(counts), ENTRIES), np.uint64)
    for k in range(ENTRIES):
        ranks = mix(shingles ^ np.uint64(0x5851F42D4C957F2D * (k + 1) % 2**64))
        first = _lowest(ranks, starts, counts)
        ranks[first] = _TOP
        second = np.where(several, _lowest(ranks, starts, counts), first)
        early, late = np.minimum(first, second), np.maximum(first, second)
        out[:, k] = mix(mix(shingles[early] + np.uint64(k)) + shingles[late])
    return out


def _lowest(ranks: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The index of the lowest rank of each row; the first one of equals."""
    hits = np.flatnonzero(ranks == np.repeat(np.minimum.reduceat(ranks, starts), counts))
    return hits[np.searchsorted(hits, starts)]


def _sketch_batches(batches):
    for batch in batches:
        for start, end in row_slices(batch["text"]):
            part = batch.slice(start, end - start)
            words, counts = word_hashes(part["text"])
            raw, sizes = shingle_hashes(words, counts)
            rows = np.flatnonzero(sizes)
            entries = np.zeros((len(sizes), ENTRIES), np.uint64)
            digests = np.zeros((2, len(sizes)), np.uint64)
            if len(rows):
                shingles = label_repeats(raw, sizes)
                starts = (np.cumsum(sizes) - sizes)[rows]
                entries[rows] = sketch(shingles, sizes[rows])
                place = np.arange(len(raw)) - np.repeat(starts, sizes[rows])
                for k in range(2):
                    seen = mix(raw + (place.astype(np.uint64) * np.uint64(2) + np.uint64(k))
                               * np.uint64(0x9E3779B97F4A7C15))
                    digests[k, rows] = np.add.reduceat(seen, starts)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * ENTRIES
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sizes.astype(np.int64)),
                 pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                 pa.ListArray.from_arrays(offsets, entries.ravel().view(np.int64))],
                names=["id", "size", "d1", "d2", "entries"])


def _link_group(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    words, counts = word_hashes(table["text"].combine_chunks())
    raw, sizes = shingle_hashes(words, counts)
    groups = link_documents(label_repeats(raw, sizes), sizes)
    away = np.flatnonzero(groups != np.arange(len(groups)))
    return pa.table({"a": ids[away], "b": ids[groups[away]]})


def link_documents(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row, a row that stands for all that near-duplicates connect it with.

    Every row reached is compared with all rows not reached yet, so the groups
    are those of a comparison of all pairs.
    """
    group = np.arange(len(sizes))
    order = np.argsort(sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = group
    # Only shingles of several rows can match; number them from 0.
    row = np.repeat(group, sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    _, code, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[code] > 1)
    shared = shared[np.argsort(rank[row[shared]], kind="stable")]
    every = (code[shared], row[shared], place[shared].astype(np.int32))
    bounds = np.searchsorted(rank[every[1]], np.arange(len(sizes) + 1))
    where = np.full(len(times), -1, np.int32)

    code, row, place = every
    left = np.ones(len(sizes), bool)
    for root in order[::-1]:
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            own = reached.pop()
            keep = left[row]
            if not keep.all():
                code, row, place = code[keep], row[keep], place[keep]
            if not len(code):
                break
            mine = slice(bounds[rank[own]], bounds[rank[own] + 1])
            where[every[0][mine]] = every[2][mine]
            found = _similar(int(sizes[own]), where, code, row, place, sizes)
            where[every[0][mine]] = -1
            left[found] = False
            group[found] = root
            reached.extend(found)
    return group


def _similar(size: int, where: np.ndarray, code: np.ndarray, row: np.ndarray,
             place: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Rows whose alignment with a text of `size` shingles, placed at `where`, is close enough."""
    at = where[code]
    hit = np.flatnonzero(at >= 0)
    if not len(hit):
        return []
    owner = row[hit]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    last = np.append(first[1:], len(hit))
    rows = owner[first]
    total = size + sizes[rows]
    # shared / (total - shared) >= 0.8, in whole numbers
    near = np.flatnonzero((last - first) * 9 >= total * 4)
    return [int(rows[k]) for k in near
            if aligned(at[hit[first[k]:last[k]]], place[hit[first[k]:last[k]]],
                       int(total[k])) * 9 >= total[k] * 4]


def aligned(ours: np.ndarray, theirs: np.ndarray, total: int) -> int:
    """The most shared shingles that keep their order and stay within the band.

    Takes the places of each shared shingle in both texts, in the order of the
    second.  Similar texts leave at most a ninth of `total` shingles unshared,
    so none of their pairs lies further than that from the diagonal.
    """
    ours = ours[np.abs(ours - theirs) <= total // 9 + 1]
    if np.all(ours[1:] > ours[:-1]):
        return len(ours)
    tails: list[int] = []
    for at in ours.tolist():
        k = bisect_left(tails, at)
        tails[k:k + 1] = [at]
    return len(tails)
