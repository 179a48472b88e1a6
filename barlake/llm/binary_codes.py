"""Near-duplicate embeddings by iterative quantisation.

Learned rotations turn vectors into balanced codes whose Hamming distance
follows the angle.  Short keys cut from such codes place vectors in buckets.
Inside a bucket, signatures of a few bytes tell which vectors have a near
one, and only these are fetched and compared by cosine.  There are as many keys
as it takes for pairs right at the limit to share one, which is measured when
the rotations are learned.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.sampling import hashed_sample
from barlake.session import cut_lineage
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COSINE = 0.95
#: Rotations are learned on about so many vectors, chosen by a hash of their id.
SAMPLE_VECTORS = 20_000
ROUNDS = 30
#: Keys get as many bits as leave about so many vectors to a bucket, or up to twice as many.
BUCKET_VECTORS = 500
MOST_BITS = 16
#: The share of pairs at the limit that may share no key, measured on so many pairs.
MISSED = 0.001
TRIED_PAIRS = 4_000
#: Where so many keys are not enough, keys get fewer bits.
MOST_KEYS = 100
#: Bits of the signature that stands for a vector until its bucket shows a near one; two longs hold them.
SIGNATURE_BITS = 128
#: Vectors compared in one task; a larger bucket is compared block against block.
BLOCK_VECTORS = 2_000


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors with a cosine of `min_cosine` or more, and group what links connect.

    Returns one row per row of `vectors`: the id, `n_links` (other vectors
    linked directly), `component_id` (the smallest id that links reach, itself
    included) and `kept` (whether it is that one).  Vectors that are null, zero
    or empty, or that hold null or non-finite components, link with nothing, and
    so do rows without an id.  Vectors of different lengths never link.  Rows that share an id are
    different vectors whose links add up.

    Equal vectors are compared once.  A pair that shares several keys counts
    in the first alone, which both sides know from their codes, so tasks return
    sums for each vector and never pairs.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v"))
    usable = rows.where(F.expr(
        "id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) "
        "AND abs(x) < double('Infinity')) AND exists(v, x -> x != 0)"))
    distinct = cut_lineage(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    learned = {}
    for size, count in distinct.groupBy(F.size("v")).count().collect():
        bits = min(max(int(np.log2(count / BUCKET_VECTORS)), 0), MOST_BITS)
        if bits:
            sample = hashed_sample(distinct.where(F.size("v") == size), "id", SAMPLE_VECTORS)
            units = _matrix(sample.select("v").toArrow()["v"].combine_chunks())
            learned[size] = (learn_keys(units, bits, min_cosine), *learn_signature(units, min_cosine))
    model = spark.sparkContext.broadcast(learned)

    def encode(batches):
        for batch in batches:
            sizes = batch["v"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys, planes, _ = model.value.get(int(size), (None, None, 0))
                units = _matrix(part["v"])
                codes, marks = binary_codes(units, keys), signatures(units, planes)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("id", "copies", "v")), pa.FixedSizeListArray.from_arrays(
                        pa.array(codes.ravel().astype(np.int32)), codes.shape[1]).cast(pa.list_(pa.int32())),
                     pa.array(marks[:, 0]), pa.array(marks[:, 1])],
                    names=["id", "copies", "v", "code", "low", "high"])

    coded = cut_lineage(distinct.mapInArrow(
        encode, f"id long, copies long, v {kind}, code array<int>, low long, high long"))
    bucket = ["size", "part", "value"]

    def promising(table: pa.Table) -> pa.Table:
        gap = model.value.get(table["size"][0].as_py(), (None, None, 0))[2]
        return _close_signatures(table, gap)

    placed = coded.select("id", "low", "high", F.size("v").alias("size"), F.posexplode("code").alias("part", "value"))
    close = cut_lineage(_in_blocks(placed, bucket).groupBy(*bucket, "i", "j")
                        .applyInArrow(promising, "id long, size int, part int").distinct())
    fetched = (coded.withColumn("size", F.size("v")).join(close, ["id", "size"])
               .select("id", "copies", "v", "code", "size", "part", F.get("code", "part").alias("value")))

    def link(table: pa.Table) -> pa.Table:
        return _link_bucket(table, min_cosine)

    found = cut_lineage(_in_blocks(fetched, bucket).groupBy(*bucket, "i", "j")
                        .applyInArrow(link, "id long, root long, n long"))
    return _described(rows, distinct, found, id_col)


def _in_blocks(placed: DataFrame, bucket: list[str]) -> DataFrame:
    """The rows of buckets with company, once for each pair of blocks (`i`, `j`) that their own block is in."""
    buckets = (placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
               .select(*bucket, F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")))
    return (placed.join(buckets, bucket)
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .drop("blocks", "other"))


def _described(rows: DataFrame, distinct: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = (distinct.join(links, "id", "left").join(groups, "id", "left")
               .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, "v", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
                    "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors as rows; scaled first, so that no square overflows or vanishes."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=1e-300)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def learn_keys(units: np.ndarray, bits: int, min_cosine: float) -> np.ndarray | None:
    """Planes (component, key, bit) whose sides give the keys.

    Keys have `bits` bits, or as many fewer as it takes for `MOST_KEYS` of them
    to find the pairs at the limit; None if even keys of one bit don't.

    Vectors are not centred: that would widen the angles between vectors that
    all lean one way, and near ones would part.
    """
    rng = np.random.default_rng(0)
    some, others = _pairs_at_limit(units, min_cosine, rng)
    for width in range(bits, 0, -1):
        apart = np.ones(len(some), bool)
        planes, keys = np.zeros((units.shape[1], 0)), []
        while len(keys) < MOST_KEYS:
            while planes.shape[1] < width:
                planes = np.hstack([planes, learn_rotation(units, rng)])
            key, planes = planes[:, :width], planes[:, width:]
            keys.append(key)
            apart &= ((some @ key >= 0) != (others @ key >= 0)).any(axis=1)
            if apart.mean() <= MISSED:
                return np.stack(keys, axis=1)
    return None


def learn_signature(units: np.ndarray, min_cosine: float) -> tuple[np.ndarray, int]:
    """Planes (component, bit) of the signature, and the most bits in which pairs at the limit differed."""
    rng = np.random.default_rng(1)
    planes = np.zeros((units.shape[1], 0))
    while planes.shape[1] < SIGNATURE_BITS:
        planes = np.hstack([planes, learn_rotation(units, rng)])
    planes = planes[:, :SIGNATURE_BITS]
    some, others = _pairs_at_limit(units, min_cosine, rng)
    return planes, int(((some @ planes >= 0) != (others @ planes >= 0)).sum(axis=1).max())


def _pairs_at_limit(units: np.ndarray, min_cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Some of the vectors, and for each a made one at exactly `min_cosine` from it."""
    some = units[::-(-len(units) // TRIED_PAIRS)]
    aside = rng.normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return some, min_cosine * some + np.sqrt(max(1 - min_cosine**2, 0)) * aside


def learn_rotation(units: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """From a random start, the projection whose signs lose the least of the vectors."""
    _, axes = np.linalg.eigh(units.T @ units)
    axes = axes[:, ::-1][:, :64]
    projected = units @ axes
    rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ projected)
        rotation = (left @ right).T
    return axes @ rotation


def binary_codes(units: np.ndarray, planes: np.ndarray | None) -> np.ndarray:
    """Each vector's keys as whole numbers; without planes, one key that all share."""
    if planes is None:
        return np.zeros((len(units), 1), np.int64)
    size, keys, bits = planes.shape
    sides = units @ planes.reshape(size, -1) >= 0
    return sides.reshape(len(units), keys, bits) @ (1 << np.arange(bits))


def signatures(units: np.ndarray, planes: np.ndarray | None) -> np.ndarray:
    """Each vector's signature as two longs; without planes, one that all share."""
    if planes is None:
        return np.zeros((len(units), 2), np.int64)
    return np.packbits(units @ planes >= 0, axis=1).view(np.int64)


def _close_signatures(table: pa.Table, gap: int) -> pa.Table:
    """The vectors of a bucket that have another within `gap` bits."""
    own = table["own"].to_numpy()
    low, high = (table[c].to_numpy().view(np.uint64) for c in ("low", "high"))
    apart = table["i"][0].as_py() != table["j"][0].as_py()
    close = np.zeros(len(own), bool)
    for begin in range(0, len(own), 500):
        mine = slice(begin, begin + 500)
        near = (np.bitwise_count(low[mine, None] ^ low) + np.bitwise_count(high[mine, None] ^ high)) <= gap
        near[np.arange(near.shape[0]), np.arange(begin, begin + near.shape[0])] = False
        if apart:
            near &= own[mine, None] != own
        close[mine] = near.any(axis=1)
    return table.select(["id", "size", "part"]).filter(pa.array(close))


def _link_bucket(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links of each vector that this key counts, and a vector that stands for its group."""
    ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "own"))
    units = _matrix(table["v"].combine_chunks())
    codes = table["code"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    part, i, j = (table[c][0].as_py() for c in ("part", "i", "j"))
    n = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    for begin in range(0, len(ids), 500):
        mine = slice(begin, begin + 500)
        near = units[mine] @ units.T >= min_cosine
        near[np.arange(near.shape[0]), np.arange(begin, begin + near.shape[0])] = False
        if i != j:
            near &= own[mine, None] != own
        one, other = np.nonzero(near)
        for earlier in range(part):
            near[one, other] &= codes[begin + one, earlier] != codes[other, earlier]
        n[mine] = near @ copies
        for row in np.flatnonzero(near.any(axis=1)):
            groups = np.unique(np.append(root[near[row]], root[begin + row]))
            if len(groups) > 1:
                root[np.isin(root, groups)] = groups[0]
    linked = np.flatnonzero(n)
    return pa.table({"id": ids[linked], "root": ids[root[linked]], "n": n[linked]})


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all `embeddings` of a table folder."""
    return linked_vectors(spark.read.parquet(table_path(folder, "embeddings")))
