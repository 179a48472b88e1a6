"""Toxicity of documents by a linear classifier over character n-grams.

Each n-gram counts as present or absent, scaled by its naive Bayes log-count
ratio: how much more often toxic training texts hold it than others.  A
logistic regression then weighs the scaled n-grams.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.sampling import hashed_sample
from barlake.llm.words import mix, row_slices
from barlake.session import cut_lineage
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The classifier is fitted on about so many labelled rows, chosen by a hash of their id.
TRAIN_ROWS = 8_000
SIZES = (4, 6)
SLOTS = 1 << 20
#: N-grams of fewer training texts, or as common in either class, say nothing.
LEAST_TEXTS = 5
LEAST_RATIO = 2.5
ROUNDS = 120
HELD_OUT_FOLDS = 5


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers below SLOTS, with the row of each; repeats stay."""
    rows = [(t or "").lower() + "\n" for t in texts.to_pylist()]
    signs = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    slots, owners = [], []
    for size in SIZES:
        n = max(len(signs) - size + 1, 0)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x100000001B3) + signs[k:k + n]
        inside = row[:n] == row[len(row) - n:]
        slots.append((mix(total[inside]) % np.uint64(SLOTS)).astype(np.int32))
        owners.append(row[:n][inside])
    return np.concatenate(slots), np.concatenate(owners)


def _distinct(slots: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.int64) * SLOTS + slots)
    return pairs % SLOTS, pairs // SLOTS


def fit(slots: np.ndarray, rows: np.ndarray, toxic: np.ndarray,
        ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all slots and the bias, by logistic regression.

    Takes the distinct slots of each training text that have a log-count ratio,
    and the ratios of all slots.
    """
    weights = np.zeros(SLOTS, np.float32)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return weights, bias
    used = np.flatnonzero(ratio)
    column, row = np.searchsorted(used, slots), rows
    scaled = ratio[slots]
    w, moment, speed = np.zeros((3, len(used) + 1))
    for step in range(1, ROUNDS + 1):
        margin = np.bincount(row, scaled * w[column], len(toxic)) + w[-1] + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(column, scaled * error[row], len(used)), error.sum())
        slope = slope / len(toxic) + 1e-5 * w
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        w -= 0.02 * moment / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
    weights[used] = ratio[used] * w[:-1]
    return weights, bias + float(w[-1])


def score(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The chance that each text is toxic."""
    slots, rows = ngram_slots(texts)
    heavy = np.flatnonzero(weights[slots])
    slots, rows = _distinct(slots[heavy], rows[heavy])
    margin = np.bincount(rows, weights[slots], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit the classifier on labelled documents outside the held-out fold.

    Labels that are null or not 0 or 1 are left out, and so are rows without an
    id.  About TRAIN_ROWS texts are used; their n-grams are taken and
    counted on the executors, and the driver gets those that tell the classes apart.
    """
    marked = hashed_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1) & ~held_out(F.col("id"))).distinct(),
        "id", TRAIN_ROWS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def take(batches):
        for batch in batches:
            for begin, end in row_slices(batch["text"], 1 << 20):
                slots, rows = _distinct(*ngram_slots(batch["text"].slice(begin, end - begin)))
                ends = np.searchsorted(rows, np.arange(end - begin + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(begin, end - begin),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.astype(np.int32)))],
                    names=["toxic", "slots"])

    features = cut_lineage(
        texts.join(F.broadcast(marked), "id").select("toxic", "text")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(take, "toxic int, slots array<int>"))
    total, bad = features.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    ratio = F.log((F.col("bad") + 1) / (bad + 2)) - F.log((F.col("n") - F.col("bad") + 1) / (total - bad + 2))
    telling = (features.select("toxic", F.explode("slots").alias("slot")).groupBy("slot")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
               .where(F.col("n") >= LEAST_TEXTS).select("slot", ratio.alias("ratio"))
               .where(F.abs("ratio") >= LEAST_RATIO).toArrow())
    ratios = np.zeros(SLOTS)
    ratios[telling["slot"].to_numpy()] = telling["ratio"].to_numpy()
    known = documents.sparkSession.sparkContext.broadcast(ratios != 0)

    def choose(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([x[known.value[x]] for x in batch["slots"].to_numpy(
                    zero_copy_only=False)], pa.list_(pa.int32()))], names=["toxic", "slots"])

    table = features.mapInArrow(choose, "toxic int, slots array<int>").toArrow()
    slots = table["slots"].combine_chunks()
    sizes = np.diff(slots.offsets.to_numpy()) if len(slots) else np.zeros(0, np.int64)
    return fit(slots.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
               table["toxic"].to_numpy(), ratios)


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))


def score_documents(documents: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """`score` (0 to 1) and `predicted` (1 from 0.5 on) of every document, by its text alone.

    Null texts are empty and get the score of a text without known n-grams.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_col].dataType.simpleString()

    def rate(batches):
        for batch in batches:
            for begin, end in row_slices(batch["text"], 2 << 20):
                chance = score(batch["text"].slice(begin, end - begin), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(begin, end - begin), pa.array(chance),
                     pa.array((chance >= 0.5).astype(np.int32))], names=["doc", "score", "predicted"])

    return (documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(rate, f"doc {kind}, score double, predicted int")
            .withColumnRenamed("doc", id_col))


def remove_toxic(documents: DataFrame, model: tuple[np.ndarray, float],
                 text_col: str = "text") -> DataFrame:
    """`documents` without those that the classifier calls toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches):
        for batch in batches:
            texts = batch[text_col]
            chance = [score(texts.slice(b, e - b), *shared.value) for b, e in row_slices(texts, 2 << 20)]
            yield batch.filter(pa.array(np.concatenate([*chance, np.zeros(0)]) < 0.5))

    return documents.mapInArrow(clean, documents.schema)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents` of a table folder, learned from its `labels`."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    model = train(documents, spark.read.parquet(table_path(folder, "labels")))
    return score_documents(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
