"""Quality of documents: the evidence of a text, weighed by what its site usually has.

A logistic classifier reads each text alone.  Sites and the sections in them
then get posterior rates of good text, by empirical Bayes: few documents leave
a section near its site's rate, and a site near the global one.  A document's
odds are those of its text, moved by the odds of its section.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.toxicity import held_out
from barlake.llm.sampling import hashed_sample
from barlake.llm.words import row_slices, text_bytes
from barlake.session import cut_lineage
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The classifier is fitted on about so many labelled rows, chosen by a hash of their id.
TRAIN_ROWS = 20_000
ROUNDS = 25
PENALTY = 1.0
_CLASSES = [b" \t\r\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:?'\"()-", b"!", b"|",
            b"#$%&*+/<=>@[\\]^_`{}~", b"\n"]
_TABLES = [np.isin(np.arange(256), list(c)) for c in _CLASSES]


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: what share of it each class of characters has, and its lengths."""
    raw, at = text_bytes(texts)
    size = np.diff(at)
    shares = []
    for table in _TABLES:
        upto = np.concatenate([[0], np.cumsum(table[raw])])
        shares.append((upto[at[1:]] - upto[at[:-1]]) / np.maximum(size, 1))
    share = np.stack(shares, axis=1)
    word = np.log((size + 1) / (share[:, 0] * size + 1))
    return np.column_stack([np.sqrt(share), share, np.log1p(size), word, size == 0])


def fit(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps: a weight per feature and the bias, for raw features."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    if not 0 < good.sum() < len(good):
        return w
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x[:, :-1] = (features - middle) / spread
    penalty = np.diag([PENALTY] * (len(w) - 1) + [1e-6])
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty,
                             x.T @ (p - good) + penalty @ w)
    return np.append(w[:-1] / spread, w[-1] - (w[:-1] * middle / spread).sum())


def _log_odds(chance: Column) -> Column:
    inside = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(inside / (1 - inside))


def _shrunk(groups: DataFrame, parent: Column) -> Column:
    """Each group's rate, drawn to its parent's by as much as such groups agree.

    The strength of the pull is fitted by moments: what groups differ by beyond
    chance.  `groups` has `n` documents with `good` expected good ones each.
    """
    told = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent, 2)).alias("apart"),
        F.sum(F.col("n") * parent * (1 - parent)).alias("noise")).first()
    if not told.n:
        return parent
    noise = told.noise / told.n
    beyond = max(told.apart / told.n - noise * told.groups / told.n, noise / 1e6, 1e-12)
    strength = min(max(noise / beyond - 1, 1.0), 1e6)
    return (F.col("good") + strength * parent) / (F.col("n") + strength)


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", site_col: str = "source", section_col: str = "lang",
                  label_col: str = "quality") -> DataFrame:
    """Rate all documents by their text and their site.

    Returns one row per document: the id, `held_out` (never trained on),
    `evidence` (the text alone), `site_rate` and `section_rate` (posterior rates
    of good text), `score` (0 to 1) and `kept` (a score of 0.5 or more).  Null
    sites and sections are groups of their own; null texts are empty.  Labels
    that are null or not 0 or 1 are left out.
    """
    spark = documents.sparkSession
    marked = hashed_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
        .where(F.col("good").isin(0, 1) & ~held_out(F.col("id"))).distinct(),
        "id", TRAIN_ROWS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches):
        for batch in batches:
            for b, e in row_slices(batch["text"]):
                rows = text_features(batch["text"].slice(b, e - b))
                yield pa.RecordBatch.from_arrays(
                    [batch["good"].slice(b, e - b), pa.array(list(rows), pa.list_(pa.float64()))],
                    names=["good", "features"])

    sample = (texts.join(F.broadcast(marked), "id").select("good", "text")
              .mapInArrow(describe, "good int, features array<double>").toArrow())
    wide = text_features(pa.array([""])).shape[1]
    weights = fit(sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, wide),
                  sample["good"].to_numpy())

    def judge(batches):
        for batch in batches:
            for b, e in row_slices(batch["text"]):
                margin = text_features(batch["text"].slice(b, e - b)) @ weights[:-1] + weights[-1]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(b, e - b) for c in ("id", "site", "section")),
                     pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                    names=["id", "site", "section", "evidence"])

    kind = documents.schema[id_col].dataType.simpleString()
    group = lambda name: F.to_json(F.struct(F.col(name).alias("is")))  # null has a text of its own
    judged = cut_lineage(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         group(site_col).alias("site"), group(section_col).alias("section"))
        .mapInArrow(judge, f"id {kind}, site string, section string, evidence double"))
    sections = cut_lineage(judged.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good")))
    whole = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sites = sites.select("site", _shrunk(sites, F.lit(whole)).alias("site_rate"))
    placed = sections.join(sites, "site")
    rates = placed.select("site", "section", "site_rate",
                          _shrunk(placed, F.col("site_rate")).alias("section_rate"))
    odds = (_log_odds(F.col("evidence")) + _log_odds(F.col("section_rate")) - _log_odds(F.lit(whole)))
    return (judged.join(rates, ["site", "section"])
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "evidence",
                    "site_rate", "section_rate", "score", (F.col("score") >= 0.5).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all `documents` of a table folder, learned from its `labels`."""
    return score_quality(spark.read.parquet(table_path(folder, "documents")),
                         spark.read.parquet(table_path(folder, "labels")))
