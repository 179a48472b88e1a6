"""Find and remove benchmark passages in training documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, and
A-Z count as a-z.  A benchmark item occurs where ten of its words in a row
occur, or all of its words if it has fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import let
from barlake.session import cut_lineage, with_row_keys
from barlake.sources.tables import table_path

WINDOW_WORDS = 10
#: Documents that lose this share of their words or more are dropped whole.
DROP_SHARE = 0.5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmarks whose windows take more memory are matched by shuffled joins, with the same result.
BROADCAST_BYTES = 64 << 20


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Benchmark occurrences in every document.

    Returns one row per document: the id, `n_words`, `n_hit` (words inside any
    occurrence), `items` (sorted ids, as strings, of the items that occur) and
    `spans` (non-overlapping runs of hit words: first word and the one after the
    last, from 0).  A null text has no words.  Items without words or without an
    id are never reported.  Rows that share an id, or lack one, count as one document.

    A window of ten words holds a whole run of five that begins at a multiple of
    six, so only those runs of a document look themselves up, by hash, among all
    runs of five in the benchmark.  The windows around a match are then looked
    up as text.  Shorter items get shorter runs by the same rule.

    The benchmark is sent to every task if it takes at most `broadcast_bytes`.
    Otherwise runs are shuffled as numbers, and only texts with a match are
    read again for the windows around it.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"),
                              _words(F.col("text")).alias("words"))
             .where("item IS NOT NULL AND size(words) > 0")
             .withColumn("n", F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    windows = cut_lineage(
        items.select("item", "n", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("words") - F.col("n")),
            lambda k: _fold(_run("words", k, F.col("n"))))).alias("window"))
        .groupBy("n", "window").agg(F.collect_set("item").alias("items")))
    lengths = sorted(r[0] for r in windows.select("n").distinct().collect()) or [WINDOW_WORDS]
    keys = (items.select(F.explode(_either(
                [(F.col("n") == n, _runs("words", n, 1)) for n in lengths])).alias("run"))
            .select("run.hash").distinct())
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    runs = F.concat(*[_runs("words", n, _stride(n)) for n in lengths])
    bytes_sent = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", "  ")) + 64)).first()[0]
    if (bytes_sent or 0) <= broadcast_bytes:
        # One more entry matches every document once and so brings its word count along.
        counted = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"),
                                   F.lit(0).cast("long").alias("hash")))
        keys = keys.unionByName(documents.sparkSession.range(1).select(F.lit(0).cast("long").alias("hash")))
        near = (texts.select("doc", _words(F.col("text")).alias("words"))
                .select("doc", "words", F.inline(F.concat(counted, runs))).join(F.broadcast(keys), "hash"))
        found = (_windows_near(near, lengths).join(F.broadcast(windows), ["n", "window"], "left")
                 .where("n = 0 OR items IS NOT NULL").drop("window"))
    else:
        texts = with_row_keys(texts, "row").select("row", "doc", _words(F.col("text")).alias("words"))
        matched = (texts.select("row", F.inline(runs)).join(keys, "hash")
                   .groupBy("row").agg(F.collect_list(F.struct("n", "at")).alias("matched")))
        near = texts.join(matched, "row").select("doc", "words", F.inline("matched"))
        found = (_windows_near(near, lengths).join(windows, ["n", "window"]).drop("window")
                 .unionByName(texts.select("doc", F.lit(0).alias("n"), F.size("words").alias("n_words")),
                              allowMissingColumns=True))
    spans = F.aggregate(
        F.array_sort("hits"), F.array().cast("array<struct<first:int,after:int>>"),
        lambda done, hit: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["after"] >= hit["at"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["first"].alias("first"),
                F.greatest(F.element_at(done, -1)["after"], hit["at"] + hit["n"]).alias("after")))))
        .otherwise(F.concat(done, F.array(F.struct(
            hit["at"].alias("first"), (hit["at"] + hit["n"]).alias("after"))))))
    return (found.groupBy("doc")
            .agg(F.max("n_words").alias("n_words"),
                 F.collect_set(F.when(F.col("n") > 0, F.struct("at", "n"))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("spans", spans)
            .select(F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                    F.aggregate("spans", F.lit(0).cast("long"),
                                lambda n, s: n + s["after"] - s["first"]).alias("n_hit"),
                    "items", "spans"))


def _windows_near(runs: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows of n words that hold one of the runs whole; a run with n = 0 stays without any."""
    first = F.greatest(F.col("at") - _either([(F.col("n") == n, F.lit(_stride(n) - 1))
                                              for n in lengths], F.lit(0)), F.lit(0))
    last = F.least(F.col("at"), F.size("words") - F.col("n"))
    return (runs.select("doc", "n", F.size("words").alias("n_words"), "words",
                        F.explode_outer(F.when((F.col("n") > 0) & (first <= last),
                                               F.sequence(first, last))).alias("at"))
            .withColumn("window", F.when(F.col("n") > 0, _fold(_run("words", F.col("at"), F.col("n")))))
            .drop("words"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP, -1), "")


def _fold(text: Column) -> Column:
    """A-Z as a-z, and no other letter changed."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _run(words: str, at: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, at + 1, n), " ")


def _stride(n: int) -> int:
    """Runs of (n + 1) // 2 words this far apart leave no window of n words without a whole one."""
    return n - (n + 1) // 2 + 1


def _runs(words: str, n: int, stride: int) -> Column:
    """The runs of (n + 1) // 2 words that serve windows of `n`, with their place and hash.

    Lower case makes equal what differs in A-Z alone, and little else.
    """
    size = (n + 1) // 2
    kind = "array<struct<n:int,at:int,hash:bigint>>"
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size, F.lit(stride)),
        lambda k: F.struct(F.lit(n).alias("n"), k.alias("at"), F.xxhash64(
            F.lit(n), F.lower(_run(words, k, F.lit(size)))).alias("hash")))
    ).otherwise(F.array().cast(kind))


def _either(cases: list[tuple[Column, Column]], default: Column | None = None) -> Column:
    """The value of the first case that holds."""
    out = F.lit(None) if default is None else default
    for condition, value in cases:
        out = F.when(condition, value).otherwise(out)
    return out


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """`documents` without the benchmark passages in their texts; all else stays as it is.

    A document that is benchmark text by half or more is dropped.  Every row is
    a document of its own, whatever its id.
    """
    rows = with_row_keys(documents, "__row")
    hits = (benchmark_hits(rows, benchmark, "__row", text_col).where("n_hit > 0")
            .select(F.struct("spans", (F.col("n_hit") >= DROP_SHARE * F.col("n_words")).alias("drop"))
                    .alias("__hits"), "__row"))
    joined = rows.join(hits, "__row", "left")
    text = F.when(F.col("__hits").isNull(), F.col(text_col)).otherwise(
        _without(F.col(text_col), F.col("__hits.spans")))
    return (joined.where("__hits IS NULL OR NOT __hits.drop").withColumn(text_col, text)
            .select(documents.columns))


def _without(text: Column, spans: Column) -> Column:
    """Join a text's words and what stands between them again, leaving out the spans of words."""
    gaps = F.split(text, WORD, -1)
    worded = F.zip_with(F.concat(F.array(F.lit("")), _words(text)), gaps,
                        lambda word, gap: F.concat(word, gap))
    start = F.struct(F.lit(0).alias("first"), F.lit(0).alias("after"))

    def joined(parts: Column) -> Column:
        # From each span's end to the next span: the gap there, then words with the gaps after them.
        return F.array_join(F.transform(F.concat(F.array(start), spans), lambda span, k: F.concat(
            F.get(parts["gaps"], span["after"]),
            F.array_join(F.slice(parts["worded"], span["after"] + 2, F.coalesce(
                F.get(spans, k)["first"], F.size(parts["gaps"]) - 1) - span["after"]), ""))), "")

    return let(F.struct(gaps.alias("gaps"), worded.alias("worded")), joined)


def hit_digests(hits: DataFrame) -> DataFrame:
    """The result of `benchmark_hits` in counts and a digest of the items found."""
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all `documents` of a table folder, in counts and digests."""
    return hit_digests(benchmark_hits(spark.read.parquet(table_path(folder, "documents")),
                                      spark.read.parquet(table_path(folder, "benchmark"))))
