"""Find credentials in documents, also those whose parts only count together.

Three kinds are secrets wherever they stand: `assign` (a value assigned to a
name such as password or token), `access` (an access key id) and `hex` (a long
run of hexadecimal digits).  Three more are too weak alone: `account` (a value
assigned to a name such as client_id or user), `key` (a bare token of 40
characters) and `endpoint` (a URL).  They are reported only near parts that
complete them: an account near a secret, a key near an account or access key
id, an endpoint near both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.columns import cut, let, text_blocks
from barlake.session import with_row_keys
from barlake.sources.tables import table_path

#: Parts of one credential lie at most this many characters apart.
REACH = 200
PLACEHOLDER = "[secret]"
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 8
# A run that is long enough is found whole, so the least length can be in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
ACCOUNT = (r"""\b(?i:client_id|account_id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?"""
           r"""[A-Za-z0-9_.@-]{3,}""")
KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"""\bhttps?://[^\s"'<>]+"""


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: the id and `spans`, sorted by place and kind.

    A span has `start` and `after` (code points, the end exclusive), `rank` (of
    its kind in KINDS), `kind` and `since`: where the spans before it end, or 0.
    Documents without secrets, null and empty texts have no spans.  Every row is
    a document of its own, whatever its id.

    The parts of a document are joined along the text: each looks at the
    nearest parts before and after it, so the work grows with the parts and not
    with their pairs.
    """
    docs = documents.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                            F.monotonically_increasing_id().alias("row"))
    text = F.col("text")
    strong = docs.select("doc", "row", "text", *[
        _matches(text, pattern).alias(kind) for kind, pattern in zip(KINDS, (ASSIGN, ACCESS, HEX, ACCOUNT))])
    # Every weak part needs an account or access key id in the same text.
    named = F.size("access") + F.size("account") > 0
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
                              lambda value: F.length(value) >= ASSIGNED_CHARS)
    found = strong.select("doc", "row", F.inline(F.concat(
        F.array(F.struct(F.lit(-1).alias("rank"), F.lit(0).alias("nth"), F.lit(0).alias("gap"),
                         F.lit(0).alias("size"), F.lit(True).alias("valid"))),
        _parts(text, ASSIGN, F.col("assign"), 0, long_enough), _parts(text, ACCESS, F.col("access"), 1),
        _parts(text, HEX, F.col("hex"), 2), _parts(text, ACCOUNT, F.col("account"), 3),
        F.when(named, _parts(text, KEY, _matches(text, KEY), 4)).otherwise(_none()),
        F.when(named, _parts(text, ENDPOINT, _matches(text, ENDPOINT), 5)).otherwise(_none()))))

    # A match stands after all gaps and matches of its kind before it.
    along = Window.partitionBy("doc", "row", "rank").orderBy("nth")
    parts = (found.repartition("doc", "row")
             .withColumn("after", F.sum(F.col("gap") + F.col("size")).over(along).cast("int"))
             .where("valid").withColumn("start", F.col("after") - F.col("size")))
    order = Window.partitionBy("doc", "row").orderBy("start", "rank")
    behind = order.rowsBetween(Window.unboundedPreceding, -1)
    ahead = (Window.partitionBy("doc", "row").orderBy(F.desc("start"), F.desc("rank"))
             .rowsBetween(Window.unboundedPreceding, -1))

    def gap(*ranks: int) -> Column:
        """Characters between a part and the nearest one of these kinds; negative if they overlap."""
        of = F.col("rank").isin(*ranks)
        return F.least(F.col("start") - F.max(F.when(of, F.col("after"))).over(behind),
                       F.min(F.when(of, F.col("start"))).over(ahead) - F.col("after"))

    near = parts.select("doc", "row", "start", "after", "rank", gap(0, 1, 2).alias("strong"),
                        gap(1, 3).alias("name"), gap(0, 2, 4).alias("value"))
    alone = F.coalesce(F.col("strong") >= 0, F.lit(True))
    linked = F.when(F.col("rank") < 3, True).when(F.col("rank") == 3, F.col("value") <= REACH).when(
        F.col("rank") == 4, F.col("name") <= REACH).otherwise(
        (F.col("name") <= REACH) & (F.col("value") <= REACH))
    kept = near.where((F.col("rank") < 0) | (linked & ((F.col("rank") < 3) | alone)))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.greatest(F.col("rank"), F.lit(0)) + 1)
    since = F.coalesce(F.max("after").over(behind), F.lit(0))
    return (kept.withColumn("since", since).groupBy("doc", "row").agg(F.array_sort(F.collect_list(F.when(
        F.col("rank") >= 0, F.struct("start", "rank", "after", "since", kind.alias("kind"))))).alias("spans"))
        .select(F.col("doc").alias(id_col), "spans"))


def _none() -> Column:
    return F.array().cast("array<struct<rank:int,nth:int,gap:int,size:int,valid:boolean>>")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _parts(text: Column, pattern: str, matches: Column, rank: int, valid: Column | None = None) -> Column:
    """The lengths of the matches and of the text before each, and whether a match counts.

    Every array is made once for a text, and none of them inside a function of
    its elements, which would make it again for each one.
    """
    if valid is None:
        valid = F.transform(matches, lambda _: F.lit(True))
    sizes = F.zip_with(matches, valid, lambda match, ok: F.struct(F.length(match).alias("size"), ok.alias("ok")))
    both = F.zip_with(sizes, F.split(text, pattern, -1), lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    return F.when(F.size(matches) > 0, F.transform(both, lambda part, k: F.struct(
        F.lit(rank).alias("rank"), k.alias("nth"), part["gap"].alias("gap"),
        F.coalesce(part["match"]["size"], F.lit(0)).alias("size"),
        F.coalesce(part["match"]["ok"], F.lit(False)).alias("valid")))).otherwise(_none())


def redact_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """`documents` with a placeholder for every secret; all else stays as it is.

    Every row is a document of its own, whatever its id.  Secrets that overlap
    share a placeholder.
    """
    rows = with_row_keys(documents, "__row")
    spans = (secret_spans(rows, "__row", text_col).where("size(spans) > 0")
             .select("__row", F.col("spans").alias("__spans")))
    joined = rows.join(spans, "__row", "left")
    text = F.col(text_col)

    def cleaned(blocks: Column) -> Column:
        kept = F.transform("__spans", lambda s: F.when(s["start"] >= s["since"], F.concat(
            cut(blocks, s["since"], s["start"]), F.lit(PLACEHOLDER))).otherwise(""))
        end = F.array_max(F.transform("__spans", lambda s: s["after"]))
        return F.concat(F.array_join(kept, ""), cut(blocks, end, F.length(text)))

    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(
        let(text_blocks(text), cleaned))).select(documents.columns)


def span_digests(found: DataFrame) -> DataFrame:
    """The result of `secret_spans` as text: counts, a digest of the strong spans, and all spans."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["after"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all `documents` of a table folder."""
    return span_digests(secret_spans(spark.read.parquet(table_path(folder, "documents"))))
