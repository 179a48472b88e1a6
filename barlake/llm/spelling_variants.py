"""Group the spellings of a word: link words that one letter sets apart, and follow them to the commonest.

A word is cut into two chunks, and one edit leaves one of them whole.  So the
shorter of two near words is filed under its chunks, the longer one under its
grams within one place of where such a chunk would stand, and only words that
meet there are compared.  As many words share a common chunk, those that meet
must share one half of the other chunk too, which the edit also leaves whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage

WORD = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: A word's form occurs at least this many times as often.
MORE_COMMON = 2


def document_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word of every text, with A-Z in lower case: `doc_id` and `word`.  A null text has none."""
    words = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)))
    folded = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Most words have no capitals, and the test for that is the faster function.
    return documents.select(F.col(id_col).alias("doc_id"), words.alias("word")).withColumn(
        "word", F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(folded))


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The form of every word that is long and common enough.

    `words` has a row per occurrence in its column `word`; nulls count for
    nothing.  Two words are near if one inserted, deleted or replaced code point
    sets them apart.  Returns one row per word: `form`, its commonest near word
    (of equals the first in code-point order) if that one is at least twice as
    common, else null; `root`, where the forms lead from word to word; `n`
    (occurrences), `n_near` (near words) and `form_n` (those of the form).
    """
    # One condition on both, or Spark would test every occurrence's length, making each word anew for it.
    counts = cut_lineage(words.groupBy("word").agg(F.count("*").alias("n")).where(
        F.when(F.length("word") >= min_chars, F.col("n")) >= min_count))
    pairs = near_pairs(counts)
    near = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .join(counts.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top")))
    common = -F.col("top.less") >= MORE_COMMON * F.col("n")
    found = cut_lineage(counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("top.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, -F.col("top.less")).alias("form_n")))
    roots = _follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs `a`, `b` of the distinct words in column `word` that one edit sets apart, each once.

    Words need two code points or more.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.inline(_grams(size, 0)))
    grams = words.select(F.col("word").alias("b"), F.inline(F.concat(_grams(size, 0), _grams(size - 1, 1))))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (chunks.join(grams, ["length", "place", "gram"])
            .where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())


def _grams(length: Column, more: int) -> Column:
    """What a word shares with near ones that have `more` code points less, `length` in all.

    Each gram joins a chunk with a half of the other one.  `place` tells which
    quarter is left out: the one that the edit is in.  What stands behind the
    edit is `more` places on.
    """
    middle = F.floor(length / 2).cast("int")
    early, late = F.floor(middle / 2).cast("int"), F.floor((middle + length) / 2).cast("int")
    part = lambda start, end, shift: F.substr(F.col("word"), start + (shift + 1), end - start)
    front, back = part(F.lit(0), middle, 0), part(middle, length, more)
    grams = [F.concat(back, part(early, middle, more)), F.concat(back, part(F.lit(0), early, 0)),
             F.concat(front, part(late, length, more)), F.concat(front, part(middle, late, 0))]
    return F.array(*[F.struct(length.alias("length"), F.lit(place).alias("place"), gram.alias("gram"))
                     for place, gram in enumerate(grams)])


def _follow(links: DataFrame) -> DataFrame:
    """Replace each word's `root` by where the links lead in the end.

    A link leads to a word at least twice as common, so there are no circles.
    Every round doubles the steps taken: six serve for any count of words.
    """
    while True:
        links = cut_lineage(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
