"""Column expressions for long texts, whose work grows with the text and not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once for a row.

    Spark computes a column again for every element of an array that a function
    over that array's elements uses it for; it doesn't do so for this one.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def text_blocks(text: Column) -> Column:
    """A text in blocks of equal length, in which `cut` finds a place without reading what lies before."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def cut(blocks: Column, start: Column, after: Column) -> Column:
    """The code points from `start` up to `after` of a text in blocks."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    last = F.floor((after - 1) / BLOCK_CHARS).cast("int")
    part = F.array_join(F.slice(blocks, first + 1, F.greatest(last - first + 1, F.lit(0))), "")
    return F.substr(part, start - first * BLOCK_CHARS + 1, F.greatest(after - start, F.lit(0)))
