"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as a Java regular-expression class.
ASCII_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def space_words(text: Column) -> Column:
    """Words of a text: the runs between ASCII white space."""
    return F.filter(F.split(text, ASCII_SPACE + "+"), lambda word: word != "")
