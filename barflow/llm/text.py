"""Column expressions for extracting and counting words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``."""
    return regexp_count(or_empty(text), lit(pattern)).cast("bigint")


def word_count(text: Column | str) -> Column:
    return count_matches(text, WORD_PATTERN)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Aliasing the value in a projection is not enough: the optimizer may inline its expression into a lambda, where
    it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
