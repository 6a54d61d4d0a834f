"""Word-level column expressions for operators that run entirely in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is reused or in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def window_starts(words: Column, size: int, stride: int = 1) -> Column:
    """Return the 1-based start positions of ``size``-word windows; empty if none fits."""
    last_start = F.size(words) - size + 1
    starts = F.sequence(F.lit(1), last_start, F.lit(stride))
    return F.when(last_start >= 1, starts).otherwise(F.array().cast("array<int>"))


def shingles(words: Column, size: int) -> Column:
    """Return space-joined ``size``-word shingles. ``words`` should be bound (see ``bind``)."""
    return F.transform(
        window_starts(words, size),
        lambda start: F.array_join(F.slice(words, start, size), " "),
    )


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
