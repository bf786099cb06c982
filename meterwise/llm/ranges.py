"""Cutting a table into key ranges of about equal weight, by sampled splitters."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.batches import ROW_BYTES
from meterwise.llm.corpus import row_hash

# Sampled keys per range. The weights of the ranges then vary by about a fifth.
_OVERSAMPLING_FACTOR = 24
_SAMPLING_RESOLUTION = 2**40


def row_bytes() -> Column:
    return F.octet_length("text").cast("long") + ROW_BYTES


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(row_bytes())).first()[0] or 0


def sample_splitters(
    docs: DataFrame, key: Column, range_bytes: int, max_ranges: int
) -> list[str]:
    """Ascending values of the short string ``key`` with about ``range_bytes`` of text between them.

    Rows are drawn by their hash with a chance in proportion to their size, so the splitters depend
    on the rows alone, and ``key`` is only computed for the few that are drawn. Where more than
    ``max_ranges`` would be needed, ranges grow instead, which bounds the sample.
    """
    size = total_bytes(docs)
    n_ranges = min(-(-size // range_bytes), max_ranges)
    if n_ranges <= 1:
        return []
    spacing = size / (n_ranges * _OVERSAMPLING_FACTOR)
    draws = F.floor(
        row_bytes() / spacing
        + F.pmod(F.xxhash64(row_hash()), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    sample = sorted(docs.filter(draws > 0).select(key, draws).collect())
    keys = [value for value, times in sample for _ in range(times)]
    return sorted(set(keys[_OVERSAMPLING_FACTOR::_OVERSAMPLING_FACTOR]))


def string_array_literal(values: list[str]) -> Column:
    """An array constant, handed over in one piece however long it is."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def range_partition_id(key: str, splitters: list[str]) -> Column:
    """How many splitters are at most the value of the column ``key``, by binary search."""
    ordered = string_array_literal(splitters)
    steps = [2**power for power in reversed(range(max(1, len(splitters).bit_length())))]

    def advance(passed: Column, step: Column) -> Column:
        reached = F.try_element_at(ordered, passed + step) <= F.col(key)
        return F.when(reached, passed + step).otherwise(passed)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
