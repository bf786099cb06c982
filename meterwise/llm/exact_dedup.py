"""Sort-based exact deduplication on the full text, using only DataFrame functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.corpus import select_id_and_text, row_hash, materialize, exclude_rows
from meterwise.llm.ranges import (
    range_partition_id,
    sample_splitters,
    string_array_literal,
)

# A range key has three hex fields: the text's leading bytes, its digest, and a hash of the id.
_LEADING_BYTES = 12
_DIGEST_CHARS = 16
_CONTENT_CHARS = 2 * _LEADING_BYTES + _DIGEST_CHARS
_MAX_RANGES = 50_000


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] | None = None,
    range_bytes: int = 8 << 20,
) -> DataFrame:
    """Map each row to the id to keep among all rows with the same text after ``normalize``.

    Rows are range-partitioned on the normalised bytes using sampled splitters. Each range is sorted
    with Spark's external sort, and a new run starts wherever a text differs from the previous one
    in any byte. To avoid skew, texts with a common prefix are distributed by digest, and duplicates
    are salted by id. The few runs on a range boundary are then merged across ranges.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_hash``. Null and empty texts compare equal. A null id is kept only if
    its group has no other id. Duplicate rows are counted individually, and exactly one row per
    group is marked ``kept``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    texts = select_id_and_text(docs, row_hash().alias("row_hash"))
    if normalize:
        texts = texts.withColumn(
            "text", F.coalesce(normalize(F.col("text")), F.lit(""))
        )
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    splitters = sample_splitters(texts, _range_key(), range_bytes, _MAX_RANGES)
    runs = materialize(_find_sorted_runs(texts, splitters, id_order))

    # Safe to broadcast: each range has two boundaries, so the splitter count bounds the size.
    merged_runs = F.broadcast(_merge_boundary_runs(runs, id_order))
    return runs.join(merged_runs, ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("whole_id", "run_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("opens_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate with :func:`find_exact_duplicates`. All rows with the kept id and text remain."""
    duplicate_groups = find_exact_duplicates(docs, **options)
    return exclude_rows(
        docs, duplicate_groups.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def _range_key() -> Column:
    prefix_hex = F.hex(F.substring(F.col("text").cast("binary"), 1, _LEADING_BYTES))
    return F.concat(
        F.rpad(prefix_hex, 2 * _LEADING_BYTES, "0"),
        F.substring("text_sha256", 1, _DIGEST_CHARS),
        F.hex(F.xxhash64("doc_id")),
    )


def _find_sorted_runs(
    texts: DataFrame, splitters: list[str], id_order: Callable
) -> DataFrame:
    """Assign each row to a run of equal texts. Only runs on a range boundary retain their text."""
    splitter_content_keys = string_array_literal(
        [splitter[:_CONTENT_CHARS] for splitter in splitters]
    )
    content_key = F.substring("key", 1, _CONTENT_CHARS)
    bounds = (
        F.get(splitter_content_keys, F.col("range") - 1),
        F.get(splitter_content_keys, F.col("range")),
    )
    with_ranges = (
        texts.withColumn("key", _range_key())
        .withColumn("range", range_partition_id("key", splitters))
        .withColumn("at_splitter", content_key.isin(*bounds))
    )
    range_window = Window.partitionBy("range").orderBy("text", id_order("doc_id"))
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    is_run_start = F.col("opens_run")
    return (
        with_ranges.withColumn(
            "opens_run", ~F.lag("text").over(range_window).eqNullSafe(F.col("text"))
        )
        .withColumn("run", F.count_if(is_run_start).over(cumulative_window))
        .withColumn(
            "cut_text", F.when(is_run_start & F.col("at_splitter"), F.col("text"))
        )
        .drop("text", "key", "at_splitter")
        .withColumn(
            "run_id", F.max(F.when(is_run_start, F.col("doc_id"))).over(run_window)
        )
        .withColumn("run_size", F.count("*").over(run_window))
    )


def _merge_boundary_runs(runs: DataFrame, id_order: Callable) -> DataFrame:
    """For each boundary run, compute the id to keep and the total size of all runs of its text."""
    text_window = Window.partitionBy("cut_text").orderBy(id_order("run_id"), "range")
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.filter(F.col("cut_text").isNotNull()).select(
        "range",
        "run",
        F.first("run_id").over(unbounded_window).alias("whole_id"),
        F.sum("run_size").over(unbounded_window).alias("whole_size"),
        (F.row_number().over(text_window) == 1).alias("leads"),
    )
