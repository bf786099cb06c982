"""Detect benchmark contamination in documents using a prefix-filtered set-similarity join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.batches import concat_aranges, sizes_to_offsets, slice_batches
from meterwise.llm.corpus import (
    CachedBroadcast,
    select_id_and_text,
    row_hash,
    materialize,
    text_or_empty,
    exclude_rows,
)
from meterwise.llm.words import PUNCTUATION_SPLIT_TABLE, Words, hash_shingles
from meterwise.sources.storage import apply_broadcast_hint

# Broadcast window tables with up to this many rows; larger ones use a shuffle join.
_MAX_BROADCAST_WINDOWS = 200_000
# Bloom filter settings: bits per window, log2 of the maximum size, and each probe's hash shift.
_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 28
_PROBE_SHIFTS = (36, 18, 0)

_WINDOWS_SCHEMA = "item_id string, window string, n_words int, shingle_words int, shingles array<long>"
_PREFILTER_SCHEMA = (
    "doc_id long, row_hash long, n_words long, "
    "sightings array<struct<shingle: long, at: long, context_at: long, context: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find the document spans that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A window
    matches where a document has at least the fraction ``containment`` of its shingles at the same
    relative positions; 1 requires an exact match.

    Each window's shingles are ranked by corpus frequency, and the join uses only enough of the
    rarest to guarantee that every match contains one. Candidates are bounds-checked and then
    verified against the actual words. The corpus is scanned once and never shuffled: a bounded-size
    Bloom filter discards shingles that are not in the benchmark.

    Returns one row per input row: ``doc_id``, ``row_hash``, ``n_words``, ``spans`` (word positions
    of the matches, end exclusive), ``n_hit`` (words covered by any span) and ``item_ids``
    (distinct, sorted as strings). Null texts have no words, and items without words have no
    windows. An item with a null id contributes spans but is omitted from ``item_ids``. Duplicate
    rows get identical results.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle need at least one word, and containment is in (0, 1]"
        )
    item_windows = materialize(
        _build_item_windows(benchmark, window_words, shingle_words)
    )
    n_windows, shingle_sizes = item_windows.agg(
        F.count("*"), F.collect_set("shingle_words")
    ).first()
    prefilter = _ShinglePrefilter(
        _build_bloom_filter(item_windows, n_windows),
        shingle_sizes,
        max(0, window_words - shingle_words),
    )
    prefiltered = materialize(prefilter.apply(docs))

    doc_key = F.struct("doc_id", "row_hash").alias("key")
    shingle_hits = prefiltered.select(
        doc_key, F.col("n_words").alias("doc_words"), F.inline("sightings")
    )
    max_prefix_length = 1 + int((1 - containment) * window_words)
    prefixes = _select_prefix_shingles(item_windows, shingle_hits, containment)
    prefixes = apply_broadcast_hint(
        prefixes, n_windows * max_prefix_length, _MAX_BROADCAST_WINDOWS
    )
    window_item_ids = apply_broadcast_hint(
        item_windows.select("window", "item_id").distinct(),
        n_windows,
        _MAX_BROADCAST_WINDOWS,
    )
    matches = (
        _verify_candidates(shingle_hits.join(prefixes, "shingle"))
        .join(window_item_ids, "window")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = F.coalesce("spans", F.array())
    return (
        prefiltered.select(doc_key, "n_words")
        .join(matches, "key", "left")
        .select(
            "key.*",
            "n_words",
            spans.alias("spans"),
            _count_covered_words(spans).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match."""
    contamination = find_contamination(docs, benchmark, **options)
    return exclude_rows(docs, contamination.filter(F.col("n_hit") > 0))


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding window of each item, with its shingle hashes in order."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], PUNCTUATION_SPLIT_TABLE)
            hashes = words.hashes()
            widths = np.minimum(words.counts, window_words)
            for width in np.unique(widths[widths > 0]):
                shingle_size = min(width, shingle_words)
                n_windows = np.where(widths == width, words.counts - width + 1, 0)
                item_indices = np.repeat(np.arange(len(batch)), n_windows)
                starts = words.offsets[item_indices] + concat_aranges(n_windows)
                positions = starts[:, None] + np.arange(width - shingle_size + 1)
                shingles = hash_shingles(hashes, shingle_size)[positions].view(np.int64)
                texts = [words.between(start, start + width) for start in starts]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "window": pa.array(texts, pa.string()),
                        "n_words": np.full(len(starts), width, np.int32),
                        "shingle_words": np.full(len(starts), shingle_size, np.int32),
                        "shingles": list(shingles),
                    }
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    return items.mapInArrow(generate_windows, _WINDOWS_SCHEMA)


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark shingles, packed into 64-bit integers."""
    n_bits = 2 ** min(
        (_BITS_PER_WINDOW * max(n_windows, 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = [
        F.shiftrightunsigned("shingle", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    nonzero_blocks = (
        item_windows.select(F.explode("shingles").alias("shingle"))
        .select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.bit_or(bit_mask).alias("flags"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["flags"].to_numpy()
    return bits


@dataclass(frozen=True)
class _ShinglePrefilter:
    """Selects shingles that pass the Bloom filter, with ``reach`` words of context on each side."""

    bits: np.ndarray
    shingle_sizes: list[int]
    reach: int

    def apply(self, docs: DataFrame) -> DataFrame:
        broadcast_filter = CachedBroadcast(docs.sparkSession, self)

        def prefilter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words = Words(batch["text"], PUNCTUATION_SPLIT_TABLE)
                results = {
                    "n_words": words.counts,
                    "sightings": broadcast_filter.value.sightings(words),
                }
                keys = {name: batch[name] for name in ("doc_id", "row_hash")}
                yield pa.record_batch(keys | results)

        return select_id_and_text(docs, row_hash().alias("row_hash")).mapInArrow(
            prefilter_batches, _PREFILTER_SCHEMA
        )

    def sightings(self, words: Words) -> pa.Array:
        word_hashes = words.hashes()
        hits = [np.empty((3, 0), np.int64)]
        for size in self.shingle_sizes:
            hashes = hash_shingles(word_hashes, size)
            positions = self._passing(hashes)
            hits.append(
                np.stack(
                    [positions, positions + size, hashes[positions].view(np.int64)]
                )
            )
        hits = np.concatenate(hits, axis=1)
        hits = hits[:, np.argsort(hits[0])]
        doc_indices = np.searchsorted(words.offsets, hits[0], side="right") - 1
        within_doc = hits[1] <= words.offsets[doc_indices + 1]
        (starts, ends, shingles), doc_indices = (
            hits[:, within_doc],
            doc_indices[within_doc],
        )

        doc_starts = words.offsets[doc_indices]
        context_starts = np.maximum(starts - self.reach, doc_starts)
        context_ends = np.minimum(ends + self.reach, words.offsets[doc_indices + 1])
        contexts = pa.array(
            list(map(words.between, context_starts, context_ends)), pa.string()
        )
        columns = [shingles, starts - doc_starts, context_starts - doc_starts, contexts]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(doc_indices, minlength=len(words.counts))),
            pa.StructArray.from_arrays(
                columns, ["shingle", "at", "context_at", "context"]
            ),
        )

    def _passing(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes >> np.uint64(shift)).view(np.int64) & (
                64 * len(self.bits) - 1
            )
            hit_indices = np.flatnonzero((self.bits[bit >> 6] >> (bit & 63)) & 1)
            positions = positions[hit_indices]
            hashes = hashes[hit_indices]
        return positions


def _select_prefix_shingles(
    item_windows: DataFrame, shingle_hits: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain one."""
    shingle_counts = shingle_hits.groupBy("shingle").count()
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    n_shingles = F.col("n_words") - F.col("shingle_words") + 1
    return (
        item_windows.drop("item_id")
        .distinct()
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .join(shingle_counts, "shingle", "left")
        .withColumn("needed", F.ceil(n_shingles * containment - 1e-9))
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            (F.col("rank") <= n_shingles - F.col("needed") + 1)
            & F.col("count").isNotNull()
        )
        .select("shingle", "offset", "window", "n_words", "shingle_words", "needed")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window lies within the document and has enough matching shingles."""

    def shingle_matches(position: Column) -> Column:
        size = F.col("shingle_words")
        context_offset = (F.col("start") - F.col("context_at")).cast("int")
        doc_shingle = F.slice(F.split("context", " "), context_offset + position, size)
        return doc_shingle == F.slice(F.split("window", " "), position, size)

    positions = F.sequence(F.lit(1), F.col("n_words") - F.col("shingle_words") + 1)
    in_bounds = (F.col("start") >= F.col("context_at")) & (
        F.col("end") <= F.col("doc_words")
    )
    return (
        candidates.withColumn("start", F.col("at") - F.col("offset"))
        .withColumn("end", F.col("start") + F.col("n_words"))
        .filter(
            F.when(
                in_bounds,
                F.size(F.filter(positions, shingle_matches)) >= F.col("needed"),
            )
        )
        .select("key", "window", "start", "end")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        covered = acc.covered + max_end - F.greatest(acc.reached, span.start)
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("covered"), zero.alias("reached"))
    return F.aggregate(spans, initial, merge_span).covered
