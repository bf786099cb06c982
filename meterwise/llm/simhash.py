"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming comparisons."""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.batches import to_python_list, slice_text_arrays
from meterwise.llm.components import connected_components, compute_spanning_edges
from meterwise.llm.corpus import select_id_and_text, row_hash, materialize, exclude_rows
from meterwise.sources.storage import broadcast_if_small

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_COMPARISONS_PER_BATCH = 2**16
_SEGMENT_COUNTS = (1, 2, 4, 8, 16)
# Stop adding segments if a tile would be compared against more profiles than this.
_MAX_NEIGHBOURS = 512


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 4096,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``row_hash``, ``fingerprint`` (a signed 64-bit
    integer) and ``component_id``, the minimum id in its connected component. Fingerprints are
    deduplicated first, so exact duplicates add no comparisons.

    Text with no words has fingerprint 0 and is clustered like any other. Each row is clustered by
    its own text, even with duplicate ids. ``component_id`` is null only if every id in the
    component is null.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle needs at least one word, and a distance cannot be negative"
        )

    @F.arrow_udf("long")
    def compute_simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_arrays(batches):
            contents = to_python_list(texts.cast(pa.large_binary()))
            yield pa.array(
                [fingerprint(text, shingle_words) for text in contents], pa.int64()
            )

    columns = (
        "doc_id",
        row_hash().alias("row_hash"),
        compute_simhash("text").alias("fingerprint"),
    )
    rows = materialize(select_id_and_text(docs).select(*columns))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, tile_rows)
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    # Materialize both lookups: Spark's skew join handling only applies if both sides are shuffled.
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = materialize(
        members.join(component_ids, "root").select("fingerprint", "component_id")
    )
    return rows.join(labels, "fingerprint").select(*rows.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each component, including all rows with that id."""
    labeled = find_near_duplicates(docs, **options)
    return exclude_rows(
        docs, labeled.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as the bitwise majority of its word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``node``, ``root``) linking distinct fingerprints within ``max_distance`` bits.

    Each tile holds up to roughly ``tile_rows`` fingerprints with the same popcount, and tiles whose
    popcounts differ by more than ``max_distance`` are never compared. The same bound applies to the
    sum of per-segment popcount differences. Larger tables are therefore tiled by a popcount profile
    with more segments, so comparisons per fingerprint do not grow with table size.
    """
    n_segments = _choose_segment_count(fingerprints.count(), max_distance, tile_rows)
    profiled = fingerprints.select(
        "fingerprint", _popcount_profile(n_segments).alias("profile")
    )
    profiles = materialize(
        profiled.groupBy("profile").agg(
            F.ceil(F.count("*") / tile_rows).alias("n_tiles")
        )
    )
    tile_index = F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("number")
    tiles = (
        profiled.join(broadcast_if_small(profiles), "profile")
        .groupBy(F.struct("profile", tile_index).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for left, right in zip(batch["prints"], batch["other_prints"]):
                pairs = _find_close_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                edges.append(compute_spanning_edges(pairs))
            nodes, roots = compute_spanning_edges(np.concatenate(edges, axis=1))
            yield pa.record_batch({"node": nodes, "root": roots})

    return (
        _candidate_tile_pairs(profiles, _profile_deltas(n_segments, max_distance))
        .join(tiles.toDF("other", "other_prints"), "other")
        .join(tiles, "tile")
        .select("prints", "other_prints")
        .mapInArrow(compare_tiles, "node long, root long")
    )


def _choose_segment_count(
    n_fingerprints: int, max_distance: int, tile_rows: int
) -> int:
    """Return the smallest segment count at which a typical profile's rows fit in one tile."""
    for n_segments, next_count in zip(_SEGMENT_COUNTS, _SEGMENT_COUNTS[1:]):
        bits = 64 // n_segments
        collision_probability = (math.comb(2 * bits, bits) / 4**bits) ** n_segments
        fits_in_tile = n_fingerprints * collision_probability <= tile_rows
        if (
            fits_in_tile
            or len(_profile_deltas(next_count, max_distance)) > _MAX_NEIGHBOURS
        ):
            return n_segments
    return _SEGMENT_COUNTS[-1]


def _popcount_profile(n_segments: int) -> Column:
    """Encode a fingerprint's per-segment popcounts as the digits of a single integer."""
    bits = 64 // n_segments
    counts = (
        F.bit_count(
            F.shiftrightunsigned(F.shiftleft("fingerprint", bits * segment), 64 - bits)
        )
        for segment in range(n_segments)
    )
    return sum(
        count.cast("long") * (bits + 1) ** segment
        for segment, count in enumerate(counts)
    )


def _profile_deltas(n_segments: int, max_distance: int) -> list[int]:
    """List the non-negative profile differences possible within ``max_distance`` bit flips."""
    weights = [(64 // n_segments + 1) ** segment for segment in range(n_segments)]
    deltas = {0}
    for _ in range(min(max_distance, 64)):
        deltas |= {
            delta + sign * weight
            for delta in deltas
            for weight in weights
            for sign in (-1, 1)
        }
    return sorted(delta for delta in deltas if delta >= 0)


def _candidate_tile_pairs(profiles: DataFrame, deltas: list[int]) -> DataFrame:
    """Return the unique (``tile``, ``other``) pairs that may contain near duplicates."""
    tile_index = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("number")
    tile_ids = profiles.select("profile", tile_index).select(
        F.struct("profile", "number").alias("tile")
    )
    delta_col = F.explode(
        F.array(*[F.lit(delta).cast("long") for delta in deltas])
    ).alias("step")
    profile_matches = F.col("tile.profile") + F.col("step") == F.col("other.profile")
    return (
        tile_ids.select("tile", delta_col)
        .join(
            tile_ids.toDF("other"), profile_matches & (F.col("tile") <= F.col("other"))
        )
        .drop("step")
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return non-identical fingerprint pairs within ``max_distance`` bits as a (2, n) array."""
    block_pairs = []
    block_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size]
        distances = np.bitwise_count((block[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= max_distance), len(right))
        block_pairs.append(np.stack([block[rows], right[columns]]))
    pairs = np.concatenate(block_pairs, axis=1)
    return pairs[:, pairs[0] != pairs[1]]
