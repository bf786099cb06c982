from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm.sharding import (
    draw_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, preserves_input_columns

ROWS = [(n, "a copy" if n % 3 else f"text {n}") for n in range(1200)] + EDGE_CASE_ROWS


def test_shards_have_exact_sizes_and_contiguous_slots(spark):
    rows = [*ROWS, (5000, "long " * 200_000)]
    docs = documents(spark, rows).withColumn("slot", F.lit("replaced"))
    sharded_rows = shuffle_into_shards(docs, 7, partition_rows=50).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted(row.slot * 7 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert preserves_input_columns(sharded_rows)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(docs, seed: int) -> list:
        sharded_df = shuffle_into_shards(docs, 4, seed, partition_rows=100)
        return [
            row.doc_id
            for row in sorted(sharded_df.collect(), key=lambda r: (r.shard, r.slot))
        ]

    docs = documents(spark, ROWS[:1200])
    baseline_order = get_shuffled_ids(docs, 1)
    assert baseline_order == get_shuffled_ids(docs.repartition(5), 1)
    for other_order in (range(1200), get_shuffled_ids(docs, 2)):
        assert (
            abs(np.corrcoef(np.argsort(baseline_order), np.argsort(other_order))[0, 1])
            < 0.1
        )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards_leave_trailing_shards_empty(spark, n_rows):
    sharded_rows = shuffle_into_shards(documents(spark, ROWS[:n_rows]), 24).collect()
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (n, 0) for n in range(n_rows)
    ]


def test_separately_sampled_allocation_rows_match_marginal_totals():
    source_sizes = np.array([5, 0, 40, 3, 12]) * 10**9
    target_sizes = np.array([20, 20, 20]) * 10**9
    matrix = np.array(
        [
            sample_allocation_row(source_sizes, target_sizes, source, 7)
            for source in range(5)
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    first_group_counts = [
        draw_hypergeometric(rng, np.array([3, 2, 2]), 3)[0] for _ in range(7000)
    ]
    assert np.bincount(first_group_counts) / 7000 == pytest.approx(
        np.array([4, 18, 12, 1]) / 35, abs=0.02
    )
