import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterwise.llm.ranges import range_partition_id, sample_splitters
from tests.llm.corpora import EDGE_CASE_ROWS, documents, preserves_input_columns


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_boundaries(spark, keep, choose):
    rng = random.Random(2)
    texts = ["the crowded text"] * 300 + [
        f"a long common beginning {n % 150}" for n in range(500)
    ]
    texts += ["x" * 100_000 + suffix for suffix in "aab"] + [
        "The crowded text",
        "the crowded text ",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "the crowded text")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)

    result = find_exact_duplicates(
        documents(spark, rows), keep, range_bytes=4000
    ).collect()
    assert Counter(
        (r.text_sha256, r.doc_id, r.keep_id, r.group_size) for r in result
    ) == Counter(
        (digest, doc_id, choose(set(ids) - {None}, default=None), len(ids))
        for digest, ids in groups.items()
        for doc_id in ids
    )
    assert sorted(row.text_sha256 for row in result if row.kept) == sorted(groups)
    assert all(row.doc_id == row.keep_id for row in result if row.kept)


def test_deduplicates_on_normalised_text_and_returns_original_text(spark):
    docs = documents(
        spark, [(3, "SAME"), (2, "Same"), (5, "other"), (6, None), (7, "")]
    )
    deduplicated = drop_exact_duplicates(docs, normalize=F.lower).collect()
    assert {row.doc_id: row.text for row in deduplicated} == {
        2: "Same",
        5: "other",
        6: None,
    }
    assert preserves_input_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_range_partitions_are_ordered_and_balanced(spark):
    docs = documents(spark, [(n, "x" * 36) for n in range(3000)])
    keyed_df = docs.withColumn("key", F.lpad(F.col("doc_id").cast("string"), 4, "0"))
    splitters = sample_splitters(keyed_df, F.col("key"), 30_000, 100)
    assignments_df = keyed_df.select("key", range_partition_id("key", splitters))
    partition_ids = [
        partition_id for _, partition_id in sorted(assignments_df.collect())
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == set(
        range(len(splitters) + 1)
    )
    assert max(Counter(partition_ids).values()) < 600
