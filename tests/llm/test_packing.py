import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from meterwise.llm.bm25 import ShardIndex, TermStatistics
from meterwise.llm.jobs import WORD_TOKENIZER
from meterwise.llm.packing import assemble_sequences, pack_sequences, retrieval_order
from meterwise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    library_encoder,
    generate_text,
    make_vocabulary,
)


def make_topic_documents(n_rows: int, n_topics: int) -> list[tuple]:
    """Generate documents from the vocabulary of topic ``doc_id % n_topics`` plus stop words."""
    rng = random.Random(9)
    words = make_vocabulary(rng, 40 * n_topics)
    topics = [["the", "of", *words[topic::n_topics]] for topic in range(n_topics)]
    return [
        (n, generate_text(rng, topics[n % n_topics], rng.randint(10, 40)))
        for n in range(n_rows)
    ]


def collect_sorted(segments_df) -> list:
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


def test_packs_each_token_once_and_fills_sequences(spark, encoder):
    rows = [
        *make_topic_documents(300, 6),
        *EDGE_CASE_ROWS,
        (9100, "very long text. " * 5000),
    ]
    docs = documents(spark, rows)
    segments = collect_sorted(pack_sequences(docs, encoder, 128, shard_bytes=12_000))
    reconstructed = []
    sequence_lengths = defaultdict(int)
    for segment in segments:
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, segment.offset) == (
            len(reconstructed[-1][2]),
            sequence_lengths[segment.sequence_id],
        )
        assert 0 < 4 * segment.length == len(segment.ids)
        reconstructed[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        sequence_lengths[segment.sequence_id] += segment.length

    encode = library_encoder(WORD_TOKENIZER)
    assert Counter(
        (doc_id, size, *ids) for doc_id, size, ids in reconstructed
    ) == Counter((doc_id, len(encode(text)), *encode(text)) for doc_id, text in rows)
    n_ranges = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert max(sequence_lengths.values()) == 128 and 1 < n_ranges < 10
    assert sum(size < 128 for size in sequence_lengths.values()) <= n_ranges
    assert segments == collect_sorted(
        pack_sequences(docs.repartition(5), encoder, 128, shard_bytes=12_000)
    )


def test_adjacent_documents_in_sequence_share_topic(spark, encoder):
    segments_df = pack_sequences(
        documents(spark, make_topic_documents(300, 10)), encoder, 512
    )
    sequences = assemble_sequences(segments_df).collect()
    same_topic = [
        a % 10 == b % 10 for row in sequences for a, b in pairwise(row.doc_ids)
    ]
    # Random order would give 0.1. Other topics only fill a window once its topic is exhausted.
    assert np.mean(same_topic) > 0.8
    assert Counter(len(row.ids) for row in sequences)[4 * 512] == len(sequences) - 1


@pytest.mark.parametrize("pad_to, padding", [(4, [70_000]), (2, [])])
def test_pads_short_sequences_without_truncating_long_ones(spark, pad_to, padding):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [(0, 1, 3, 7, serialize_ids(5, 6, 2)), (0, 0, 1, None, serialize_ids(2))]
    rows += [(1, 0, 3, 8, serialize_ids(9, 9, 2))]
    schema = "sequence_id long, offset long, length long, doc_id long, ids binary"
    sequences = assemble_sequences(
        create_small_dataframe(spark, rows, schema), pad_to, pad_id=70_000
    )
    assert sorted(sequences.collect()) == [
        (0, [None, 7], [0, 1], 4, serialize_ids(2, 5, 6, 2)),
        (1, [8], [0], 3, serialize_ids(9, 9, 2, *padding)),
    ]


def test_overflowing_document_seeds_next_window(spark):
    texts = ["ant bee", "yak", "bee fox", "fox owl", "ant bee cow", "owl"]
    index = ShardIndex(
        pa.array(texts), TermStatistics.of(documents(spark, enumerate(texts)))
    )
    assert retrieval_order(index, np.full(6, 4), 10, 0).tolist() == [0, 4, 2, 3, 1, 5]


def test_scores_match_bm25_formula_with_corpus_wide_statistics(spark):
    rows = [*make_topic_documents(200, 20), (200, "")]
    term_freqs = [Counter(text.split()) for _, text in rows]
    avg_doc_length = np.mean([tf.total() for tf in term_freqs])

    def score_term(term: str, tf: Counter) -> float:
        doc_freq = sum(term in doc_tf for doc_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    statistics = TermStatistics.of(documents(spark, rows))
    index = ShardIndex(pa.array([text for _, text in rows[100:]]), statistics)
    expected = [
        sum(score_term(term, tf) for term in term_freqs[103]) for tf in term_freqs[100:]
    ]
    assert index.scores(3) == pytest.approx(expected, rel=1e-5)


def test_empty_input_returns_no_segments(spark, encoder):
    assert pack_sequences(documents(spark, []), encoder).collect() == []
