"""Tests for the report jobs on the sample tables and for the corpus pipeline."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from meterwise.llm import jobs, jobs_sql
from meterwise.llm.corpus import materialize
from meterwise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    library_encoder,
    preserves_input_columns,
)
from tests.support import executed_plans

REPORTS = {
    jobs.exact_duplicate_report: jobs_sql.EXACT_DUPLICATE_REPORT,
    jobs.contamination_report: jobs_sql.CONTAMINATION_REPORT,
}


def read_column_mapping(data_dir: str, table: str, *columns: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return dict(zip(*arrow_table.to_pydict().values()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return read_column_mapping(small_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_matches_reference_sql(spark, small_dir, job):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = conn.execute(REPORTS[job]).fetchall()
    assert sorted(map(tuple, job(spark, small_dir).collect())) == sorted(expected)


@pytest.mark.parametrize(
    "job", [jobs.secret_report, jobs.exact_duplicate_report, jobs.repeated_line_report]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, small_dir, job):
    with executed_plans(spark) as plans:
        job(spark, small_dir).collect()
    node_names = {node.split()[0] for plan in plans for node in plan}
    assert not [
        name
        for name in node_names
        if re.search("Python|Pandas|Arrow|Cartesian|Nested", name)
    ]
    # The word rarity lookup table must be referenced in place, not projected into every row.
    assert not [node for plan in plans for node in plan if "AS rarities" in node]


def test_toxicity_does_not_depend_on_held_out_labels(spark, small_dir, texts, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_column_mapping(small_dir, "labels", "doc_id", "toxic")
    flipped = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    flipped = create_small_dataframe(spark, flipped, "doc_id long, toxic int")
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    report = sorted(jobs.toxicity_report(spark, small_dir).collect())
    flipped_report = sorted(jobs.toxicity_report(spark, str(tmp_path)).collect())
    assert [row.score for row in report] == pytest.approx(
        [row.score for row in flipped_report]
    )
    assert [row[:2] for row in report] == [(n, is_held_out(n)) for n in sorted(texts)]
    assert all(row.predicted == (row.score >= 0.5) for row in report)


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, tmp_path):
    documents(spark, [(1, None), (2, "One TWO")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(jobs.near_duplicate_report(spark, str(tmp_path)).collect())
    assert report == [(1, "0" * 16, 1), (2, xxhash.xxh64_hexdigest(b"one two", 42), 2)]


def test_secret_spans_match_counts_and_source_text(spark, small_dir, texts):
    report = jobs.secret_report(spark, small_dir).where("spans != ''").collect()
    assert report
    for row in report:
        spans = [span.split(":") for span in row.spans.split(",")]
        assert len(spans) == row.n_assign + row.n_access + row.n_hex
        assert all(
            int(texts[row.doc_id][int(start) : int(end)], 16)
            for kind, start, end in spans
            if kind == "hex"
        )


def test_shard_sizes_and_checksums_match_source_text(spark, small_dir, texts):
    report = jobs.shard_report(spark, small_dir).collect()
    assert {row.doc_id: (row.size - 8, row.text_crc32) for row in report} == {
        doc_id: (len(text.encode()), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_token_checksums_match_reference_encoder(spark, small_dir, texts):
    encode = library_encoder(jobs.BYTE_TOKENIZER)
    checksums = dict(
        jobs.token_file_report(spark, small_dir).select("doc_id", "ids_crc32").collect()
    )
    assert checksums == {
        doc_id: checksum(encode(text)) for doc_id, text in texts.items()
    }
    encode = library_encoder(jobs.WORD_TOKENIZER)
    for segment in jobs.packing_report(spark, small_dir).collect():
        ids = encode(texts[segment.doc_id])
        assert segment.ids_crc32 == checksum(
            ids[segment.start : segment.start + segment.length]
        )


def test_each_stage_processes_previous_stage_output(spark, small_dir, texts):
    labels = read_column_mapping(small_dir, "labels", "doc_id", "toxic")
    item = max(
        read_column_mapping(small_dir, "benchmark", "item_id", "text").values(), key=len
    )
    line = "a line that two made-up documents have nearly in common"
    injected_rows = [
        (801, f"first\n{line}"),
        (802, f"{line} too\nsecond"),
        (803, item.replace(" ", "-")),
    ]
    docs = documents(
        spark, [*texts.items(), *injected_rows, *EDGE_CASE_ROWS]
    ).selectExpr("*", "0L AS n_chars")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, small_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and preserves_input_columns(rows)
        outputs[name] = {row.doc_id: row for row in rows}

    rejected_ids = labels.keys() - outputs["toxicity"].keys()
    assert len(rejected_ids) > sum(labels.values()) / 2 and all(
        labels[n] for n in rejected_ids
    )
    assert outputs["line_dedup"].keys() == outputs["toxicity"].keys()
    assert (outputs["line_dedup"][802].text, outputs["line_dedup"][802].n_chars) == (
        "second",
        6,
    )
    assert (
        sum(not (row.text or "").strip() for row in outputs["near_dedup"].values()) == 1
    )
    assert 803 in outputs["near_dedup"] and 803 not in outputs["decontamination"]
    segments = corpus_pipeline.pack(spark, docs, small_dir).collect()
    assert (
        {segment.doc_id for segment in segments}
        == outputs["decontamination"].keys()
        >= {801, 802, None}
    )


def test_pipeline_returns_no_segments_for_empty_input(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string",
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for table, schema in schemas.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
