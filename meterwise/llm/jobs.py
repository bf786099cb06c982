"""Jobs that run each corpus operator on all ``documents`` and return a compact per-row report."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.corpus import in_fold, read_corpus_table, text_or_empty
from meterwise.llm.decontamination import find_contamination
from meterwise.llm.exact_dedup import find_exact_duplicates
from meterwise.llm.line_dedup import find_repeated_lines
from meterwise.llm.lm_scoring import score_language
from meterwise.llm.packing import pack_sequences
from meterwise.llm.secret_scan import BASE_RULES, scan_secrets
from meterwise.llm.sharding import shuffle_into_shards
from meterwise.llm.simhash import find_near_duplicates
from meterwise.llm.subwords import SubwordEncoder, resolve_tokenizer_path
from meterwise.llm.token_files import read_token_files, write_token_files
from meterwise.llm.toxicity import fit_toxicity, score_toxicity
from meterwise.sources.storage import new_scratch_path

# Tokenizer file names, resolved against the job's tokenizer_dir or TOKENIZER_DIR.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# The fold (one of five) that each model holds out from training.
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_report(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into row-balanced shards.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` is the balancing criterion, and
    ``grown_shard`` is null because changing the shard count requires a new shuffle.
    """
    return shuffle_into_shards(read_corpus_table(spark, data_dir), n_shards).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, keeping the largest id in each group."""
    docs = read_corpus_table(spark, data_dir)
    return find_exact_duplicates(docs, keep="largest").drop("row_hash")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text without near-duplicates of earlier lines, and the removed line numbers."""
    docs = read_corpus_table(spark, data_dir)
    return find_repeated_lines(docs).withColumn("n_removed", F.size("removed_lines"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with ten-word ``benchmark`` windows, and the items matched."""
    docs = read_corpus_table(spark, data_dir)
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in 4,096-token sequences and its token id checksum."""
    encoder = SubwordEncoder(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    chunks = pack_sequences(read_corpus_table(spark, data_dir), encoder)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity model's training ``labels``, excluding the test fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's log probability under models trained without the ``held_out`` fold."""
    encoder = SubwordEncoder(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return score_language(
        read_corpus_table(spark, data_dir), encoder, in_fold(LANGUAGE_TEST_FOLD)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    return find_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as ORC, then read them back to report per-document offsets and checksums.

    If ``output_dir`` is omitted, the files are temporary and last until the application exits.
    """
    path = output_dir or new_scratch_path(spark)
    encoder = SubwordEncoder(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    write_token_files(read_corpus_table(spark, data_dir), path, encoder)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(compute_checksums, schema)
