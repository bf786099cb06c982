"""Scan text for credentials with a trigram index, using only built-in DataFrame functions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.corpus import select_id_and_text
from meterwise.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from meterwise.sources.storage import broadcast_if_small

_CHUNK_BYTES = 4096
_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    A match is dropped if its capture ``group`` (0: the full match) is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct ``(trigram, doc_id)`` pair.

    A trigram is the hash of three consecutive bytes of the lowercased text. Write the index sorted
    by ``trigram`` to reuse it for later scans with new rules. If it is left lazy, a scan's trigram
    filter is pushed down below the shuffle, so only the required posting lists are built.
    """
    content = F.lower("text").cast("binary").alias("content")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(_CHUNK_BYTES)
    )
    chunk = F.substring("content", F.col("start"), F.lit(_CHUNK_BYTES + 2)).alias(
        "chunk"
    )
    positions = F.when(
        F.length("chunk") > 2, F.sequence(F.lit(1), F.length("chunk") - 2)
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", content)
        .select("doc_id", "content", F.explode(starts).alias("start"))
        .select("doc_id", chunk)
        .select("doc_id", "chunk", F.explode(positions).alias("place"))
        .select(
            F.hash(F.substring("chunk", F.col("place"), F.lit(3))).alias("trigram"),
            "doc_id",
        )
        .distinct()
    )


def find_candidate_rules(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Intersect posting lists to find the matching query keys (``rules``) for each ``doc_id``."""
    trigrams = sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
    hashes = {trigram: F.hash(F.lit(trigram.encode())) for trigram in trigrams}

    def matches_query(query: Query) -> Column:
        clauses = (
            F.array(*[hashes[trigram] for trigram in sorted(clause)])
            for clause in query
        )
        return reduce(
            operator.or_,
            (F.size(F.array_except(required, "held")) == 0 for required in clauses),
        )

    candidate_ids = [
        F.when(matches_query(query), rule_id) for rule_id, query in queries.items()
    ]
    return (
        postings.filter(F.col("trigram").isin(*hashes.values()))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("held"))
        .select("doc_id", F.array_compact(F.array(*candidate_ids)).alias("rules"))
        .filter(F.size("rules") > 0)
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (kind, start, end) of detected secrets.

    Each pattern runs only on documents that match its trigram query, or on all documents if it has
    no required trigrams. ``postings`` is an optional precomputed :func:`build_trigram_index` result
    for the same documents.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start,
    then by rule order; spans from different rules may overlap. Null or empty text has no spans.
    There is one output row per input row, even with duplicate ids. Rows with a null id cannot be
    looked up in the index, so they are scanned with all rules.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rows = select_id_and_text(docs)
    if indexed_queries:
        postings = build_trigram_index(docs) if postings is None else postings
        rows = rows.join(
            broadcast_if_small(find_candidate_rules(postings, indexed_queries)),
            "doc_id",
            "left",
        )

    def is_candidate(rule_id: int) -> Column:
        if rule_id not in indexed_queries:
            return F.lit(True)
        return (
            F.array_contains("rules", rule_id).eqNullSafe(True)
            | F.col("doc_id").isNull()
        )

    spans_by_rule = [
        F.when(
            is_candidate(rule_id) & F.col("text").rlike(rule.pattern),
            _match_spans(rule, rule_id),
        )
        for rule_id, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule)))),
        lambda span: F.struct(
            F.get(kinds, span.rule).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return rows.select("doc_id", spans.alias("spans"))


def _match_spans(rule: Rule, rule_id: int) -> Column:
    """Compute (start, rule, end) for each match from the cumulative match and gap lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    end_deltas = F.zip_with(
        F.split("text", rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    hits = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
        _running_totals(F.array_compact(end_deltas)).alias("end"),
    )
    return F.transform(
        F.filter(hits, lambda hit: F.length(hit.value) >= rule.min_length),
        lambda hit: F.struct(
            (hit.end - F.length(hit.match)).alias("start"),
            F.lit(rule_id).alias("rule"),
            hit.end.alias("end"),
        ),
    )


def _running_totals(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    def compute_prefix_sums(array: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            sums = F.aggregate(
                F.slice(array, start, _SUM_BLOCK_SIZE), F.slice(acc, -1, 1), append_sum
            )
            return F.concat(acc, F.slice(sums, 2, _SUM_BLOCK_SIZE))

        starts = F.sequence(F.lit(1), F.size(array), F.lit(_SUM_BLOCK_SIZE))
        return F.slice(
            F.aggregate(starts, F.array(F.lit(0)), append_block), 2, F.size(array)
        )

    # Bind the array to a lambda argument so it is evaluated once rather than once per block.
    return F.transform(F.array(values), compute_prefix_sums)[0]
