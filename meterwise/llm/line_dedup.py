"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Uses only DataFrame functions. The prefix, length and positional filters are from Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). Extended prefixes for long lines
follow Wang et al. (2012), and the bitmap filter follows Sandes et al. (2017). None of the filters
produces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.corpus import select_id_and_text, materialize
from meterwise.sources.storage import broadcast_if_small, cached

# Number of hash slots for word counts, so the table size is independent of the corpus. Any fixed
# word ordering gives the same result, so collisions only add candidates.
_FREQUENCY_SLOTS = 2**20
# A word's sort key is one integer: its log-scaled frequency level, then this many hash bits.
_HASH_BITS = 31
_N_LEVELS = 128
# For every this many words in a line, the prefix length and the required overlap grow by one.
_WORDS_PER_EXTRA = 64
# Posting lists up to this length produce too few pairs to be worth pruning first.
_MAX_SHORT_POSTING_LIST = 16

_LINE_KEY = ["doc_id", "line_no"]


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find lines that match any earlier line in the corpus, and return the texts without them.

    Lines are split on line feeds and ordered by ``doc_id``, then position. Two lines match if their
    sets of lowercased, whitespace-separated words have a Jaccard similarity of at least
    ``threshold``. An earlier line counts even if it is itself removed. Blank lines are always kept.
    Words are compared by their 64-bit hashes.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal)
    and ``removed_lines`` (zero-based positions). A null text stays null and has no lines. Rows with
    a null id cannot be ordered and are left unchanged. Rows that share an id are treated as one
    document: identical rows get identical results, and a position kept in one is kept in all.
    """
    return _deduplicate_lines(docs.select("doc_id", "text"), threshold).select(
        "row.*",
        F.size("lines").alias("n_lines"),
        F.col("removed").alias("removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines flagged by :func:`find_repeated_lines`, preserving all rows and columns."""
    return _deduplicate_lines(docs, threshold).select("row.*")


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each ``row`` with deduplicated text, original ``lines`` and ``removed`` positions."""
    first_occurrences = find_first_occurrences(docs, threshold)
    lines_to_keep = first_occurrences.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("kept")
    )
    lines = F.coalesce(F.split(F.col("row.text").cast("string"), "\n"), F.array())
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    removed_positions = F.filter(
        F.array_except(positions, F.coalesce("kept", F.array())),
        lambda pos: F.col("doc_id").isNotNull() & F.get("lines", pos).rlike(r"\S"),
    )
    remaining_positions = F.array_except(positions, "removed")
    deduped_text = F.array_join(
        F.transform(remaining_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    text = F.when(F.size("removed") > 0, deduped_text).otherwise(F.col("row.text"))
    return (
        docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
        .join(lines_to_keep.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", lines)
        .withColumn("removed", removed_positions)
        .withColumn("row", F.col("row").withField("text", text))
    )


def find_first_occurrences(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of non-blank lines that match no earlier line.

    One match is enough to mark a line as a duplicate, so large clusters are never expanded into all
    pairs. Exact duplicates are reduced to their first occurrence, starting before the shuffle. A
    semi-join then keeps the postings that have at least one candidate. These are first compared
    with the heads of long posting lists, which resolves most of each cluster, and only the
    unmatched postings are joined with the full lists.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.1 and 1")
    min_jaccard = Fraction(threshold).limit_denominator(1000)
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with cached(_build_word_sets(texts)) as all_lines:
        lines = all_lines.filter(F.size("words") > 0)
        signatures = materialize(
            _build_line_signatures(lines, _build_frequency_table(lines), min_jaccard)
        )
        postings = materialize(
            _filter_candidate_postings(
                _build_postings(signatures, min_jaccard), min_jaccard
            )
        )
        head_matches = _find_matching_lines(
            postings,
            broadcast_if_small(_get_posting_list_heads(postings)),
            lines,
            min_jaccard,
        )
        unmatched_postings = postings.join(
            broadcast_if_small(head_matches), _LINE_KEY, "left_anti"
        )
        duplicates = head_matches.union(
            _find_matching_lines(unmatched_postings, postings, lines, min_jaccard)
        )
    return signatures.select(_LINE_KEY).join(
        broadcast_if_small(duplicates), _LINE_KEY, "left_anti"
    )


def _build_word_sets(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its distinct ``words`` as 64-bit hashes."""
    line = F.col("line")
    # Splitting on a single character avoids regex matching and takes half the time.
    has_other_whitespace = F.greatest(*[line.contains(char) for char in "\t\v\f\r"])
    tokens = F.when(has_other_whitespace, F.split(line, r"\s")).otherwise(
        F.split(line, " ")
    )
    hashes = F.array_distinct(F.transform(tokens, lambda word: F.xxhash64(word)))
    lines = F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line")
    words = F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("words")
    return texts.select("doc_id", lines).select(*_LINE_KEY, words)


def _hash_slot(word: Column) -> Column:
    return word.bitwiseAND(_FREQUENCY_SLOTS - 1).cast("int")


def _build_frequency_table(lines: DataFrame) -> DataFrame:
    """Build a single-row table with an array of log-scaled frequency levels, indexed by hash slot.

    Unused slots get level 0 to keep the array dense. Levels are stored as the high bits of a
    sort key.
    """
    all_slots = lines.sparkSession.range(_FREQUENCY_SLOTS).withColumn("level", F.lit(0))
    entries = (
        lines.select(F.explode_outer("words").alias("word"))
        .groupBy(_hash_slot(F.col("word")).alias("slot"))
        .agg(F.floor(2 * F.log2(F.count("*"))).alias("level"))
        .union(all_slots)
        .groupBy("slot")
        .agg((F.col("slot") * _N_LEVELS + F.max("level")).alias("entry"))
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    levels = F.transform(
        sorted_entries, lambda entry: F.shiftleft(entry % _N_LEVELS, _HASH_BITS)
    )
    return materialize(entries.agg(levels.alias("levels")))


def _extra_words(size: Column) -> Column:
    return F.floor(size / _WORDS_PER_EXTRA)


def _build_line_signatures(
    lines: DataFrame, frequency_table: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compute ``size``, parity ``bitmap`` and ``prefix`` for each distinct line's first occurrence.

    The prefix stores 31 bits of each word's hash; collisions can only add candidates.
    """

    def build_sort_keys(levels: Column) -> Column:
        def to_sort_key(word: Column) -> Column:
            # Non-nullable keys are sorted as primitives, which is much faster.
            level = F.coalesce(levels[_hash_slot(word)], F.lit(0))
            return level.bitwiseOR(F.shiftrightunsigned(word, 64 - _HASH_BITS))

        return F.transform("words", to_sort_key)

    def flip_bit(bitmap: Column, word: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), _hash_slot(word))
        )

    size = F.size("words").cast("long")
    max_missing = F.floor(
        size
        * (min_jaccard.denominator - min_jaccard.numerator)
        / min_jaccard.denominator
    )
    sort_keys = F.transform(F.array("rarities"), build_sort_keys)[0]
    prefix = F.slice(
        F.sort_array(sort_keys), 1, (max_missing + 1 + _extra_words(size)).cast("int")
    )
    bitmap = F.aggregate("words", F.lit(0).cast("long"), flip_bit)
    digest = [F.xxhash64(F.lit(half), "words").alias(half) for half in ("high", "low")]
    # Spark pushes the top-1 filter on this window into each task, before the shuffle.
    occurrence_number = F.row_number().over(
        Window.partitionBy("high", "low").orderBy(*_LINE_KEY)
    )
    # A scalar subquery keeps the table out of the plan string, of which Spark retains many copies.
    return (
        lines.withColumn("rarities", frequency_table.scalar())
        .select(
            *_LINE_KEY,
            *digest,
            size.alias("size"),
            bitmap.alias("bitmap"),
            prefix.alias("prefix"),
        )
        .withColumn("copy", occurrence_number)
        .filter(F.col("copy") == 1)
        .drop("high", "low", "copy")
    )


def _build_postings(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Emit one posting per prefix word and size band, hashed together into the ``token`` join key.

    Two lines join in the band of the shorter one, so each line is indexed under the bands of all
    sizes up to its own that pass the length and positional filters.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    size = F.col("size")
    min_size = F.ceil(size * numerator / denominator)
    max_size = (
        F.floor(
            (size - F.col("place") + _extra_words(size))
            * (denominator + numerator)
            / numerator
        )
        - size
    )
    bands = F.sequence(
        *(F.floor(F.log2(n)) for n in (min_size, F.least(size, max_size)))
    )
    columns = [*_LINE_KEY, "size", "bitmap", "place"]
    return (
        signatures.select(
            "*", F.posexplode_outer("prefix").alias("place", "word")
        ).select(*columns, "word", F.explode(bands).alias("band"))
        # Non-nullable columns let the join skip null checks for every pair.
        .select(
            *[F.coalesce(name, F.lit(0)).alias(name) for name in columns],
            F.hash("word", "band").alias("token"),
        )
    )


def _is_candidate_pair(min_jaccard: Fraction) -> Column:
    """Check that postings ``a`` and ``b`` pass the prefix, bitmap, length and position filters."""
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    sizes = (F.col("a.size"), F.col("b.size"))
    total_size = sizes[0] + sizes[1]
    min_size = F.least(*sizes)
    hamming_distance = F.bit_count(F.col("a.bitmap").bitwiseXOR(F.col("b.bitmap")))
    remaining_words = F.least(sizes[0] - F.col("a.place"), sizes[1] - F.col("b.place"))
    return (
        (F.col("a.token") == F.col("b.token"))
        & (
            hamming_distance * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
        & (min_size * denominator >= F.greatest(*sizes) * numerator)
        & (
            (remaining_words + _extra_words(min_size)) * (denominator + numerator)
            >= total_size * numerator
        )
    )


def _precedes(left_alias: str, right_alias: str) -> Column:
    left_id = F.col(f"{left_alias}.doc_id")
    right_id = F.col(f"{right_alias}.doc_id")
    is_earlier_line = F.col(f"{left_alias}.line_no") < F.col(f"{right_alias}.line_no")
    return (left_id < right_id) | ((left_id == right_id) & is_earlier_line)


def _filter_candidate_postings(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep the postings that form a candidate pair with a posting from another line."""
    join_condition = _is_candidate_pair(min_jaccard) & (
        _precedes("a", "b") | _precedes("b", "a")
    )
    return postings.alias("a").join(
        postings.hint("merge").alias("b"), join_condition, "left_semi"
    )


def _get_posting_list_heads(postings: DataFrame) -> DataFrame:
    """Return the earliest posting in each long posting list."""
    list_sizes = postings.groupBy("token").count()
    long_lists = broadcast_if_small(
        list_sizes.filter(F.col("count") > _MAX_SHORT_POSTING_LIST)
    )
    first_posting = F.min(F.struct(*_LINE_KEY, "size", "bitmap", "place")).alias("head")
    heads = (
        postings.join(long_lists, "token", "left_semi")
        .groupBy("token")
        .agg(first_posting)
    )
    return heads.select("token", "head.*")


def _find_matching_lines(
    probes: DataFrame, index: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find lines in ``probes`` that match an earlier line in ``index``, verified on word sets."""
    earlier_key = ["earlier_id", "earlier_no"]
    candidates = materialize(
        probes.alias("a")
        .join(index.alias("b"), _is_candidate_pair(min_jaccard) & _precedes("b", "a"))
        .select(
            "a.doc_id",
            "a.line_no",
            "b.doc_id",
            "b.line_no",
            F.least("a.size", "b.size"),
        )
        .toDF(*_LINE_KEY, *earlier_key, "shorter")
        .groupBy(*_LINE_KEY, *earlier_key, "shorter")
        .count()
        .filter(F.col("count") > _extra_words(F.col("shorter")))
    )
    candidate_keys = (
        candidates.select(_LINE_KEY).union(candidates.select(earlier_key)).distinct()
    )
    word_sets = materialize(
        lines.join(broadcast_if_small(candidate_keys), _LINE_KEY, "left_semi")
    )
    overlap = F.size(F.array_intersect("words", "earlier_words")).cast("long")
    total_size = F.size("words").cast("long") + F.size("earlier_words")
    return materialize(
        candidates.join(word_sets.toDF(*earlier_key, "earlier_words"), earlier_key)
        .join(word_sets, _LINE_KEY)
        .filter(
            overlap * (min_jaccard.denominator + min_jaccard.numerator)
            >= total_size * min_jaccard.numerator
        )
        .select(_LINE_KEY)
    ).distinct()
