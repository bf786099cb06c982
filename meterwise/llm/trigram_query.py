"""Extract the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a set of
alternatives (OR), each a set of required trigrams (AND). Trigrams are lower-case ASCII.
"""

from re import _constants as syntax
from re import _parser

Query = frozenset[frozenset[str]]

# A single alternative with no required trigrams, so every text is a candidate.
MATCH_ALL: Query = frozenset({frozenset()})

# Conditions that exceed these limits are dropped, which can only add candidates.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_ALTERNATIVES = 64

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern must use only syntax common to Python and Java and must not match the empty string.
    """
    parsed = _parser.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"the pattern {pattern!r} can match the empty string")
    return _sequence_query(parsed)


def _sequence_query(sequence) -> Query:
    query, literals = MATCH_ALL, {""}
    for node in sequence:
        expansions = _expand_node(node)
        if extended := _concat_string_sets(literals, expansions):
            literals = extended
        else:
            query = _and_queries(query, _strings_to_query(literals))
            query = query if expansions else _and_queries(query, _node_query(node))
            literals = expansions or {""}
    return _and_queries(query, _strings_to_query(literals))


def _node_query(node) -> Query:
    """Build the query for a node that matches too many strings to enumerate."""
    opcode, value = node
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _simplify_query(
            {trigrams for branch in value[1] for trigrams in _sequence_query(branch)}
        )
    return MATCH_ALL


def _expand_node(node) -> set[str] | None:
    """Return all strings a node matches, lower-cased, or None if too many or unknown."""
    opcode, value = node
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.IN:
        return _union_string_sets(
            [_expand_node(member) for member in value], _MAX_CHAR_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union_string_sets(
            [_expand_sequence(branch) for branch in value[1]], _MAX_ALTERNATIVES
        )
    if opcode in _REPEATS and value[1] <= _MAX_CHAR_CLASS_SIZE:
        min_count, max_count, body = value
        repetitions = [
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        ]
        return _union_string_sets(repetitions, _MAX_ALTERNATIVES)
    return None


def _expand_sequence(sequence) -> set[str] | None:
    expansions = {""}
    for node in sequence:
        expansions = _concat_string_sets(expansions, _expand_node(node))
    return expansions


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        not prefixes
        or not suffixes
        or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(
    string_sets: list[set[str] | None], limit: int
) -> set[str] | None:
    if None in string_sets:
        return None
    strings = set().union(*string_sets)
    return strings if len(strings) <= limit else None


def _strings_to_query(strings: set[str]) -> Query:
    return _simplify_query(
        {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings}
    )


def _and_queries(left: Query, right: Query) -> Query:
    combined = _simplify_query(
        {left_alt | right_alt for left_alt in left for right_alt in right}
    )
    return combined if len(combined) <= _MAX_ALTERNATIVES else left


def _simplify_query(alternatives: set[frozenset[str]]) -> Query:
    """Drop redundant alternatives that are strict supersets of another."""
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )
