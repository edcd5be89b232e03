"""Build queries for the trigrams a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax tree
from Python's `re` module. Letters are lowercased to match the index. Unsupported constructs are
assumed to match anything, so a query may yield false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser

# Maximum size of the exact string set tracked for a subexpression.
_MAX_EXACT_STRINGS = 16
# Characters that have the same meaning in Python and Java regexes.
_PRINTABLE_ASCII = range(0x20, 0x7F)
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction: matches texts that satisfy every term."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction: matches texts that satisfy at least one term."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def all_of(terms: Iterable[Query]) -> Query:
    """Return the flattened conjunction of `terms`."""
    return _flatten_terms(AllOf, terms)


def any_of(terms: Iterable[Query]) -> Query:
    """Return the flattened disjunction of `terms`."""
    terms = set(terms)
    return MATCH_ALL if MATCH_ALL in terms else _flatten_terms(AnyOf, terms)


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    with warnings.catch_warnings(action="error"):
        try:
            return _as_query(_analyze_sequence(_parser.parse(pattern)))
        except (re.error, FutureWarning):
            return MATCH_ALL


def _flatten_terms(query_type: type, terms: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(term.terms if isinstance(term, query_type) else [term] for term in terms)
    )
    return next(iter(flattened)) if len(flattened) == 1 else query_type(flattened)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subexpression's exact string set to a query; return a query unchanged."""
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    required, exact_strings = [], {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if not isinstance(match_info, set):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, match_info)
            }
    return all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: int, argument) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _analyze_character_class([(opcode, argument)])
    if opcode is syntax.IN:
        if (syntax.LITERAL, ord("[")) in argument:
            raise re.error("in Java this may open a nested class")
        return _analyze_character_class(argument)
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        # Repetitions beyond the third add no new trigrams.
        prefix_info = _analyze_sequence(list(body) * min(min_repeats, 3))
        return (
            prefix_info if min_repeats == max_repeats <= 3 else _as_query(prefix_info)
        )
    return {""} if opcode in _ZERO_WIDTH_OPCODES else MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return any_of(map(_as_query, branches))


def _analyze_character_class(members: list[tuple]) -> set[str] | Query:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if first not in _PRINTABLE_ASCII or last not in _PRINTABLE_ASCII:
            return MATCH_ALL
        code_points.update(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    # Large classes such as the digits aren't selective: nearly every text has one of the trigrams.
    return characters if len(characters) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL
