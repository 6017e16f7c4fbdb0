"""An inverted trigram index that prefilters candidate documents for a regular expression search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and patterns are both lowercased, so one
index supports case-sensitive and case-insensitive patterns. All row-level processing runs in Spark SQL.
"""

import operator
import re
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.binding import let

_BLOCK_BYTES = 256
_MAX_CLASS_SIZE = 8
_MAX_EXPANSIONS = 32

# Patterns are parsed in Python but executed in Java, and the two interpret this syntax differently: intersected and
# nested character classes, vertical whitespace and numeric escapes, and the Unicode case and comments flags.
_UNSUPPORTED_SYNTAX = re.compile(
    r"&&|(?<!\\)\[(?:\\.|[^\]\\])*\[|\\[v\d]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A boolean query over `parts` (trigrams or subqueries), combined with AND if `needs_all` and OR otherwise."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        predicates = (
            (
                F.array_contains(doc_trigrams, p)
                if isinstance(p, str)
                else p.holds(doc_trigrams)
            )
            for p in self.parts
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


def trigram_query(pattern: str) -> Query | None:
    """Build a query satisfied by every text that matches `pattern`, or None if no required trigram can be derived."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, Warning):
        return None


def build_postings(documents: DataFrame) -> DataFrame:
    """Build the index, with one row per distinct (`trigram`, `doc_id`). A trigram is three bytes of lowercased `text`.

    Null texts and texts under three bytes produce no rows, and postings of rows with the same id are merged. For
    repeated searches, store the index sorted by trigram. If it is not stored, Spark keeps only the queried trigrams.
    """

    def split_overlapping_blocks(text_bytes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text_bytes), F.lit(1)), F.lit(_BLOCK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(text_bytes, start, _BLOCK_BYTES + 2)
        )

    # Split into blocks to bound the row size regardless of text length.
    blocks = let(F.lower("text").cast("binary"), split_overlapping_blocks)
    return (
        documents.select("doc_id", F.explode(blocks).alias("block"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(_BLOCK_BYTES))))
        .filter(F.col("start") + 2 <= F.length("block"))
        .select(
            F.substring("block", F.col("start"), 3).cast("string").alias("trigram"),
            "doc_id",
        )
        .filter(F.is_valid_utf8("trigram"))
        .distinct()
    )


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the `doc_id` of each document that matches any of `queries`, with the `names` of the matching queries.

    Posting lists are intersected by grouping on the document, so a trigram found in every document causes no skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("set"))
    )
    names = F.array_compact(
        F.array(
            *(
                F.when(query.holds(F.col("set")), name)
                for name, query in queries.items()
            )
        )
    )
    return doc_trigrams.select("doc_id", names.alias("names")).filter(
        F.size("names") > 0
    )


def _sequence_query(items: Sequence[tuple]) -> Query | None:
    """Build an AND query for a sequence of regex items, expanding consecutive items into literals where possible."""
    clauses, prefixes = [], {""}
    for opcode, operand in items:
        expansions = _expand_item(opcode, operand)
        if expansions is None:
            clauses += [
                _expansions_query(prefixes),
                _unexpanded_item_query(opcode, operand),
            ]
            prefixes = {""}
            continue
        if len(prefixes) * len(expansions) > _MAX_EXPANSIONS:
            clauses.append(_expansions_query(prefixes))
            prefixes = {""}
        prefixes = {prefix + suffix for prefix in prefixes for suffix in expansions}
    return _all_of([*clauses, _expansions_query(prefixes)])


def _unexpanded_item_query(opcode, operand) -> Query | None:
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, operand[-1]))
    is_repeat = opcode in (
        syntax.MAX_REPEAT,
        syntax.MIN_REPEAT,
        syntax.POSSESSIVE_REPEAT,
    )
    return (
        _sequence_query(operand[-1])
        if opcode is syntax.SUBPATTERN or is_repeat and operand[0]
        else None
    )


def _expand_item(opcode, operand) -> set[str] | None:
    """Return all lowercased strings a regex item can match, or None if they are too many, unknown or non-ASCII."""
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.RANGE and operand[1] - operand[0] < _MAX_CLASS_SIZE:
        return _bounded_union(
            _expand_item(syntax.LITERAL, code)
            for code in range(operand[0], operand[1] + 1)
        )
    if opcode is syntax.IN:
        return _bounded_union(
            (_expand_item(*member) for member in operand), _MAX_CLASS_SIZE
        )
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _bounded_union(map(_expand_sequence, operand[-1]))
    if opcode is syntax.MAX_REPEAT and operand[:2] == (0, 1):
        return _bounded_union([{""}, _expand_sequence(operand[-1])])
    return None


def _expand_sequence(items: Sequence[tuple]) -> set[str] | None:
    prefixes = {""}
    for item in items:
        expansions = _expand_item(*item)
        if expansions is None or len(prefixes) * len(expansions) > _MAX_EXPANSIONS:
            return None
        prefixes = {prefix + suffix for prefix in prefixes for suffix in expansions}
    return prefixes


def _bounded_union(
    alternatives: Iterable[set[str] | None], limit: int = _MAX_EXPANSIONS
) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives or len(union := set().union(*alternatives)) > limit
        else union
    )


def _expansions_query(expansions: set[str]) -> Query | None:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(expansions)
    )


def _all_of(parts: Iterable[Query | str | None]) -> Query | None:
    parts = tuple(dict.fromkeys(part for part in parts if part))
    return Query(True, parts) if parts else None


def _any_of(parts: Iterable[Query | None]) -> Query | None:
    parts = tuple(dict.fromkeys(parts))
    return None if None in parts else Query(False, parts)
