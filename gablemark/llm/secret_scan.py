"""Detect and redact credentials in text using only Spark SQL.

A trigram index prefilters the documents, so each rule's pattern runs only on its candidates. Rules with no required
trigrams, such as a run of hexadecimal digits, fall back to a full scan.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.binding import let
from gablemark.llm.trigram_index import build_postings, find_candidates, trigram_query
from gablemark.storage.scratch import materialize
from gablemark.storage.table import quoted

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as capture `group` of each leftmost, non-overlapping match of a Java regex `pattern`.

    A match must be non-empty and end with the group; put any trailing context in a lookahead. Secrets shorter than
    `min_length` characters are dropped, and their matches are not rescanned. With `whole_match`, the span also covers
    the part of the match before the group, such as the name that the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 1, 3),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the `spans` of the secrets detected in `text`, one row per input row.

    Each span has a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets. Spans are sorted by
    start, then by the order of `rules`. Null and empty texts have no spans; long texts are scanned in full. Rows with
    null or duplicate ids each get the spans of their own text. Other columns are ignored, and empty input produces
    empty output.

    `postings` is a precomputed index of these documents. If omitted, the part the rules need is built on the fly.
    """
    rows, spans = _with_spans(documents.select("doc_id", "text"), rules, postings)
    return rows.select("document.doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each span detected by `scan_secrets` with `mask`, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    rows, spans_col = _with_spans(documents, rules, postings)
    columns = {name: F.col(f"document.{quoted(name)}") for name in documents.columns}
    text = F.col("document.text")
    columns["text"] = let(
        spans_col,
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(text, spans, mask)
        ).otherwise(text),
    )
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Return the documents, aliased as `document` and joined to their candidate rules, and a column of their spans."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and a different kind to each.")
    queries = {
        rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))
    }
    rows = documents.alias("document")
    if queries:
        # Materialize the candidates so their size is known. If they can be broadcast, the texts are not shuffled.
        candidates = materialize(
            find_candidates(
                build_postings(documents) if postings is None else postings, queries
            )
        )
        rows = rows.join(
            candidates.alias("found"),
            F.col("document.doc_id").eqNullSafe(F.col("found.doc_id")),
            "left",
        )

    text, rule_spans = F.col("document.text"), []
    for rank, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("found.names", rule.kind)
            if rule.kind in queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate,
                F.when(text.rlike(rule.pattern), _find_rule_spans(text, rule, rank)),
            )
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    return rows, F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Compute a rule's spans from cumulative gap and match lengths, since Spark SQL cannot list match offsets."""
    matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    deltas = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.whole_match else secret),
        )

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    ends = _prefix_scan(F.array_compact(deltas), operator.add)
    lengths = F.zip_with(matches, secrets, get_span_length)
    return F.filter(
        F.zip_with(ends, lengths, build_span), lambda span: span["start"].isNotNull()
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # Slicing a character array is linear in the slice length, whereas each substring would scan from the text's start.
    running_max_ends = _prefix_scan(
        F.transform(spans, lambda span: span["end"]), F.greatest
    )
    return let(
        F.split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: build_masked_text(chars, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative array in a logarithmic number of passes."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))"),
        values,
        apply_stride,
    )
