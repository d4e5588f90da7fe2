"""Rule-based quality filtering with a failure bitmask, using only built-in Spark functions.

Texts are scanned once to compute metrics and evaluate every rule. The metrics table stores the metrics and one failure
bit per rule. A policy is a versioned mask over those bits, so applying another policy or running a rule ablation
reads only the metrics table, not the texts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deedbook.llm.corpus import text_or_empty
from deedbook.llm.expressions import WORD_PATTERN, let, find_matches
from deedbook.sources.scratch import written

# Failure condition for each rule. A rule's position is its bit index in stored metrics, so append new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_SYMBOL = r"[#*$%&|<>]"
_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\p{L})"
_BULLET_LINE = r"^\s*[-*•◦▪]\s"
_ELLIPSES = ("...", "…")


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. A version is never changed once it has been used."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def accepts(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed_rules").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy(
    "standard-1", (*BASE.rules, "short_words", "long_words", "symbols", "few_letters")
)
# Layout rules also reject valid texts, such as lists and short pages with repeated boilerplate.
PROSE = Policy(
    "prose-1", (*STANDARD.rules, "duplicate_lines", "bullet_lines", "ellipsis_lines")
)
POLICIES = (BASE, STANDARD, PROSE)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failed_rules`` to a new path or scratch space, and read them back.

    A null or empty text has all-zero metrics and fails only ``few_words``. A metric exactly at a threshold passes.
    Texts are never truncated. Null and duplicate ids are passed through, extra columns are ignored, and empty input
    produces an empty table. No shuffle is required.
    """
    return written(_evaluate_rules(docs, col("doc_id")), path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version that produced it to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.accepts(), "policy": lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that the policy accepts, with their columns unchanged, in a single pass."""
    return (
        _evaluate_rules(docs, struct("*").alias("row"))
        .filter(policy.accepts())
        .select("row.*")
    )


def rule_ablation(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each rule of each policy, count the documents that fail it and those kept with and without it.

    ``also_failed`` is the bitmask of all other rules failed by any document that fails this one. All results are
    derived from the counts per bitmask value. Empty input returns no rows.
    """
    policy_rules = [
        struct(*map(lit, (policy.version, rule, policy.mask, rule_bit(rule))))
        for policy in policies
        for rule in policy.rules
    ]
    failed_rules = col("failed_rules")
    bit = col("bit")
    fails_rule = failed_rules.bitwiseAND(bit) != 0
    policy_failures = failed_rules.bitwiseAND(col("mask"))

    def count_docs(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        metrics.groupBy("failed_rules")
        .count()
        .select(
            "*", inline(array(*policy_rules)).alias("policy", "rule", "mask", "bit")
        )
        .groupBy("policy", "rule")
        .agg(
            count_docs(fails_rule).alias("n_failed"),
            count_docs(policy_failures == 0).alias("n_kept"),
            count_docs(policy_failures.bitwiseAND(bitwise_not(bit)) == 0).alias(
                "n_kept_without"
            ),
            bit_or(when(fails_rule, failed_rules.bitwiseXOR(bit)).otherwise(0)).alias(
                "also_failed"
            ),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Select ``passthrough``, the metrics and ``failed_rules``. ``inline`` avoids recomputing metrics for each rule."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        find_matches(text, WORD_PATTERN),
        lambda words: let(
            lines, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )
    bits = (
        when(expr(condition), rule_bit(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return docs.select(passthrough, inline(array(metrics))).withColumn(
        "failed_rules", reduce(operator.add, bits)
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    """Return a struct of metrics for one text, given its words and non-blank lines."""

    def ends_with_ellipsis(line: Column) -> Column:
        return reduce(
            operator.or_,
            (rtrim(line, lit(" \t\r")).endswith(ellipsis) for ellipsis in _ELLIPSES),
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_LINE))),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Count the words covered by a repeated window. Only windows with duplicate hashes are compared as strings."""

    def window_at(start: Column) -> list[Column]:
        return [words[start + i] for i in range(width)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*window_at(start)), 32) + start

    def to_window_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        )

    hashed_windows = transform(
        sequence(lit(0), size(words) - width), pack_hash_and_start
    )
    candidates = transform(
        _find_duplicates(hashed_windows, lambda value: shiftright(value, 32)),
        to_window_struct,
    )
    duplicates = _find_duplicates(candidates, lambda window: window.words)
    covered = flatten(
        transform(
            duplicates, lambda window: sequence(window.start, window.start + width - 1)
        )
    )
    return when(size(words) > width, size(array_distinct(covered))).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), filter_duplicates)
