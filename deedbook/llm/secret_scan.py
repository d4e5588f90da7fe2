"""Detect and redact secrets with regex patterns and sliding-window entropy, using only built-in Spark functions.

Patterns detect secrets with a known format. Beyond those, every long run of one character class is a candidate. A
candidate is reported if the Shannon entropy of any sliding window over it reaches the class's threshold, unless it
matches the allow-list. Each row is processed independently, so there is no shuffle.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    position,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from deedbook.llm.corpus import text_or_empty
from deedbook.llm.expressions import let, find_matches, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that reports the full match if the secret has at least ``min_length`` characters.

    The secret is capture group ``group``, which must be at the end of the match.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that reports a run of ``alphabet`` characters if any ``window`` reaches ``min_entropy`` bits."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)

# Each threshold detects about 95% of single windows of random characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.35),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|x{8}",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^[A-Z/_-]+$",  # uppercase words and constants
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[/_-][a-z]?[0-9]{1,4}+|[/_-])++$",  # words, identifiers and paths
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace a ``spans`` column holding the ``secret_spans`` of each row's full text.

    Null or empty texts have no spans. Other columns and duplicate rows are preserved, and empty input returns no rows.
    """
    # Spark evaluates a generator (explode) only once, however often downstream expressions reference its output.
    return docs.withColumn(
        "spans", explode(array(secret_spans(text_or_empty(), classes, allow_list)))
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``mask``. Overlapping secrets get a single mask.

    In an assignment, only the value is masked. Texts without secrets (including nulls) and all other columns are
    unchanged.
    """
    text = col("text")
    spans = secret_spans(text_or_empty(), classes, allow_list)
    secret_ranges = sort_array(
        transform(
            spans,
            lambda span: struct(span.secret.alias("start"), span.end.alias("end")),
        )
    )
    redacted = let(
        secret_ranges,
        lambda ranges: when(
            size(ranges) > 0, _mask_spans(text, ranges, mask)
        ).otherwise(text),
    )
    return docs.withColumn("text", explode(array(redacted)))


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``kind, start, end, secret`` structs, sorted by start and then by rule order.

    Offsets are zero-based code points, ``end`` is exclusive, and ``secret`` is the offset of the secret value itself.
    Each kind is scanned independently, so spans of different kinds may overlap. An allow-list match anywhere in a
    candidate suppresses its entropy finding; matches of ``PATTERNS`` are never suppressed.
    """

    def find_pattern_spans(rule: SecretPattern) -> Column:
        return _find_match_spans(
            text,
            rule.pattern,
            rule.group,
            lambda secret: length(secret) >= rule.min_length,
        )

    def find_entropy_spans(rule: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = reduce(
                operator.or_, map(candidate.rlike, allow_list), lit(False)
            )
            return ~is_allowed & (
                max_window_entropy(candidate, rule.alphabet, rule.window)
                >= rule.min_entropy
            )

        return _find_match_spans(
            text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", 0, is_secret
        )

    def label_spans(spans: Column, order: int, kind: str) -> Column:
        def add_sort_key(span: Column) -> Column:
            offsets = (span[name].alias(name) for name in ("start", "end", "secret"))
            return struct(
                span.start,
                lit(order),
                struct(lit(kind).alias("kind"), *offsets).alias("span"),
            )

        return transform(spans, add_sort_key)

    findings = {rule.kind: find_pattern_spans(rule) for rule in PATTERNS} | {
        rule.kind: find_entropy_spans(rule) for rule in classes
    }
    return sort_array(
        concat(
            *(
                label_spans(findings[kind], order, kind)
                for order, kind in enumerate(findings)
            )
        )
    )["span"]


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over all sliding windows of ``candidate``.

    The candidate must contain only characters from ``alphabet`` and be at least ``window`` characters long.

    With counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step changes two counts, so the
    sum is updated incrementally. The terms are fixed-point integers, so rounding error does not accumulate.
    """
    scale = 2**40
    terms = [
        0,
        *(round(count * math.log2(count) * scale) for count in range(1, window + 1)),
    ]
    # deltas[c] is the change in the sum when a count goes from c to c + 1.
    deltas = expr(
        f"array({', '.join(f'{after - before}L' for before, after in zip(terms, terms[1:]))})"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            decrement = when(outgoing >= 0, deltas[acc.counts[outgoing] - 1]).otherwise(
                0
            )
            total = (
                acc.total
                - decrement
                + deltas[acc.counts[incoming] - (incoming == outgoing).cast("int")]
            )
            counts = transform(
                acc.counts,
                lambda n, k: n
                + (k == incoming).cast("int")
                - (k == outgoing).cast("int"),
            )
            return make_state(
                counts, total, when(i >= window - 1, least(acc.least, total))
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(None).cast("long"),
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial, slide_window
        ).least

    symbols = transform(
        split(candidate, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(symbols, min_window_sum) / (scale * window)


def _find_match_spans(
    text: Column, pattern: str, group: int, is_secret: Callable[[Column], Column]
) -> Column:
    """Return the spans of the matches that satisfy ``is_secret``.

    Spark does not expose match offsets, so they are computed as a prefix sum of gap and match lengths.
    """

    def to_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern, group) if group else match
        offsets = {
            "start": end - length(match),
            "end": end,
            "secret": end - length(secret),
        }
        return when(
            is_secret(secret),
            struct(*(offset.alias(name) for name, offset in offsets.items())),
        )

    def locate_matches(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = zip_with(
            matches, prefix_scan(array_compact(strides), operator.add), to_span
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return let(find_matches(text, pattern), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the segments between spans with ``mask``. Slicing fixed-width UTF-32 avoids scanning for each offset."""

    def slice_text(encoded: Column, start: Column, end: Column) -> Column:
        segment = substring(encoded, 4 * start + 1, 4 * (end - start))
        return when(
            start <= end, decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")
        )

    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda encoded: array_join(
            zip_with(starts, ends, lambda start, end: slice_text(encoded, start, end)),
            mask,
        ),
    )
