"""Heuristic quality filtering: threshold rules compiled into a single projection of built-in Spark functions.

A rule bounds one of the `COUNT_EXPRESSIONS` of a text, or the ratio of two. The text is split into words and
lines once, only the referenced counts are computed, and ratios are compared as exact integer products. There is
no shuffle and no row leaves the JVM. Words are delimited by ASCII whitespace. Lines are delimited by line
feeds, and blank lines are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from functools import partial
from math import inf, isnan
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hourbridge.functions import expand_struct_once
from hourbridge.llm.corpus import named, repartition_if_small

REPEAT_WINDOW = 8
MAX_RULES = 1_000
THRESHOLD_DENOMINATOR = 10**6
COUNT_LIMIT = 2**31
PUNCTUATION_CHARS = ".,;:!?\"'()"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class Rule(NamedTuple):
    """A text passes if ``measure``, optionally divided by ``per``, is within the inclusive bounds.

    A bound is ignored if it is None, NaN (a missing value in pandas), -inf for ``at_least`` or inf for ``at_most``.
    A ratio of 0/0 passes. ``applies_to`` is a SQL predicate on the document's columns, such
    as ``lang = 'de'``; rows for which it is false or null pass.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    applies_to: str | None = None


# Baseline requirements for any text: a minimum length and limited repetition.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", "n_words", at_most=0.3),
)
# Most thresholds come from Rae et al., "Scaling language models" (2021), appendix A.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.2),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


class _TokenizedText(NamedTuple):
    text: Column
    words: Column
    lines: Column
    stop_words: list[str]

    def characters(self, kind: str) -> Column:
        return length(regexp_replace(self.text, f"[^{kind}]++", ""))

    def words_like(self, pattern: str) -> Column:
        return regexp_count(concat(lit(" "), self.text), lit(rf"\s{pattern}(?!\S)"))

    def lines_like(self, pattern: str) -> Column:
        return size(F.filter(self.lines, lambda line: line.rlike(pattern)))

    def is_stop_word(self, word: Column) -> Column:
        return lower(btrim(word, lit(PUNCTUATION_CHARS))).isin(self.stop_words)


COUNT_EXPRESSIONS: dict[str, Callable[[_TokenizedText], Column]] = {
    "text_chars": lambda tokens: length(tokens.text),
    "n_words": lambda tokens: size(tokens.words),
    "word_chars": lambda tokens: _total_length(tokens.words),
    "n_symbols": lambda tokens: tokens.characters("#*$%&|<>"),
    "n_digits": lambda tokens: tokens.characters("0-9"),
    "n_capitals": lambda tokens: tokens.characters(r"\p{Lu}"),
    "n_letterless_words": lambda tokens: tokens.words_like(r"[^\s\p{L}]++"),
    "n_stop_words": lambda tokens: size(F.filter(tokens.words, tokens.is_stop_word)),
    "n_distinct_words": lambda tokens: size(array_distinct(tokens.words)),
    "n_repeat_words": lambda tokens: _count_repeated_window_words(tokens.words),
    "n_lines": lambda tokens: size(tokens.lines),
    "n_dup_lines": lambda tokens: size(tokens.lines)
    - size(array_distinct(tokens.lines)),
    "dup_line_chars": lambda tokens: _total_length(tokens.lines)
    - _total_length(array_distinct(tokens.lines)),
    "n_bullet_lines": lambda tokens: tokens.lines_like(r"\A\s*+[-*•]\s"),
    "n_ellipsis_lines": lambda tokens: tokens.lines_like(r"[.…](?<=\.\.\.|…)\s*+\z"),
    "n_sentence_lines": lambda tokens: tokens.lines_like(r"[.!?\"]\s*+\z"),
}


def compile_rules(
    rules: Sequence[Rule],
    counts: Sequence[str] = (),
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Build a struct expression over ``text`` with the ``counts``, the ``failed`` rule names and a ``kept`` flag."""
    required = {
        *counts,
        *(rule.measure for rule in rules),
        *(rule.per for rule in rules if rule.per),
    }
    if unknown := required - COUNT_EXPRESSIONS.keys():
        raise ValueError(
            f"unknown counts {', '.join(map(str, unknown))}; choose from {', '.join(COUNT_EXPRESSIONS)}"
        )
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(parts: Column) -> Column:
        tokens = _TokenizedText(
            text, parts["words"], parts["lines"], sorted(stop_words)
        )
        return struct(
            *(
                COUNT_EXPRESSIONS[name](tokens).cast("bigint").alias(name)
                for name in sorted(required)
            )
        )

    def evaluate_rules(metrics: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = array_compact(names)
        count_cols = (metrics[name].alias(name) for name in counts)
        return struct(
            *count_cols, failed.alias("failed"), (size(failed) == 0).alias("kept")
        )

    return _let(
        _let(struct(words.alias("words"), lines.alias("lines")), compute_counts),
        evaluate_rules,
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    counts: Sequence[str] = (),
    stop_words: Collection[str] = STOP_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the ``counts``, ``failed`` and ``kept`` for every input row, regardless of id.

    ``failed`` lists the violated rules in rule order. New columns replace ``keep`` columns of the same
    name. A null text is treated as empty, so all its counts are 0, and empty input returns no rows. Texts are
    never truncated; evaluation takes O(n log n) time and about 200 bytes of heap per word.
    """
    added_names = {*counts, "failed", "kept"}
    keep_cols = (named(name) for name in keep if name.lower() not in added_names)
    return repartition_if_small(docs).select(
        *keep_cols, expand_struct_once(compile_rules(rules, counts, stop_words))
    )


def drop_rule_breakers(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that `apply_rules` marks as ``kept``, preserving duplicates and all columns."""
    return docs.where(compile_rules(rules, stop_words=stop_words)["kept"])


def rule_toll(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Count rejected documents and words per violated ``rule``; ``alone`` counts documents failing only that rule."""
    results_df = apply_rules(
        docs, rules, counts=["n_words"], stop_words=stop_words, keep=()
    )
    agg_exprs = (
        "count(*) AS documents",
        "sum(n_words) AS words",
        "count_if(size(failed) = 1) AS alone",
    )
    return (
        results_df.withColumn("rule", explode("failed"))
        .groupBy("rule")
        .agg(*map(expr, agg_exprs))
    )


def read_rules(table: DataFrame) -> list[Rule]:
    """Load distinct rules, sorted by name, from a table with some or all `Rule` fields. Raise if over `MAX_RULES`."""
    rows = (
        table.select(*(name for name in Rule._fields if name in table.columns))
        .distinct()
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"a projection takes at most {MAX_RULES} rules")
    return sorted((Rule(**row.asDict()) for row in rows), key=lambda rule: rule.name)


def _violates_rule(rule: Rule, metrics: Column) -> Column:
    def compare_to(threshold: float | None, unbounded: float) -> Column:
        if (
            threshold is None
            or isnan(threshold := float(threshold))
            or threshold == unbounded
        ):
            return lit(0)
        # Counts and ratios never exceed COUNT_LIMIT, and a more precise bound near it could overflow the products.
        threshold = min(max(threshold, -COUNT_LIMIT), COUNT_LIMIT)
        max_denominator = min(
            THRESHOLD_DENOMINATOR, int(COUNT_LIMIT / max(abs(threshold), 1))
        )
        bound = Fraction(threshold).limit_denominator(max_denominator)
        return (
            metrics[rule.measure] * bound.denominator
            - (metrics[rule.per] if rule.per else 1) * bound.numerator
        )

    below_min = compare_to(rule.at_least, -inf) < 0
    above_max = compare_to(rule.at_most, inf) > 0
    return expr(rule.applies_to or "true") & (below_min | above_max)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(array(value), body)[0]


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by any window of `REPEAT_WINDOW` words that occurs more than once in the text."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_repeats(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda start: struct(window_at(start).alias("window"), start.alias("start")),
    )
    return when(
        _may_have_repeats(words),
        _let(_let(sort_array(windows), find_repeats), count_covered),
    ).otherwise(0)


def _may_have_repeats(words: Column) -> Column:
    """Cheap pre-check that skips building and sorting windows: false if all their hashes differ, as in most texts."""

    def extend_hashes(step: int, hashes: Column) -> Column:
        slices = (
            F.slice(hashes, start, size(hashes) - step) for start in (1, 1 + step)
        )
        return zip_with(
            *slices, lambda left, right: left.bitwiseXOR(shiftleft(right, step))
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = _let(hashes, partial(extend_hashes, step)), width + step
    return when(
        size(words) > REPEAT_WINDOW,
        size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW,
    )
