"""Threshold-based quality rules for prose, compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm.frames import with_fields

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive lower and upper bounds on a count or ratio. None leaves that side unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join((*COUNTS, *RATIOS))}"
            )

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return (value < F.lit(self.least)) | (value > F.lit(self.most))


PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_length", least=3, most=10),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("capital_ratio", most=0.4),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the `COUNTS` columns, ``failed_rules`` (measure names, in rule order) and ``kept``, without a shuffle.

    Words are split on ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored. A duplicate line
    matches an earlier line. A repeated word is part of a word trigram that occurs at least twice in the text.

    - Null text is treated as empty. Ratios with a zero denominator and values equal to a bound pass the rule.
    - Each row is evaluated independently on its full text, in O(n log n) time. Empty input gives empty output.
    - Other columns are preserved unless their names collide with an output column.
    """

    def evaluate_rules(counts: Column) -> Column:
        checks = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(checks)
        count_cols = [counts[name].cast("long").alias(name) for name in COUNTS]
        return F.struct(
            *count_cols,
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    text_col = F.coalesce(to_column(text), F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text_col, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text_col, "\n"), lambda line: line.rlike(r"\S")).alias(
            "lines"
        ),
    )
    counts = _let(
        tokenized,
        lambda tokens: _count(text_col, tokens["words"], tokens["lines"], stop_words),
    )
    return with_fields(docs, _let(counts, evaluate_rules))


def _count(
    text_col: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_col, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.size(words) > 3, _repeat_words(words)).otherwise(0),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_capitals": F.regexp_count(text_col, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+$"),
    }
    return F.struct(*(value.alias(name) for name, value in counts.items()))


def _repeat_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find the few candidates, then by text to verify them."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = _filter_duplicates(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _filter_duplicates(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate["text"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeats, lambda hit: F.sequence(hit["at"], hit["at"] + 2))
            )
        )
    )


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), keep_adjacent_duplicates)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), func)[0]
