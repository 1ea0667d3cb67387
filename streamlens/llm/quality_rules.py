"""Heuristic quality rules, defined as thresholds and compiled into built-in Spark SQL expressions.

Each document is evaluated on its own text, so the plan is a scan and a projection, with no shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from streamlens.llm.tables import select_texts
from streamlens.llm.words import STOP_WORDS, WORD_PATTERN, extract_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 8


class Rule(NamedTuple):
    """Inclusive bounds on a signal, either absolute or as a percentage of the signal ``per``."""

    name: str
    signal: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def broken(self) -> Column:
        """Return whether the signal is out of bounds. Ratios are cross-multiplied to stay exact and avoid 0/0."""
        numerator, denominator = (
            (col(self.signal) * 100, col(self.per))
            if self.per
            else (col(self.signal), lit(1))
        )
        too_low = (
            lit(False) if self.least is None else numerator < denominator * self.least
        )
        too_high = (
            lit(False) if self.most is None else numerator > denominator * self.most
        )
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=30),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=200, most=1200),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("stop_words", "n_stop_words", per="n_words", least=4),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Rule("cut_lines", "n_cut_lines", per="n_lines", most=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the signals, ``broken_rules`` and ``kept`` (no violations) for each (``doc_id``, ``text``) row.

    The signals are ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``; ``n_lines`` (lines with a word),
    and among those ``n_dup_lines`` (equal to an earlier line), ``n_bullet_lines`` and ``n_cut_lines`` (ending in an
    ellipsis); and ``n_repeat_words``, the number of words covered by any 8-gram that occurs more than once.

    All signals are 0 for a null or empty text. The cost is O(n log n) in text length, and texts are never truncated.
    Duplicate rows and rows with a null id are evaluated like any other.
    """
    signals = _let(
        extract_words(col("text")),
        lambda words: _compute_signals(col("text"), words, stop_words),
    )
    violations = array_compact(
        array(*(when(rule.broken(), rule.name) for rule in rules)).cast("array<string>")
    )
    signals_df = (
        select_texts(docs)
        .select("doc_id", signals.alias("signals"))
        .select("doc_id", "signals.*")
    )
    return signals_df.select(
        "*", violations.alias("broken_rules"), (size(violations) == 0).alias("kept")
    )


def _compute_signals(text: Column, words: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_signals_struct(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_cut_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_signals_struct,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. A hash check rules out most texts; the rest sort windows to find duplicates."""
    starts = sequence(lit(1), size(words) - (_REPEAT_WINDOW_WORDS - 1))
    n_duplicate_hashes = _let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: _let(
            transform(
                starts,
                lambda start: xxhash64(F.slice(hashes, start, _REPEAT_WINDOW_WORDS)),
            ),
            _count_duplicates,
        ),
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        ),
    )
    n_covered = _let(
        _let(sort_array(windows), _find_repeated_window_starts), _count_covered_words
    )
    return (
        when(size(words) <= _REPEAT_WINDOW_WORDS, 0)
        .when(n_duplicate_hashes == 0, 0)
        .otherwise(n_covered)
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            get(windows, index - 1)["words"], get(windows, index + 1)["words"]
        )

    return sort_array(F.filter(windows, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: F.least(
            start - get(starts, index - 1), lit(_REPEAT_WINDOW_WORDS)
        ),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at each use inside a lambda."""
    return transform(array(value), body)[0]
