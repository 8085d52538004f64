"""Counts that describe a whole text, in built-in expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]"
_WINDOW_WORDS = 5


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once; named inside a lambda, an expression would be computed again for every element."""
    return transform(array(value), body)[0]


def _count_duplicates(values: Column) -> Column:
    return _evaluate_once(
        values, lambda values: size(values) - size(array_distinct(values))
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    """The starts of the windows that equal a neighbour among the sorted windows, in ascending order."""

    def is_repeated(window: Column, at: Column) -> Column:
        before, after = (get(ordered, at + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts, lambda start, at: least(start - get(starts, at - 1), lit(_WINDOW_WORDS))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [get(words, start + place) for place in range(_WINDOW_WORDS)]

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    windows = transform(
        starts,
        lambda at: struct(
            concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    covered = _evaluate_once(
        _evaluate_once(sort_array(windows), _find_repeated_window_starts),
        _count_covered_words,
    )
    # Different hashes prove that no window repeats, which spares most texts the sort.
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(covered)
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts, all 0 for a null or empty text. A word is a run of anything but ASCII white space.

    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters among ``#*$%&|<>``
    ``n_dup_lines``     lines with a word that equal an earlier line
    ``n_repeat_words``  words inside five-word windows that occur twice or more, the first time included
    ``n_lines``         lines with a word
    ``n_capitals``      upper-case letters
    ``n_non_letters``   code points in words that are neither letters nor marks
    """
    text = coalesce(text.cast("string"), lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(_NON_LETTER_PATTERN)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(worded_lines, lambda lines: counts(words, lines)),
    )
