"""Text metrics and heuristic quality filters, defined as ``cascade`` steps.

The rules follow published web text filters (Rae et al. 2021, Raffel et al. 2020), excluding language-specific ones.
Words are delimited by ASCII whitespace. Lines are delimited by line feeds and count only if they contain a word.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.logic import any_of
from tablewright.llm.cascade import Step

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
TRAILING_ELLIPSIS_PATTERN = r"(?s)\A(?>.*\S)(?<=\.{3}|…)"
WINDOW_WORDS = 5
START_BITS = 31


def _ngram_keys(words: Column) -> Column:
    """Return a sorted array of keys, one per n-gram of ``WINDOW_WORDS`` words.

    Each key packs a hash of every other word of the n-gram into the high bits and its start index into the low bits.
    """

    def build_keys(tokens: Column) -> Column:
        def build_key(start: Column) -> Column:
            ngram_hash = F.hash(
                *(tokens[start + offset] for offset in range(0, WINDOW_WORDS, 2))
            )
            return F.shiftleft(ngram_hash.cast("bigint"), START_BITS) + start

        return F.transform(
            F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS), build_key
        )

    return F.when(F.size(words) > WINDOW_WORDS, F.sort_array(_let(words, build_keys)))


def _count_repeated_words(words: Column, run_keys: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, including the first occurrence.

    Only n-grams that share a hash can be duplicates. Sorting these candidates by text confirms them in O(n log n).
    """

    def get_candidate_ngrams(tokens: Column) -> Column:
        def build_entry(key: Column) -> Column:
            start = key.bitwiseAND((1 << START_BITS) - 1).cast("int")
            ngram = F.array_join(F.slice(tokens, start + 1, WINDOW_WORDS), " ")
            return F.struct(ngram.alias("run"), start.alias("start"))

        return F.transform(
            _keep_adjacent_duplicates(
                run_keys, lambda key: F.shiftright(key, START_BITS)
            ),
            build_entry,
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    duplicates = _keep_adjacent_duplicates(
        F.sort_array(_let(words, get_candidate_ngrams)), lambda entry: entry["run"]
    )
    return F.coalesce(
        _let(F.sort_array(duplicates["start"]), count_covered_words), F.lit(0)
    ).cast("bigint")


def _keep_adjacent_duplicates(
    sorted_values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array elements that have the same key as the previous or next element."""

    def select_duplicates(elements: Column) -> Column:
        def has_adjacent_duplicate(element: Column, index: Column) -> Column:
            return any_of(
                key_fn(element) == key_fn(F.get(elements, index + offset))
                for offset in (-1, 1)
            )

        return F.filter(elements, has_adjacent_duplicate)

    return _let(sorted_values, select_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it, including inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def _size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _surplus(values: Column) -> Column:
    return _size(values) - _size(F.array_distinct(values))


def _count_matches(values: Column, pattern: str) -> Column:
    return _size(F.filter(values, lambda value: value.rlike(pattern)))


WORDS = Step("words", lambda text: F.regexp_extract_all(text, F.lit(WORD), 0))
LINES = Step(
    "lines", lambda text: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
)

N_WORDS = Step("n_words", _size, (WORDS,))
WORD_CHARS = Step(
    "word_chars",
    lambda words: F.length(F.array_join(words, "")).cast("bigint"),
    (WORDS,),
)
N_SYMBOLS = Step(
    "n_symbols", lambda text: F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint")
)
N_DUP_LINES = Step("n_dup_lines", _surplus, (LINES,))
N_REPEAT_WORDS = Step(
    "n_repeat_words",
    _count_repeated_words,
    (WORDS, Step("run_keys", _ngram_keys, (WORDS,))),
)
BASE_MEASURES = (N_WORDS, WORD_CHARS, N_SYMBOLS, N_DUP_LINES, N_REPEAT_WORDS)

TOO_SHORT = Step("too_short", lambda words: words < 10, (N_WORDS,))
REPETITIVE = Step(
    "repetitive",
    lambda repeats, words: 100 * repeats > 20 * words,
    (N_REPEAT_WORDS, N_WORDS),
)
BASE_RULES = (TOO_SHORT, REPETITIVE)

RULES = (
    *BASE_RULES,
    Step(
        "odd_word_length",
        lambda chars, words: ~chars.between(3 * words, 10 * words),
        (WORD_CHARS, N_WORDS),
    ),
    Step(
        "many_symbols",
        lambda symbols, words: 100 * symbols > 10 * words,
        (N_SYMBOLS, N_WORDS),
    ),
    Step(
        "repeated_lines",
        lambda repeats, lines: 100 * repeats > 30 * _size(lines),
        (N_DUP_LINES, LINES),
    ),
    Step(
        "few_letters",
        lambda words: 100 * _count_matches(words, r"\p{L}") < 80 * _size(words),
        (WORDS,),
    ),
    Step(
        "shouting",
        lambda words: 100 * _count_matches(words, r"\A\p{Lu}{2}\P{Ll}*+\z")
        > 50 * _size(words),
        (WORDS,),
    ),
    Step(
        "bullet_list",
        lambda lines: 100 * _count_matches(lines, r"\A\s*+[-*•]") > 90 * _size(lines),
        (LINES,),
    ),
    Step(
        "cut_off_lines",
        lambda lines: 100 * _count_matches(lines, TRAILING_ELLIPSIS_PATTERN)
        > 30 * _size(lines),
        (LINES,),
    ),
    Step("placeholder", lambda text: text.rlike("(?i)lorem ipsum")),
)
