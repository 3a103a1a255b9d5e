"""Surface-level text statistics, computed with built-in Spark functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.llm.expressions import bind

WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8
_OTHER_WHITE_SPACE = "\t\n\v\f\r"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Runs in O(n log n) of text length.

    - `n_words`: runs of characters other than ASCII whitespace
    - `word_chars`: code points in those words
    - `n_symbols`: characters typical of markup and tables
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence
    - `n_lines`, `n_letters`, `n_distinct_words`: non-blank lines, letters and distinct words
    """

    def compute_counts(parsed: Column) -> Column:
        full_text = parsed.whole
        words = parsed.words
        lines = parsed.lines
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_chars(full_text, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, REPEAT_WINDOW),
            "n_lines": F.size(lines),
            "n_letters": _count_matching_chars(full_text, r"[\p{L}\p{M}]+"),
            "n_distinct_words": F.size(F.array_distinct(words)),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    full_text = F.coalesce(text, F.lit(""))
    words = _split_words(full_text)
    lines = F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        F.struct(full_text.alias("whole"), words.alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _split_words(text: Column) -> Column:
    """Return the matches of `WORD_PATTERN`. Splitting on a literal space is faster than a regex."""
    for character in _OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words in duplicate windows, using a cheap hash prefilter to skip most texts.

    The prefilter hashes every other word of each window. It can only produce false positives; the
    count itself compares the actual words.
    """

    def hash_window(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word, *[F.get(words, index + offset) for offset in range(2, window_size, 2)]
        )

    n_windows = F.greatest(F.size(words) - window_size + 1, F.lit(0))
    window_hashes = F.slice(F.transform(words, hash_window), 1, n_windows)
    may_have_duplicates = F.size(F.array_distinct(window_hashes)) < n_windows
    return F.when(
        may_have_duplicates, _count_words_in_duplicate_windows(words, window_size)
    ).otherwise(0)


def _count_words_in_duplicate_windows(words: Column, window_size: int) -> Column:
    """Count the words in duplicate windows exactly, sorting only if there are duplicates."""
    # A regex lookahead from each space extracts the n-grams faster than array slicing.
    ngram_pattern = F.lit(" (?=(" + r"\S++ " * window_size + "))")
    all_ngrams = F.regexp_extract_all(
        F.concat_ws(" ", F.lit(""), words, F.lit("")), ngram_pattern, 1
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_equal_neighbor(ngram: Column, i: Column) -> Column:
            return ngram.phrase.isin(
                F.get(sorted_ngrams, i - 1).phrase, F.get(sorted_ngrams, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_ngrams, has_equal_neighbor)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_duplicate_words(ngrams: Column) -> Column:
        indexed_ngrams = F.arrays_zip(ngrams, F.sequence(F.lit(1), F.size(ngrams)))
        sorted_ngrams = F.sort_array(
            indexed_ngrams.cast("array<struct<phrase: string, start: int>>")
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return bind(all_ngrams, count_duplicate_words)
