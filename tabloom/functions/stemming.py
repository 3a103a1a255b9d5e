"""Porter stemmer for English, from M. F. Porter, "An algorithm for suffix stripping" (1980)."""

import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column
from tabloom.plans.shipping import ship_package

# Suffix replacement rules for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: ColumnOrName) -> Column:
    """Return the Porter stem of each word. This is a Python UDF, so deduplicate words first."""
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def stem_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and porter_stem(text) for text in batch.to_pylist()], pa.string()
        )

    return stem_batch(as_column(word))


def porter_stem(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters. Other words are returned unchanged."""
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = _strip_inflection(_replace_suffix(word, PLURAL_SUFFIXES, min_measure=0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, DERIVATIONAL_SUFFIXES, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, FINAL_SUFFIXES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _cv_pattern(word: str) -> str:
    """Map each consonant to `c` and each vowel to `v`. A y after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default=None)
    if suffix is None or _measure(word.removesuffix(suffix)) < min_measure:
        return word
    return word.removesuffix(suffix) + replacements[suffix]


def _strip_inflection(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = re.sub("(ed|ing)$", "", word)
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base
