"""Document-level statistics for text quality filtering in any whitespace-delimited language."""

import operator
import sys
import unicodedata
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from shelfmate.llm.workers import map_texts

# Sentence-ending punctuation, and other punctuation that is common in prose.
SENTENCE_TERMINATORS = ".!?…。！？"
PROSE_PUNCTUATION = SENTENCE_TERMINATORS + ",;:'\"()-–—‘’“”«»¿¡、，"
LOWER, UPPER, DIGIT, SPACE, PROSE_MARK, SYMBOL = KINDS = range(6)
# Words up to this length are mostly stop words, such as articles and prepositions.
SHORT_WORD_LENGTH = 3
# Distinct words are counted per passage of this many words so long texts don't appear repetitive.
PASSAGE_WORDS = 100


class TextStatistics(NamedTuple):
    """Counts, mean lengths in code points, and character-, word- and line-level ratios."""

    n_words: float
    n_lines: float
    mean_word_length: float
    longest_word: float
    words_per_line: float
    letter_share: float
    upper_share: float
    digit_share: float
    mark_share: float
    symbol_share: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    repeated_line_share: float
    ended_line_share: float


STATISTICS_SCHEMA = (
    f"struct<{', '.join(f'{name}: double' for name in TextStatistics._fields)}>"
)


def text_statistics(text: Column | str) -> Column:
    """Return ``TextStatistics`` as a struct column, all zeros for null, empty or blank text."""
    return map_texts(measure, STATISTICS_SCHEMA, text)


def measure(text: str) -> TextStatistics:
    words = text.split()
    if not words:
        return TextStatistics(*[0.0] * len(TextStatistics._fields))
    char_classes = _build_char_class_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    gaps = np.diff(np.flatnonzero(char_classes == SPACE))
    word_lengths = gaps[gaps > 1] - 1
    char_ratios = (
        np.bincount(char_classes, minlength=len(KINDS)) / word_lengths.sum()
    ).tolist()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    passages = (
        words[n : n + PASSAGE_WORDS] for n in range(0, len(words), PASSAGE_WORDS)
    )
    return TextStatistics(
        n_words=float(len(words)),
        n_lines=float(len(lines)),
        mean_word_length=float(word_lengths.sum()) / len(words),
        longest_word=float(word_lengths.max()),
        words_per_line=len(words) / len(lines),
        letter_share=char_ratios[LOWER] + char_ratios[UPPER],
        upper_share=char_ratios[UPPER],
        digit_share=char_ratios[DIGIT],
        mark_share=char_ratios[PROSE_MARK],
        symbol_share=char_ratios[SYMBOL],
        short_word_share=np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH)
        / len(words),
        distinct_word_share=sum(map(len, map(set, passages))) / len(words),
        top_word_share=max(Counter(words).values()) / len(words),
        doubled_word_share=sum(map(operator.eq, words, words[1:])) / len(words),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        ended_line_share=sum(line[-1] in SENTENCE_TERMINATORS for line in lines)
        / len(lines),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class. Caseless letters and combining marks are LOWER."""
    class_by_category = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT}
    class_by_category |= dict.fromkeys(["Ll", "Lm", "Lo", "Mc", "Mn"], LOWER)

    def classify_char(char: str) -> int:
        if char.isspace():
            return SPACE
        return class_by_category.get(unicodedata.category(char), SYMBOL)

    char_classes = np.fromiter(
        map(classify_char, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    char_classes[list(map(ord, PROSE_PUNCTUATION))] = PROSE_MARK
    return char_classes
