"""Quality rules, line by line: drop bad lines, then reject documents that lose too much.

Each line is judged by itself: does it end like a sentence (or was it only
broken to fit a page width), is it a menu or table row, does it shout, is it
full of symbols, is it stock text (licence, cookie or copyright notices).  Lines that fail are removed; a document that
loses more than a set share of its words is rejected, as is one that is too
short or mostly repeats itself.  Everything happens in one scan on whole
texts, vectorised over all lines of a batch, without a shuffle.

Defined results: a null or empty text has no words and is rejected; lines
without a word are neither removed nor counted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from tracelens.llm.words import Words, derive, find_words, mix, ngrams

SYMBOLS = "#*$%&|<>"

#: Characters (closing quotes and brackets aside) with which a sentence ends.
SENTENCE_ENDS = ".!?:;…。！？।؟"

#: Stock text that says nothing about a document's subject.
BOILERPLATE = (
    r"all rights reserved|licensed under the|terms of (?:use|service)|privacy policy|cookie policy|"
    r"we use cookies|accept (?:all )?cookies|enable javascript|subscribe to our newsletter|"
    r"click here to|sign up for free|lorem ipsum"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, letters or characters."""

    max_symbol_share: float = 0.05
    max_separator_share: float = 0.25
    max_capital_share: float = 0.7
    min_capital_letters: int = 12
    max_heading_words: int = 12
    min_page_width: int = 40
    max_stock_line_words: int = 40
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeated_share: float = 0.5


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _table(SYMBOLS)
_SEPARATOR = _table("|>/-*+#=~_")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
_CLOSING = re.compile(r"[\"'”’»)\]]+$")


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[starts]


def _ends_sentence(last_word: bytes) -> bool:
    word = _CLOSING.sub("", last_word.decode(errors="replace"))
    return word[-1:] in SENTENCE_ENDS if word else True


def find_lines(words: Words) -> tuple[Words, np.ndarray]:
    """The lines of the texts (without their line breaks) and the first word of each, with a closing bound."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.text_bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([words.text_bounds[1:], breaks]), kind="stable")
    in_text = np.searchsorted(breaks, words.text_bounds)
    first = in_text + np.arange(len(in_text))
    lines = Words(words.data, starts, ends, first, words.text_bounds)
    return lines, np.append(np.searchsorted(words.starts, starts), len(words.starts))


def repeated_in_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: how often its text has it, and whether it is the first such there."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    _, at, inverse, count = np.unique(mix(text + np.uint64(1)) ^ values, return_index=True,
                                      return_inverse=True, return_counts=True)
    first = np.zeros(len(values), bool)
    first[at] = True
    return count[inverse], first


def wrapped_lines(words: Words, lines: Words, first_word: np.ndarray, min_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines that end where the next word no longer fits their paragraph's width, and each paragraph's last line.

    A paragraph is a run of lines with words; its width is that of its longest
    line, in characters, and at least ``min_width``.
    """
    characters = (words.data & 0xC0) != 0x80
    width = _sums(characters, lines.starts, lines.ends)
    filled = np.diff(first_word) > 0
    opens = ~filled | np.append(True, ~filled[:-1])
    opens[lines.first[:-1]] = True
    starts = np.flatnonzero(opens)
    paragraph = np.cumsum(opens) - 1
    longest = np.maximum.reduceat(width, starts)[paragraph]
    next_word = np.append(_sums(characters, words.starts, words.ends), 0)[first_word[1:]]
    goes_on = np.append(~opens[1:], False)
    return (goes_on & (longest >= min_width) & (width + 1 + next_word > longest),
            np.append(starts[1:], len(opens))[paragraph] - 1)


def failed_lines(words: Words, lines: Words, first_word: np.ndarray, rules: LineRules) -> np.ndarray:
    """Which lines break a rule."""
    data, n_words = words.data, np.diff(first_word)
    length = np.maximum(lines.ends - lines.starts, 1)
    symbols = _sums(_SYMBOL[data], lines.starts, lines.ends)
    upper = _sums(_UPPER[data], lines.starts, lines.ends)
    letters = _sums(_LETTER[data], lines.starts, lines.ends)
    lone = (words.ends - words.starts == 1) & _SEPARATOR[data[words.starts]]
    separators = _sums(lone, first_word[:-1], first_word[1:])
    failed = (symbols > rules.max_symbol_share * length)
    failed |= (separators > rules.max_separator_share * n_words) & (separators > 1)
    failed |= (upper > rules.max_capital_share * letters) & (upper >= rules.min_capital_letters)
    # A short line that does not end like a sentence is a menu entry, a button or a heading.
    # In wrapped prose the end of the paragraph counts.
    wrapped, last = wrapped_lines(words, lines, first_word, rules.min_page_width)
    judged = np.where(wrapped, last, np.arange(len(last)))
    for i in np.flatnonzero((n_words > 0) & (n_words <= rules.max_heading_words) & ~failed):
        failed[i] = not _ends_sentence(words.word_bytes(first_word[judged[i] + 1] - 1))
    stock = [m.start() for m in re.finditer(BOILERPLATE.encode(), data.tobytes().lower())]
    at = np.searchsorted(lines.starts, stock, "right") - 1
    failed[at[n_words[at] <= rules.max_stock_line_words]] = True
    return failed & (n_words > 0)


def _without(words: Words, lines: Words, failed: np.ndarray) -> pa.Array:
    """The texts without the failed lines, joined by the line breaks that stay between the others."""
    drop = np.zeros(len(words.data) + 2, np.int32)
    last = np.zeros(len(failed), bool)
    last[lines.first[1:] - 1] = True
    np.add.at(drop, lines.starts[failed], 1)
    np.add.at(drop, np.where(last, lines.ends, lines.ends + 1)[failed], -1)
    stays = np.cumsum(drop)[:len(words.data)] == 0
    # A text whose last lines went would end in the line break before them.
    for text in np.flatnonzero(failed[lines.first[1:] - 1]):
        kept = np.flatnonzero(~failed[lines.first[text]:lines.first[text + 1]])
        if len(kept):
            stays[lines.ends[lines.first[text] + kept[-1]]] = False
    total = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])
    bounds = total[words.text_bounds]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.tobytes()), pa.py_buffer(words.data[stays].tobytes())).cast(pa.string())


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


def clean_by_lines(docs: DataFrame, rules: LineRules = LineRules(), keep: list[str] | None = None) -> DataFrame:
    """``docs`` with measures of each whole text, its cleaned text, and the verdict.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words inside a run of
    three that the text has more than once), n_lost_words, clean_text,
    base_failed (too short or repetitive) and kept.
    """

    def compute(part: pa.RecordBatch) -> list:
        words = find_words(part.column("__text"))
        lines, first_word = find_lines(words)
        n_words = words.counts
        in_word = np.zeros(len(words.data) + 1, np.int8)
        in_word[words.starts] += 1
        np.subtract.at(in_word, words.ends, 1)
        characters = (np.cumsum(in_word)[:-1] > 0) & ((words.data & 0xC0) != 0x80)
        bounds = words.text_bounds

        with_word = np.diff(first_word) > 0
        kept_lines = np.concatenate([[0], np.cumsum(with_word)])[lines.first]
        filled = Words(lines.data, lines.starts[with_word], lines.ends[with_word], kept_lines, bounds)
        _, first = repeated_in_text(filled.hashes(), kept_lines)

        runs, run_bounds = ngrams(words.hashes(), words.first, 3)
        count, _ = repeated_in_text(runs, run_bounds)
        begin = np.arange(len(runs)) + np.repeat(words.first[:-1] - run_bounds[:-1], np.diff(run_bounds))
        covered = np.zeros(len(words.starts), bool)
        for k in range(3):
            covered[begin[count > 1] + k] = True
        repeated = _sums(covered, words.first[:-1], words.first[1:])

        failed = failed_lines(words, lines, first_word, rules)
        lost = _sums(np.where(failed, np.diff(first_word), 0), lines.first[:-1], lines.first[1:])
        base_failed = (n_words < rules.min_words) | (repeated > rules.max_repeated_share * n_words)
        return [n_words, _sums(characters, bounds[:-1], bounds[1:]), _sums(_SYMBOL[words.data], bounds[:-1], bounds[1:]),
                _sums(~first, kept_lines[:-1], kept_lines[1:]), repeated, lost, _without(words, lines, failed),
                base_failed, ~base_failed & (lost <= rules.max_lost_share * n_words)]

    fields = [StructField(name, LongType()) for name in MEASURES]
    fields += [StructField("clean_text", StringType()), StructField("base_failed", BooleanType()),
               StructField("kept", BooleanType())]
    return derive(docs, "text", keep if keep is not None else docs.columns, fields, compute)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line rules for every document of ``folder``."""
    cleaned = clean_by_lines(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "n_lost_words")
