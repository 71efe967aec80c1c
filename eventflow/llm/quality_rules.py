"""Line-first cleaning: judge every line, take out the failing ones, reject texts that lose too much.

A line fails if it is

* mostly symbols (``#*$%&<>`` and the like attached to or between words),
* a menu: words strung together by separators such as ``|``,
* shouted: most of its words are in capitals,
* a loop: few different words said again and again,
* long but without any sentence punctuation, or
* boilerplate: a rights notice, cookie banner or request to switch on scripts.

Null and empty texts have no words and are rejected; repeated rows are judged
alike; other columns are never read.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.tokens import (
    NOT_SPACE, Texts, edit_texts, map_texts, marks_to_cover, mix, sequence_hashes, windows_inside)
from eventflow.sources.tables import read_table

MAX_SYMBOLS_PER_WORD = 0.25
MAX_SEPARATORS_PER_WORD = 0.25
MAX_SHOUTED = 0.6
MIN_DIFFERENT = 0.3
MIN_JUDGED_WORDS = 5        # shorter lines are too short to call shouted or looping
MAX_UNPUNCTUATED_WORDS = 60
MAX_LOST = 0.4              # of a text's word characters

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOLS = re.compile(r"[#*$%&<>=_~^\\{}\[\]]")
_SEPARATORS = re.compile(r"[|»«•·›‹]|(?<=\s)[/>-](?=\s)")
_SENTENCE_END = re.compile(r"[.!?;:…。！？।؟]")
_BOILERPLATE = re.compile(
    r"all rights reserved|copyright (?:©|\(c\)|\d{4})|©\s*\d{4}|terms (?:of (?:use|service)|and conditions)"
    r"|privacy policy|cookie (?:policy|settings)|(?:we|site) uses? cookies|enable javascript"
    r"|subscribe to our newsletter|licensed under the|SPDX-License-Identifier", re.IGNORECASE)
_COUNTED_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
BOILERPLATE_WORDS = 40      # longer lines only mention such a phrase


def line_passes(line: str) -> bool:
    """Whether one line with at least a word reads like running text."""
    words = line.split()
    n = len(words)
    separators = len(_SEPARATORS.findall(line))
    if len(_SYMBOLS.findall(line)) > max(1, MAX_SYMBOLS_PER_WORD * n) or separators > max(1, MAX_SEPARATORS_PER_WORD * n):
        return False
    if n >= MIN_JUDGED_WORDS:
        if sum(w.isupper() for w in words) > MAX_SHOUTED * n:
            return False
        # Different words per 50, since long running text repeats its small words.
        if sum(len(set(words[i:i + 50])) for i in range(0, n, 50)) < MIN_DIFFERENT * n:
            return False
    if n > MAX_UNPUNCTUATED_WORDS and not _SENTENCE_END.search(line):
        return False
    return n > BOILERPLATE_WORDS or not _BOILERPLATE.search(line)


def clean_text(text: str) -> tuple[str, bool]:
    """The text without its failing lines, and whether enough of it is left."""
    lines = text.split("\n")
    passed = [not line.strip() or line_passes(line) for line in lines]
    if all(passed):
        return text, bool(text.strip())
    size = [sum(map(len, line.split())) for line in lines]
    lost = sum(s for s, ok in zip(size, passed) if not ok)
    return "\n".join(line for line, ok in zip(lines, passed) if ok), lost <= MAX_LOST * sum(size)


def _duplicate_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += bool(line.strip(" \t\n\v\f\r"))
        seen.add(line)
    return repeated


def text_statistics(texts: Texts) -> dict:
    """Counts of words, their characters, symbols, repeated lines and repeated word windows of each text."""
    words = texts.words()
    n_words = words.counts()
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.offsets])
    # Windows found twice in the same text: the text takes part in the hash.
    ok = np.flatnonzero(windows_inside(words, REPEAT_WINDOW))
    key = sequence_hashes(words.hash, REPEAT_WINDOW)[ok] ^ mix(words.row[ok].astype(np.uint64))
    order = np.sort(key)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    again = ok[np.isin(key, twice)] if len(twice) else ok[:0]
    repeated = marks_to_cover(again, REPEAT_WINDOW, len(words.row))
    return {
        "n_words": n_words,
        "word_chars": per_text(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_COUNTED_SYMBOLS[texts.data]),
        "n_dup_lines": np.array([_duplicate_lines(texts.text(i)) for i in range(len(texts))], np.int64),
        "n_repeat_words": np.bincount(words.row[repeated], minlength=len(texts)).astype(np.int64),
    }


def _too_poor(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def judge(documents: DataFrame) -> DataFrame:
    """Per row: text statistics, whether they alone reject it (``base_failed``), and the verdict ``kept``."""
    def work(texts: Texts) -> dict:
        made = text_statistics(texts)
        failed = _too_poor(made["n_words"], made["n_repeat_words"])
        kept = [not bad and clean_text(texts.text(i))[1] for i, bad in enumerate(failed)]
        return {**made, "base_failed": failed, "kept": np.array(kept, bool)}

    return map_texts(documents, ["doc_id"], work,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean")


def clean(documents: DataFrame) -> DataFrame:
    """The documents that are kept, without their failing lines; all columns stay."""
    def work(texts: Texts) -> list[str | None]:
        made = text_statistics(texts)
        failed = _too_poor(made["n_words"], made["n_repeat_words"])
        cleaned = [(None, False) if bad else clean_text(texts.text(i)) for i, bad in enumerate(failed)]
        return [text if ok else None for text, ok in cleaned]

    return edit_texts(documents, work)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"))
