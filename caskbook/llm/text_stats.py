"""Counts that describe a single text, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.frames import (
    WORD_PATTERN,
    PassthroughFrame,
    with_columns_once,
    let,
    text_or_empty,
    extract_words,
)

_SYMBOL = r"[#*$%&|<>]"


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add five counts, all 0 for a null or empty text.

    ``n_words`` and ``word_chars`` count the runs between ASCII white space and their code points, and ``n_symbols``
    the characters typical of markup. ``n_dup_lines`` counts the lines with a word that equal an earlier line.
    ``n_repeat_words`` counts the words that lie in three consecutive words which the text holds more than once.
    """
    carried = PassthroughFrame(docs, "text")
    text, words = text_or_empty(), F.col("words")
    # Sorting numbers is several times cheaper than sorting words, so only trigrams that share a hash are spelled out.
    rows = with_columns_once(
        carried.rows,
        words=extract_words(text),
        hashed=F.sort_array(_hashed_trigrams(words)),
        spelled=F.sort_array(
            _decode_trigrams(
                words, _repeated(F.col("hashed"), lambda key: F.shiftright(key, 32))
            )
        ),
    )
    repeats = _repeated(F.col("spelled"), lambda trigram: trigram["words"])
    covered = F.flatten(
        F.transform(
            repeats, lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2)
        )
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": let(
            lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))
        ),
        "n_repeat_words": F.size(F.array_distinct(covered)),
    }
    return carried.finish(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )


def _hashed_trigrams(words: Column) -> Column:
    """A number for each trigram: its hash in the upper half and its place in the lower."""

    def number(place: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(words[place], words[place + 1], words[place + 2]), 32
            )
            + place
        )

    places = F.when(
        F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    return F.transform(places, number)


def _decode_trigrams(words: Column, numbers: Column) -> Column:
    def spell(number: Column) -> Column:
        place = number.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(" ", words[place], words[place + 1], words[place + 2])
        return F.struct(trigram.alias("words"), place.alias("place"))

    return F.transform(numbers, spell)


def _repeated(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array that have the same key as a neighbour."""

    def has_twin(element: Column, place: Column) -> Column:
        return (key(element) == key(F.get(ordered, place - 1))) | (
            key(element) == key(F.get(ordered, place + 1))
        )

    return F.filter(ordered, has_twin)
