"""Find and mask personal data, in built-in functions only.

A regular expression proposes spans, a validator confirms them, and the words around a span raise or lower its score.
The expressions use possessive repeats and start only where a run of their characters does, so that a long run costs
linear time and no stack.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.checksums import (
    has_phone_length,
    is_card_number,
    is_iban,
    is_ipv4,
    is_routing_number,
    is_ssn,
)
from caskbook.llm.frames import PassthroughFrame, with_columns_once, let, text_or_empty

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2

# Words suggesting that a match is sample data or a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "test",
    "version",
)

_SCAN_BLOCK_SIZE = 64


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A confirmed match starts at ``score``, and ``context`` words near it support it."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] | None = None


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("contact", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip"),
        is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("card", "credit", "mastercard", "visa"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel"),
        has_phone_length,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.8,
        ("account", "bank", "iban", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("social security", "ssn"),
        is_ssn,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        0.3,
        ("aba", "routing"),
        is_routing_number,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,128}+(?![A-Za-z0-9])",
        0.3,
        ("bearer", "key", "password", "secret", "token"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans`` (an array of ``kind``, ``start``, ``end`` and ``score`` structs) and ``masked_text``.

    Each recognizer finds its leftmost non-overlapping matches and drops those that fail validation or score below
    ``min_score``. With the defaults, emails, IP addresses, cards, phone numbers and IBANs are kept regardless of
    context, while the other kinds require a supporting context word. Offsets are zero-based code points with an
    exclusive end, and spans are ordered by recognizer, then start. In the masked text, each span is replaced by a tag
    such as ``<EMAIL>`` unless an earlier span fully covers it. Null or empty text has no spans and is left unchanged.
    """
    passthrough = PassthroughFrame(docs, "text")
    candidates = F.concat(
        *(_find_spans(text_or_empty(), recognizer) for recognizer in recognizers)
    )
    df = with_columns_once(
        passthrough.rows,
        spans=F.filter(candidates, lambda span: span["score"] >= min_score),
    )
    return passthrough.finish(
        df, spans=F.col("spans"), masked_text=_mask_spans(F.col("text"), F.col("spans"))
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per match, null where validation fails. Offsets are running sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[index], F.lit(CONTEXT_CHARS)),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, context).alias("score"),
            )
            return (
                F.when(recognizer.confirms(matches[index]), span)
                if recognizer.confirms
                else span
            )

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(strides, lambda acc, stride: acc + stride), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of a non-empty array of non-negative numbers.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the result of the preceding blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        def get_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _SCAN_BLOCK_SIZE, F.size(values)) - 1
            )
            return F.transform(indices, lambda index: values[index])

        return F.transform(
            F.sequence(F.lit(0), F.size(values) - 1, F.lit(_SCAN_BLOCK_SIZE)), get_block
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from(seeds: Column) -> Column:
            return F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, seeds[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            )

        return let(
            scan(
                F.transform(
                    blocks, lambda block: F.aggregate(block, F.lit(0), combine)
                ),
                F.lit(0),
            ),
            scan_from,
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its tag. The text is sliced as UTF-32, which allows constant-time code point indexing."""

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            encoded = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            tagged = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            return F.when(span["end"] > prev_end, tagged)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(
            sorted_spans["end"], lambda acc, end: F.greatest(acc, end)
        )
        return let(
            max_ends,
            lambda ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: rebuild_text(utf32, sorted_spans, ends),
            ),
        )

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "order": -span["end"],
            "end": span["end"],
            "kind": span["kind"],
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return F.when(
        F.size(spans) > 0, let(F.sort_array(F.transform(spans, to_sort_key)), mask)
    ).otherwise(text)
