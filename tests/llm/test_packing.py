"""Tests for exact token round trips, and for sequence packing against a best-fit decreasing baseline."""

from __future__ import annotations

import itertools
import random
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from caskbook.llm.encoders import Encoder
from caskbook.llm.jobs import pack_documents
from caskbook.llm.packing import assemble_sequences, pack_pieces
from caskbook.llm.tokens import token_pieces
from tests.llm.support import ODD_TEXTS, TextGenerator, make_documents_df
from tests.support import create_df, collect_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (free_space.pop(free_space.index(best_fit)) if best_fit else capacity)
            - length
        )
    return len(free_space)


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


def make_pieces_df(spark, lengths: list[int | None]):
    return create_df(
        spark,
        [{"length": length, "id": "own"} for length in lengths],
        "length long, id string",
    )


@pytest.mark.parametrize(
    ("any_size", "lengths"),
    [
        ("small", random.Random(0).choices(range(1, 101), k=900)),
        ("large", [1] * 300 + [100] * 5 + [51] * 40 + [30] * 45),
        ("small", [1] * 1_001),
        ("small", [100]),
        ("small", []),
    ],
    indirect=["any_size"],
)
def test_packing_is_within_one_percent_of_best_fit_decreasing(spark, any_size, lengths):
    packed_df = pack_pieces(make_pieces_df(spark, lengths), 100)
    assert collect_rows(packed_df, "length", "id") == [
        (length, "own") for length in sorted(lengths)
    ]
    assert count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(make_pieces_df(spark, [5, length]), 100)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, tokenizer_dir, name):
    parts = [
        *" \n\t\xa0\x1c\x85",
        "  ",
        "a",
        "it",
        "'s",
        "9",
        "!",
        "\xe9",
        "\U0001f377",
        "<|endoftext|>",
    ]
    parts += [
        "\u4e2d",
        "\U0001e4d0",
        "\U000105c0",
        "\u180e",
        "\u2003",
        "\u0663",
        "\xbd",
    ]
    rng = random.Random(0)
    tokenizer_path = str(tokenizer_dir / name)
    texts = [
        *ODD_TEXTS,
        " " * 30_000,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)),
    ]

    pieces = collect_rows(
        token_pieces(
            make_documents_df(spark, texts), tokenizer_path, capacity=8, end_id=7
        )
    )

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = []
    for doc_id, ids in enumerate([*encoding.ids, 7] for encoding in encodings):
        for piece, (start, end) in enumerate(
            itertools.pairwise([0, *reversed(range(len(ids), 0, -8))])
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert pieces == expected


def test_unloaded_encoder_releases_tokenizer_and_remains_usable(tokenizer_dir):
    encoder = Encoder((tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    ids = encoder.encode("a few words")
    tokenizer_ref = weakref.ref(encoder._fast)
    encoder.unload()
    assert (tokenizer_ref(), encoder.encode("a few words")) == (None, ids)


def test_sequences_contain_each_piece_at_its_offset(spark, tokenizer_dir):
    generator = TextGenerator(0)
    rows = [
        *ODD_TEXTS,
        generator.text(30_000),
        *[{"doc_id": None, "text": generator.text(150)}] * 3,
    ]
    packed_df = pack_documents(make_documents_df(spark, rows))
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))

    assert len(sequences) == count_sequences(packed_df, 1024)
    assert packed_df.filter("piece = 0").count() == len(rows)
    for sequence_id, offset, length, checksum in collect_rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )
