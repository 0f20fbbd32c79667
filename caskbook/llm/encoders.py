"""Token ids by a definition in the JSON format of the tokenizers library.

For a plain byte-level vocabulary tiktoken gives the same ids four times as fast, so it takes the ordinary texts.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

# Where a byte-level tokenizer cuts a text before it merges bytes.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN_CHAR = re.compile(r"[^\x00-\u024f]")
_LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{5000}|(?<!\s)\s{5000}")
_LONG_TEXT_THRESHOLD = 20_000


class Encoder:
    """A tokenizer that can be sent to tasks. Each loads the libraries' own when it first needs them."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self._definition = definition
        self._ranks = _byte_ranks(parsed)
        self._added_tokens = [token["content"] for token in parsed["added_tokens"]]
        self._is_agreed: dict[str, bool] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without special tokens around them."""
        return (
            self._fast.encode_ordinary(text)
            if self._is_ordinary(text)
            else self._encode_as_defined(text)
        )

    def unload(self) -> None:
        """Let go of the libraries' tokenizers. They are loaded again if another text comes."""
        for name in ("_defined", "_fast"):
            vars(self).pop(name, None)

    def _is_ordinary(self, text: str) -> bool:
        return (
            self._ranks is not None
            and not any(token in text for token in self._added_tokens)
            and not (
                len(text) > _LONG_TEXT_THRESHOLD and _LONG_RUN_PATTERN.search(text)
            )
            and (
                text.isascii()
                or all(map(self._both_agree_on, set(_NON_LATIN_CHAR.findall(text))))
            )
        )

    def _both_agree_on(self, character: str) -> bool:
        """The libraries may know different versions of Unicode. An apostrophe shows whether they see a letter."""
        if character not in self._is_agreed:
            probe = f"{character}'s"
            self._is_agreed[character] = self._fast.encode_ordinary(
                probe
            ) == self._encode_as_defined(probe)
        return self._is_agreed[character]

    def _encode_as_defined(self, text: str) -> list[int]:
        return self._defined.encode(text, add_special_tokens=False).ids

    @cached_property
    def _defined(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the tokenizer is byte-level BPE and nothing more, with ids in order of merge."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    splitting = [
        splitter.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ]
    extras = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        "merges" not in model
        or splitting != ["ByteLevel", True, False]
        or definition["normalizer"]
        or any(extras)
    ):
        return None

    # Printable bytes are spelled as themselves, and the others as the code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(byte): byte for byte in printable} | {
        chr(256 + place): byte for place, byte in enumerate(others)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocabulary = model["vocab"]
    if not byte_of.keys() <= vocabulary.keys() or merged != sorted(
        set(merged), key=vocabulary.get
    ):
        return None
    return {
        bytes(map(byte_of.get, token)): vocabulary[token]
        for token in [*byte_of, *merged]
    }
