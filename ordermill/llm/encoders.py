"""Broadcastable pretrained tokenizers. Each stores its file's contents and initializes lazily."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.vocabulary import token_bytes

# Pre-tokenization pattern for byte-level BPE.
BYTE_LEVEL_SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# SentencePiece's space marker.
PIECE_SPACE = "▁"
CHARACTERS_AT_ONCE = 1_000
_BETWEEN_WORDS = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")


@dataclass
class JsonEncoder:
    """Encode text to the same ids as the tokenizers library. Plain byte-level BPE uses the much faster tiktoken.

    If ``special_strings`` is false, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    special_strings: bool = True

    @classmethod
    def load(cls, path: str | os.PathLike, special_strings: bool = True) -> JsonEncoder:
        return cls(Path(path).read_text("utf-8"), special_strings)

    @cached_property
    def general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self.special_strings
        return tokenizer

    @cached_property
    def fast(self) -> tiktoken.Encoding | None:
        config = json.loads(self.definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        unsupported_options = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or any(unsupported_options)
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            return None
        # tiktoken uses a token's id as the rank of the merge that produces it.
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        }
        if merge_ids != sorted(set(merge_ids)) or len(ranks) != 256 + len(merge_ids):
            return None
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    @cached_property
    def _spotted(self) -> set[str]:
        """The added tokens that are recognized in input text."""
        added_tokens = json.loads(self.definition)["added_tokens"]
        return {
            token["content"]
            for token in added_tokens
            if self.special_strings or not token["special"]
        }

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id. Assumes a byte-level vocabulary."""
        config = json.loads(self.definition)
        bytes_by_id = {
            token_id: token_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(
                    text, allowed_special=self._spotted, disallowed_special=()
                )
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace characters.
                pass
        return np.array(
            self.general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@dataclass
class PieceEncoder:
    """Encode text to token ids with a SentencePiece model."""

    model: bytes

    @classmethod
    def load(cls, path: str | os.PathLike) -> PieceEncoder:
        return cls(Path(path).read_bytes())

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with space markers decoded to spaces and ``<0xHH>`` to the byte HH."""

        def id_to_bytes(token_id: int) -> bytes:
            piece = self.processor.id_to_piece(token_id)
            is_byte = self.processor.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(PIECE_SPACE, " ").encode()
            )

        return pa.array(
            map(id_to_bytes, range(self.processor.vocab_size())), pa.large_binary()
        )

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether the model adds a prefix space and has no piece that crosses a word boundary."""
        adds_prefix_space = self.processor.encode("a b") == self.processor.encode(
            "a"
        ) + self.processor.encode("b")
        return adds_prefix_space and not any(
            b" " in token.lstrip(b" ") for token in self.tokens.to_pylist()
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                np.array(self.processor.encode(chunk), np.uint32)
                for chunk in self._parts(text)
            ]
        )

    def _parts(self, text: str) -> Iterator[str]:
        """Split text into chunks without changing its token ids. Merging uses about 100 bytes of memory per character."""
        start = 0
        while self._keeps_words_apart and (
            boundary := _BETWEEN_WORDS.search(text, start + CHARACTERS_AT_ONCE)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]
