"""Vocabulary and merge rules loaded from a byte-level BPE tokenizer file."""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.arrays import lengths_to_offsets, string_bytes, to_lists

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_MULTIBYTE_SPACES = [
    int.from_bytes(space.encode())
    for space in map(chr, range(128, 0x3001))
    if space.isspace()
]

# Pre-tokenized pieces up to this many bytes use the vectorized merge. Longer ones are merged individually with a heap.
SHORT_PIECE = 40


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts at whitespace runs that start with a space or newline. Words keep their leading whitespace."""
    data, offsets = string_bytes(texts)
    splits = (
        np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (data[:-1] > ord(" "))
        )
        + 1
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[splits] = True
    ambiguous = splits[data[splits - 1] >= 128]
    preceding = sum(
        data.take(ambiguous - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    is_start[
        ambiguous[
            np.isin(preceding, _MULTIBYTE_SPACES)
            | np.isin(preceding & 0xFFFF, _MULTIBYTE_SPACES)
        ]
    ] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return to_lists(words, np.diff(np.searchsorted(starts, offsets)))


class Vocabulary:
    """Exact BPE encoder and decoder. The tokenizer file's normalizer and pre-tokenizer run before merging."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._check(model, decoder)

        vocab = tokenizer.get_vocab()
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        # Each added token is represented by a single placeholder character outside the byte-level alphabet.
        self._stand_ins = {
            token: chr(512 + index) for index, token in enumerate(added_tokens)
        }
        self._symbols = np.zeros((512 + len(added_tokens), 2), np.int64)
        self._symbols[[*map(ord, _CHAR_TO_BYTE)]] = [
            (vocab[char], vocab[char + suffix]) for char in _CHAR_TO_BYTE
        ]
        self._symbols[512:] = np.array([vocab[token] for token in added_tokens])[
            :, None
        ]

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._no_rank = len(merges)
        self._pairs, self._pair_ranks = np.array(
            [*sorted(self._ranks.items()), (2**63 - 1, self._no_rank)]
        ).T.copy()
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        id_to_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            id_to_bytes[token_id] = token_bytes(token) if decoder else token.encode()
        self._spelled = pa.array(id_to_bytes, pa.large_binary())
        self._separator = b"" if decoder else b" "

    def _check(self, model: dict, decoder: str | None) -> None:
        sample = "It's  two\n\nwords, é.\n 42"
        word_pieces = [
            piece
            for word in split_words(pa.array([sample]))[0].as_py()
            for piece in self._split(word)
        ]
        unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        is_byte_level = "Ã" in "".join(self._split("ß")) and decoder in (
            None,
            "ByteLevel",
        )
        if (
            model["type"] != "BPE"
            or unsupported
            or not is_byte_level
            or word_pieces != self._split(sample)
        ):
            raise ValueError(
                "only byte-level BPE whose pieces end before white space is supported"
            )

    def _split(self, text: str) -> list[str]:
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return (
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter is not None
            else [text]
        )

    def _pieces(self, word: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._added.split(word)):
            pieces += [self._stand_ins[part]] if index % 2 else self._split(part)
        return pieces

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word."""
        pieces_by_word = [self._pieces(word) for word in words.to_pylist()]
        pieces = [piece for word in pieces_by_word for piece in word]
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = np.append(self._symbols[code_points, 0], -1)
        symbols[offsets[1:] - 1] = self._symbols[code_points[offsets[1:] - 1], 1]

        self._merge_short(symbols, offsets)
        for index in np.flatnonzero(np.diff(offsets) > SHORT_PIECE):
            self._merge_long(symbols[offsets[index] : offsets[index + 1]])
        word_offsets = lengths_to_offsets(symbols >= 0)[
            offsets[lengths_to_offsets([len(word) for word in pieces_by_word])]
        ]
        return to_lists(symbols[symbols >= 0].astype(np.int32), np.diff(word_offsets))

    def _merge_short(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply BPE merges in place to all short pieces at once, taking each piece's leftmost lowest-rank pair first.

        Each merge replaces the right symbol with -1. The final symbol is a -1 sentinel shared by all pieces.
        """

        def get_priority(left: np.ndarray) -> np.ndarray:
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            index = np.searchsorted(self._pairs, pair)
            return (
                np.where(
                    self._pairs[index] == pair, self._pair_ranks[index], self._no_rank
                )
                << 32
                | left
            )

        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        no_merge = self._no_rank << 32
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[offsets] = next_pos[offsets - 1] = positions[-1]
        priorities = get_priority(positions)
        priorities[:-1][np.repeat(lengths > SHORT_PIECE, lengths)] = no_merge
        while len(
            best := (lowest := np.minimum.reduceat(priorities, offsets))[
                lowest < no_merge
            ]
        ):
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[best >> 32],
                -1,
                no_merge,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([left, prev_pos[left]])
            priorities[changed] = get_priority(changed)

    def _merge_long(self, piece: np.ndarray) -> None:
        """Apply BPE merges in place to a single piece of any length, in O(n log n) time."""
        symbols = [*piece.tolist(), -1]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 1)) + [-1]

        def get_rank(left: int) -> int:
            return self._ranks.get(
                symbols[left] << 32 | symbols[next_pos[left]], self._no_rank
            )

        heap = sorted((get_rank(left), left) for left in range(len(piece)))
        while heap[0][0] < self._no_rank:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed in (prev_pos[left], left):
                    heapq.heappush(heap, (get_rank(changed), changed))
        piece[:] = symbols[:-1]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spelled.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spelled)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        counts = np.diff(
            valid_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ]
        )
        joined = pc.binary_join(
            to_lists(tokens.drop_null(), counts),
            pa.scalar(self._separator, pa.large_binary()),
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )
