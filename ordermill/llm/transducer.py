"""A minimal acyclic finite-state transducer (FST) from words to token ids, serialized as one flat array.

Ids are emitted as soon as a word's prefix determines them, and equivalent states are merged, so words share
both prefixes and suffixes (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers", 2000).
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import concat_lists, lengths_to_offsets, string_bytes

# This byte never occurs in UTF-8, so it can mark the end of a word.
END_OF_WORD = 0xFF

Arc = tuple[int, int, tuple[int, ...]]
"""A transition: input byte, target state and output token ids."""


def compile_transducer(lexicon: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Build a serialized transducer that maps each word in ``lexicon`` to its token ids.

    The array holds, in order: the start state, the number of arcs, the sorted arc keys (state * 256 + byte),
    the target states, the output offsets and the output token ids.
    """
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in itertools.groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            prefix = commonprefix([ids for _, ids in group])
            arcs.append(
                (
                    byte,
                    (
                        0
                        if byte == END_OF_WORD
                        else build_state(group, depth + 1, len(prefix))
                    ),
                    prefix[num_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted(
        (word.encode() + bytes([END_OF_WORD]), tuple(ids))
        for word, ids in {"": (), **lexicon}.items()
    )
    start_state = build_state(entries, 0, 0)
    keys, targets, outputs = zip(
        *(
            (state_id * 256 + byte, target, ids)
            for arcs, state_id in states.items()
            for byte, target, ids in arcs
        )
    )
    offsets = lengths_to_offsets([len(ids) for ids in outputs]).tolist()
    return np.fromiter(
        itertools.chain((start_state, len(keys)), keys, targets, offsets, *outputs),
        np.int32,
    )


class Transducer:
    """Looks up words directly in a serialized transducer, which may be a memory-mapped file."""

    def __init__(self, serialized: np.ndarray):
        self.start, num_arcs = serialized[:2].tolist()
        self.keys, self.targets, offsets, ids = np.split(
            np.asarray(serialized)[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self.outputs = pa.ListArray.from_arrays(offsets, ids)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon and the token ids of those words.

        The traversal is vectorized: all words advance by one byte per iteration.
        """
        data, offsets = string_bytes(words)
        data = np.insert(data, offsets[1:], END_OF_WORD)
        lengths = np.diff(offsets) + 1
        arcs_taken = np.zeros(len(data), np.int32)
        is_known = np.zeros(len(words), bool)
        word_indices = np.arange(len(words))
        positions = lengths_to_offsets(lengths)[:-1]
        states = np.full(len(words), self.start, np.int32)
        while len(word_indices):
            keys = states * 256 + data[positions]
            arcs_taken[positions] = arcs = np.minimum(
                np.searchsorted(self.keys, keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == keys
            is_word_end = data[positions] == END_OF_WORD
            is_known[word_indices[has_arc & is_word_end]] = True
            active = has_arc & ~is_word_end
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = self.targets[arcs[active]]
        return is_known, concat_lists(
            self.outputs.take(arcs_taken[np.repeat(is_known, lengths)]),
            lengths[is_known],
        )
