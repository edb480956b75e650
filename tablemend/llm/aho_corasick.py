"""An Aho-Corasick automaton over all sliding windows of texts encoded as word ids, using about 20 bytes per word.

Windows overlap, so an explicit trie would need a state for every word of every window. States are implicit instead: the
pair (position, depth) represents the ``depth`` words starting at ``position``, their first occurrence in the texts.
This leaves little to store:

- The transition on the next word in the text leads to (position, depth + 1). Each position adds at most one other
  transition, where its words diverge from those of all earlier positions; these are stored in a hash table.
- The trie contains the sequence starting at every position, so a state's failure link just drops its first word.
- A state is accepting if its depth equals the window size or if it represents an entire shorter text.

All data is stored in flat arrays, and scans are vectorized across many input segments (lanes).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np

from tablemend.llm.batches import bounded_ranges, concatenated_ranges, sizes_to_offsets

MAX_WINDOW = 254

# Longer runs of words are split into lanes. Each lane rereads up to a window of preceding words to restore its state.
LANE_WORDS = 48
PAIR_BATCH_SIZE = 1 << 19

_NONE = -1
_HASH_MULTIPLIERS = np.uint64([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F])


def _encode_state(position: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
    """Pack each (position, depth) state into a single int64."""
    return position.astype(np.int64) << 8 | depth


def _hash_transition(
    state: np.ndarray, word: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each transition's initial slot and a tag from 1 to 255 that rules out most collisions when probing."""
    hashes = (
        state.astype(np.uint64) * _HASH_MULTIPLIERS[0]
        + word.astype(np.uint64) * _HASH_MULTIPLIERS[1]
    )
    hashes ^= hashes >> 29
    hashes *= _HASH_MULTIPLIERS[0]
    return ((hashes >> 32) * num_slots >> 32).view(np.int64), np.maximum(
        (hashes >> 24).astype(np.uint8), 1
    )


def _build_hash_table(
    positions: np.ndarray, states: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing table of positions and tags, keyed by (state, word), with a load factor of at most 0.5."""
    table = np.zeros(2 * len(positions) + 1, np.int32)
    tags = np.zeros(2 * len(positions) + 1, np.uint8)
    slots, entry_tags = _hash_transition(states, words, len(table))
    while len(positions):
        is_free = tags[slots] == 0
        table[slots[is_free]] = positions[is_free]
        inserted = table[slots] == positions
        tags[slots[inserted]] = entry_tags[inserted]
        positions = positions[~inserted]
        entry_tags = entry_tags[~inserted]
        slots = (slots[~inserted] + 1) % len(table)
    return table, tags


def _group_transitions(
    positions: np.ndarray, states: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions stably sorted by (state, word), and a mask marking the first position of each group."""
    keys = states.astype(np.int64) << 32 | words
    positions = positions[np.argsort(keys, kind="stable")]
    keys.sort()
    return positions, np.r_[True, keys[1:] != keys[:-1]][: len(keys)]


@dataclass(frozen=True)
class Matches:
    """Pattern matches: ``last`` is the input index of each match's last word, and ``pattern`` is its encoded state."""

    last: np.ndarray
    pattern: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return self.last + 1 - (self.pattern & 255)


@dataclass(frozen=True)
class WindowAutomaton:
    """Matches any ``window`` consecutive words of the indexed texts, and any shorter text in full.

    ``words`` holds the concatenated texts, each starting at its offset in ``text_starts`` and followed by a sentinel.
    For each position, ``shared`` is the length of the longest prefix that also occurs earlier, and ``parent`` is that
    prefix's first occurrence. ``branches`` and ``tags`` form the transition hash table. ``shortest`` is the length of
    the shortest complete text ending at each position. ``patterns`` and ``owners`` map accepting states to their source
    texts; the first text containing a window is derived from the window's position.
    """

    lengths: np.ndarray
    words: np.ndarray
    text_starts: np.ndarray
    shared: np.ndarray
    parent: np.ndarray
    branches: np.ndarray
    tags: np.ndarray
    shortest: np.ndarray
    patterns: np.ndarray
    owners: np.ndarray

    @property
    def window(self) -> int:
        """The window size, which is the last of the sorted pattern ``lengths``."""
        return int(self.lengths[-1])

    @classmethod
    def build(
        cls, words: np.ndarray, offsets: np.ndarray, window: int
    ) -> "WindowAutomaton":
        """Build the trie level by level. Only positions that share a prefix with another advance to the next level."""
        if not 1 <= window <= MAX_WINDOW:
            raise ValueError(f"a window has from 1 to {MAX_WINDOW} words")
        sizes = np.diff(offsets)
        starts = offsets + np.arange(len(offsets))
        words = np.insert(words.astype(np.int32, copy=False), offsets[1:], _NONE)
        state, parent = np.zeros((2, len(words)), np.int32)
        shared = np.zeros(len(words), np.uint8)
        shortest = np.full(len(words), MAX_WINDOW + 1, np.uint8)
        positions = np.flatnonzero(words != _NONE).astype(np.int32)
        accepting = []
        for depth in range(1, window + 1):
            positions = positions[words[positions + depth - 1] != _NONE]
            positions, is_first = _group_transitions(
                positions, state[positions], words[positions + depth - 1]
            )
            state[positions] = positions[is_first][
                np.cumsum(is_first, dtype=np.int32) - 1
            ]
            duplicates = positions[~is_first]
            shared[duplicates], parent[duplicates] = depth, state[duplicates]
            if depth == window:
                accepting.append(
                    [
                        _encode_state(state[duplicates], depth),
                        np.searchsorted(starts, duplicates, "right") - 1,
                    ]
                )
            elif len(text_ids := np.flatnonzero(sizes == depth)):
                accepting.append(
                    [_encode_state(state[starts[text_ids]], depth), text_ids]
                )
                ends = (
                    np.r_[
                        starts[text_ids],
                        positions[np.isin(state[positions], state[starts[text_ids]])],
                    ]
                    + depth
                    - 1
                )
                shortest[ends] = np.minimum(shortest[ends], depth)
            positions = positions[~(is_first & np.r_[is_first[1:], True])]

        branch_pos = np.flatnonzero(shared < window).astype(np.int32)
        branch_pos = branch_pos[words[branch_pos + shared[branch_pos]] != _NONE]
        branches = _build_hash_table(
            branch_pos,
            _encode_state(parent[branch_pos], shared[branch_pos]),
            words[branch_pos + shared[branch_pos]],
        )
        patterns, owners = np.concatenate(accepting, axis=1)
        order = np.argsort(patterns, kind="stable")
        lengths = np.unique(np.r_[sizes[sizes > 0], window].clip(1, window))
        return cls(
            lengths,
            words,
            starts,
            shared,
            parent.copy(),
            *branches,
            shortest,
            patterns[order],
            owners[order],
        )

    def scan(
        self, words: np.ndarray, run_starts: np.ndarray, run_sizes: np.ndarray
    ) -> Matches:
        """Find all matches in the given runs of ``words``. Runs must contain only words from the indexed texts."""
        is_long_enough = run_sizes >= self.lengths[0]
        starts, sizes = self._lanes(
            run_starts[is_long_enough], run_sizes[is_long_enough]
        )
        position, depth = np.zeros((2, len(starts)), np.int64)
        hits = [np.zeros((3, 0), np.int64)]
        for step, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            position = position[:num_active]
            depth = depth[:num_active]
            input_idx = starts[:num_active] + step
            self._advance(position, depth, words[input_idx])
            has_match = (depth == self.window) | (
                depth >= self.shortest[position + depth - 1]
            )
            hits.append(
                np.stack([input_idx[has_match], position[has_match], depth[has_match]])
            )
        outputs = [
            np.zeros((2, 0), np.int64),
            *self._outputs(*np.concatenate(hits, axis=1)),
        ]
        return Matches(*np.concatenate(outputs, axis=1))

    def texts_with(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (index into ``patterns``, text index) for the texts containing each pattern."""
        window_idx = np.flatnonzero(patterns & 255 == self.window)
        yield window_idx, np.searchsorted(
            self.text_starts, patterns[window_idx] >> 8, "right"
        ) - 1
        starts, ends = (
            np.searchsorted(self.patterns, patterns, side) for side in ("left", "right")
        )
        for batch_idx in starmap(
            np.arange, bounded_ranges(sizes_to_offsets(ends - starts), PAIR_BATCH_SIZE)
        ):
            counts = ends[batch_idx] - starts[batch_idx]
            yield np.repeat(batch_idx, counts), self.owners[
                concatenated_ranges(starts[batch_idx], counts)
            ]

    def _lanes(
        self, run_starts: np.ndarray, run_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs into overlapping lanes and return their starts and sizes, longest first."""
        lane_counts = -(-run_sizes // LANE_WORDS)
        lane_offsets = (
            concatenated_ranges(np.zeros_like(lane_counts), lane_counts) * LANE_WORDS
        )
        relative_starts = np.maximum(lane_offsets - self.window + 1, 0)
        sizes = (
            np.minimum(lane_offsets + LANE_WORDS, np.repeat(run_sizes, lane_counts))
            - relative_starts
        )
        order = np.argsort(-sizes, kind="stable")
        return (np.repeat(run_starts, lane_counts) + relative_starts)[order], sizes[
            order
        ]

    def _advance(
        self, position: np.ndarray, depth: np.ndarray, word: np.ndarray
    ) -> None:
        """Advance each state by one word in place, following failure links as needed. Root transitions never fail."""
        lanes = np.arange(len(word))
        while len(lanes):
            targets = self._transition(position[lanes], depth[lanes], word[lanes])
            advanced = np.flatnonzero(targets != _NONE)
            failed = np.flatnonzero(targets == _NONE)
            position[lanes[advanced]] = targets[advanced]
            depth[lanes[advanced]] += 1
            lanes = lanes[failed]
            position[lanes], depth[lanes] = self._failure(position[lanes], depth[lanes])

    def _transition(
        self, position: np.ndarray, depth: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        targets = np.where(
            (depth < self.window) & (self.words[position + depth] == word),
            position,
            _NONE,
        )
        pending = np.flatnonzero(targets == _NONE)
        slots, tag = _hash_transition(
            _encode_state(position[pending], depth[pending]),
            word[pending],
            len(self.tags),
        )
        while len(pending):
            slot_tags = self.tags.take(slots, mode="wrap")
            candidates = np.flatnonzero(slot_tags == tag)
            keep_probing = slot_tags != 0
            if len(candidates):
                lanes = pending[candidates]
                branch_pos = self.branches.take(slots[candidates], mode="wrap")
                shared = self.shared.take(branch_pos)
                is_match = (self.parent.take(branch_pos) == position[lanes]) & (
                    shared == depth[lanes]
                )
                is_match &= self.words.take(branch_pos + shared) == word[lanes]
                targets[lanes[is_match]], keep_probing[candidates] = (
                    branch_pos[is_match],
                    ~is_match,
                )
            remaining = np.flatnonzero(keep_probing)
            pending = pending[remaining]
            slots = slots[remaining] + 1
            tag = tag[remaining]
        return targets

    def _failure(
        self, position: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        position = np.where(depth > 1, position + 1, 0)
        depth = depth - 1
        pending = np.flatnonzero(depth > 0)
        while len(pending := pending[self.shared[position[pending]] >= depth[pending]]):
            position[pending] = self.parent[position[pending]]
        return position, depth

    def _outputs(
        self, input_idx: np.ndarray, position: np.ndarray, depth: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Follow failure links to yield every pattern that is a suffix of the given states."""
        while len(input_idx):
            state = _encode_state(position, depth)
            in_patterns = np.searchsorted(
                self.patterns, state, "right"
            ) > np.searchsorted(self.patterns, state)
            is_accepting = (depth == self.window) | in_patterns
            yield np.stack([input_idx[is_accepting], state[is_accepting]])
            has_shorter = depth > self.shortest[position + depth - 1]
            input_idx, (position, depth) = input_idx[has_shorter], self._failure(
                position[has_shorter], depth[has_shorter]
            )
