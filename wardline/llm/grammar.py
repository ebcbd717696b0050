"""Re-Pair compression of a token id sequence (Larsson and Moffat, 2000), with random access.

Frequent pairs of adjacent symbols are replaced with new symbols until none remain. Each pass
replaces many pairs at once; when two frequent pairs overlap, the more frequent one takes priority.
"""

import struct
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa

_ARRAY_HEADER = struct.Struct("<QB")


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the production rules that expand it to token ids.

    Symbols below `terminals` are token ids. Nonterminal `terminals + n` expands to `left[n]`
    followed by `right[n]`, for a total of `lengths[n]` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_uses: int = 4) -> Self:
        """Compress `ids` into a grammar.

        A rule costs about three symbols to store, so it must be used at least `min_uses` times.
        """
        sequence = ids.astype(np.int32)
        terminals = int(sequence.max(initial=0)) + 1
        sizes = np.ones(terminals, np.int64)
        rules = np.empty((0, 2), np.int32)
        positions = np.arange(len(sequence) - 1)
        while len(positions):
            positions, ranks, pairs = _find_frequent_pairs(
                sequence, positions, min_uses
            )
            selected = _select_non_overlapping(positions, ranks)
            is_rule = np.bincount(ranks[selected], minlength=len(pairs)) >= min_uses
            selected = selected[is_rule.take(ranks[selected])]
            if not len(selected):
                break
            replaced = positions[selected]
            new_rules = pairs[is_rule]
            sequence[replaced] = (len(sizes) - 1 + np.cumsum(is_rule)).take(
                ranks[selected]
            )
            sizes = np.append(sizes, sizes[new_rules].sum(axis=1))
            rules = np.concatenate([rules, new_rules])
            sequence, positions = _compact_sequence(sequence, replaced, positions)
        return cls(terminals, *rules.T, sizes[terminals:], sequence)

    def __len__(self) -> int:
        return int(self._starts[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in [`start`, `stop`), expanding only the rules that overlap the range."""
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), np.uint32)
        first = np.searchsorted(self._starts, start, side="right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - start
        while len(symbols) and len(ids):
            if len(ids) < len(self):
                in_range = (positions < len(ids)) & (
                    positions + self._sizes[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal is a placeholder for its first in-range id until it is fully expanded.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + self._sizes[left]])
        return ids

    def write(self, stream: BinaryIO) -> None:
        for array in (
            [self.terminals],
            self.left,
            self.right,
            self.lengths,
            self.sequence,
        ):
            write_packed(stream, np.asarray(array))

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        terminals, *arrays = (read_packed(stream) for _ in range(5))
        return cls(int(terminals[0]), *arrays)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(np.ones(self.terminals, np.int64), self.lengths)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._sizes[self.sequence]))


def write_packed(stream: BinaryIO, values: np.ndarray) -> None:
    """Write 64-bit integers, bit-packed to the width of the widest value.

    The header holds the count (8 bytes) and the bit width (1 byte). It is followed by one byte
    plane per full byte of width, least significant first, then one bit plane per remaining bit,
    packed eight values to a byte.
    """
    values = values.astype("<i8")
    width = int(values.view("<u8").max(initial=0)).bit_length()
    planes = values.view(np.uint8).reshape(-1, 8).T
    stream.write(_ARRAY_HEADER.pack(len(values), width))
    stream.write(planes[: width // 8].tobytes())
    for bit in range(width % 8):
        stream.write(np.packbits(planes[width // 8] & (1 << bit)).tobytes())


def read_packed(stream: BinaryIO) -> np.ndarray:
    count, width = _ARRAY_HEADER.unpack(stream.read(_ARRAY_HEADER.size))
    values = np.zeros(count, "<i8")
    planes = values.view(np.uint8).reshape(-1, 8).T
    for plane in range(width // 8):
        planes[plane] = np.frombuffer(stream.read(count), np.uint8)
    for bit in range(width % 8):
        bits = np.frombuffer(stream.read((count + 7) // 8), np.uint8)
        planes[width // 8] |= np.unpackbits(bits, count=count) << bit
    return values


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `positions` that start a frequent pair, their ranks, and the pairs in rank order.

    Rank increases with frequency, and ties are shuffled. If ties followed text order, only one pair
    in a repeated passage would outrank both its neighbours, requiring one pass per id.
    """
    adjacent_pairs = np.ndarray(
        len(sequence) - 1, np.int64, sequence, strides=sequence.strides
    )
    encoded = pa.array(adjacent_pairs[positions]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    pairs = encoded.dictionary.to_numpy()
    counts = np.bincount(codes)
    frequent_codes = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= min_count)
    )
    frequent_codes = frequent_codes[np.argsort(counts[frequent_codes], kind="stable")]
    rank_by_code = np.full(len(pairs), -1, np.int32)
    rank_by_code[frequent_codes] = np.arange(len(frequent_codes))
    ranks = rank_by_code.take(codes)
    ranked = np.flatnonzero(ranks >= 0)
    return (
        positions[ranked],
        ranks[ranked],
        pairs[frequent_codes].view(np.int32).reshape(-1, 2),
    )


def _select_non_overlapping(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the indices of the pairs at `positions` that no overlapping pair outranks."""
    overlaps_next = np.diff(positions) == 1
    is_local_max = np.ones(len(positions), bool)
    is_local_max[:-1] &= ~(overlaps_next & (ranks[1:] > ranks[:-1]))
    is_local_max[1:] &= ~(overlaps_next & (ranks[:-1] > ranks[1:]))
    selected = np.flatnonzero(is_local_max)
    # Any remaining overlaps are within runs of a single symbol, so keep every other pair.
    conflicts = np.flatnonzero(np.diff(positions[selected]) == 1) + 1
    run_starts = np.where(np.diff(conflicts, prepend=-1) > 1, conflicts, 0)
    return np.delete(
        selected, conflicts[(conflicts - np.maximum.accumulate(run_starts)) % 2 == 0]
    )


def _compact_sequence(
    sequence: np.ndarray, replaced_positions: np.ndarray, frequent_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the second symbol of each replaced pair; return the sequence and positions to recount.

    A rare pair never becomes frequent, so only frequent pairs and pairs containing a new symbol
    need to be recounted.
    """
    recount_mask = np.zeros(len(sequence), bool)
    keep_mask = np.ones(len(sequence), bool)
    recount_mask[frequent_positions] = True
    recount_mask[np.maximum(replaced_positions - 1, 0)] = True
    keep_mask[replaced_positions + 1] = False
    retained_positions = np.flatnonzero(keep_mask)
    return sequence[retained_positions], np.flatnonzero(
        recount_mask[retained_positions[:-1]]
    )
