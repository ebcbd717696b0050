"""Task-local exact set similarity join with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). All sets list their shingles in the same global order, and a pair is considered only at its
first common shingle.

- Index-level skipping: posting lists are split into blocks by set size, each sorted by the
  shingle's position in the set. A block scan stops at the first entry whose position is too large
  to reach the required overlap.
- Answer-level skipping: a set similar to one already probed reuses that set's overlap counts and
  adjusts them for the few shingles in which the two differ.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field


@dataclass(eq=False, slots=True)
class ShingleSet:
    """A set of `size` shingles; `shared` lists those that also occur in other sets, rarest first.

    `probes` are the indices in `shared` of the shingles whose posting lists belong to this task.
    """

    set_id: int
    size: int
    copies: int
    side: int
    shared: Sequence[int]
    probes: Sequence[int]
    members: frozenset[int] = field(init=False)

    def __post_init__(self) -> None:
        self.members = frozenset(self.shared)

    def position(self, probe: int) -> int:
        """Return a shingle's position in the full set, where unshared shingles sort first."""
        return self.size - len(self.shared) + probe


_Overlaps = dict[ShingleSet, int]


def min_required_overlap(size: int, other_size: int, percent: int) -> int:
    """Return the minimum overlap for sets of these sizes to reach `percent` Jaccard similarity."""
    return -(-percent * (size + other_size) // (100 + percent))


class IndexList:
    """Posting list of the sets whose prefix contains a given shingle.

    Sets must be added in ascending order of size.
    """

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._blocks: list[tuple[list[int], list[ShingleSet]]] = []

    def add(self, entry: ShingleSet, position: int) -> None:
        if not self._sizes or self._sizes[-1] < entry.size:
            self._sizes.append(entry.size)
            self._blocks.append(([], []))
        positions, entries = self._blocks[-1]
        index = bisect_right(positions, position)
        positions.insert(index, position)
        entries.insert(index, entry)

    def candidates(
        self, size: int, position: int, percent: int
    ) -> Iterator[ShingleSet]:
        """Yield the entries that could match a set of `size` with this shingle at `position`."""
        first_block = bisect_left(self._sizes, -(-percent * size // 100))
        for block in range(first_block, len(self._sizes)):
            min_overlap = min_required_overlap(size, self._sizes[block], percent)
            if size - position < min_overlap:
                return
            positions, entries = self._blocks[block]
            yield from entries[
                : bisect_right(positions, self._sizes[block] - min_overlap)
            ]


def find_similar_pairs(
    sets: Iterable[ShingleSet], percent: int, across_sides: bool = False
) -> Iterator[tuple[ShingleSet, ShingleSet]]:
    """Yield each similar pair once, provided its first common shingle is among its probes.

    `sets` must be sorted by ascending size. With `across_sides`, only sets from opposite sides
    (0 and 1) are paired.
    """
    postings: dict[tuple[int, int], IndexList] = defaultdict(IndexList)
    overlap_cache: dict[tuple[int, int], tuple[ShingleSet, _Overlaps]] = {}
    for current in sets:
        side, probe_side = (current.side, 1 - current.side) if across_sides else (0, 0)
        keys = {probe: (probe_side, current.shared[probe]) for probe in current.probes}
        candidates, seen = [], set()
        for probe in sorted(keys):
            hits = postings[keys[probe]].candidates(
                current.size, current.position(probe), percent
            )
            if unseen := set(hits) - seen:
                seen |= unseen
                # A pair that shares an earlier shingle is handled by that shingle's task.
                prefix = current.shared[:probe]
                candidates += [
                    other for other in unseen if other.members.isdisjoint(prefix)
                ]

        if candidates:
            cached = [
                overlap_cache[key] for key in keys.values() if key in overlap_cache
            ]
            overlaps = _compute_overlaps(current, candidates, cached)
            overlap_cache.update(dict.fromkeys(keys.values(), (current, overlaps)))
            for other, overlap in overlaps.items():
                if overlap >= min_required_overlap(current.size, other.size, percent):
                    yield current, other

        for probe in current.probes:
            if current.size - current.position(probe) >= min_required_overlap(
                current.size, current.size, percent
            ):
                postings[side, current.shared[probe]].add(
                    current, current.position(probe)
                )


def _compute_overlaps(
    current: ShingleSet,
    candidates: Sequence[ShingleSet],
    cached: list[tuple[ShingleSet, _Overlaps]],
) -> _Overlaps:
    """Compute the intersection size with each candidate, reusing cached overlaps when cheaper."""
    overlaps = {}
    if cached:
        base, base_overlaps = max(cached, key=lambda entry: len(entry[1]))
        added = current.members - base.members
        removed = base.members - current.members
        if 2 * (len(added) + len(removed)) < len(current.members):
            base_overlaps = base_overlaps | {base: len(base.members)}
            overlaps = {
                other: base_overlaps[other]
                + len(added & other.members)
                - len(removed & other.members)
                for other in candidates
                if other in base_overlaps
            }
    for other in candidates:
        if other not in overlaps:
            overlaps[other] = len(current.members & other.members)
    return overlaps


def summarize_links(
    pairs: Iterable[tuple[ShingleSet, ShingleSet]],
) -> list[tuple[int, int, int]]:
    """Return (set id, minimum id in its connected component, linked document count) per set."""
    parents: dict[int, int] = {}
    link_counts: dict[int, int] = defaultdict(int)

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in pairs:
        link_counts[left.set_id] += right.copies
        link_counts[right.set_id] += left.copies
        roots = find_root(left.set_id), find_root(right.set_id)
        if roots[0] != roots[1]:
            parents[max(roots)] = min(roots)
    return [(set_id, find_root(set_id), count) for set_id, count in link_counts.items()]
