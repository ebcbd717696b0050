"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs, holding one item per run in memory.

    Each internal node stores the run that lost the comparison at that node. When the winning run
    advances, only its path to the root is recomputed, at one comparison per level.
    """
    if not runs:
        return
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Node n has children 2n and 2n + 1, and run r maps to leaf len(runs) + r.
    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(readers[winner], None)
        node = (len(runs) + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
