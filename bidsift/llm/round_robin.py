"""Deficit round-robin over token queues (Shreedhar and Varghese, 1996), resumable from any window.

Each window is one round. On its turn, a queue adds its share of the remaining capacity to its deficit, takes as many
whole tokens as the deficit covers, and carries the fraction over to the next window. The last queue gets all remaining
capacity, so every window is full. Deficits are integers in units of ``1 / FIXED_POINT_ONE`` token. The state after any
number of rounds can therefore be computed exactly with one multiplication per queue, and a task resumes with the same
deficits that a sequential run would have at that point.

A queue can be shared by any number of sources through a tree of two-way round-robins, each with its own deficit.
A source only needs the ``Fork``s on its path from the root, not the other sources.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import numpy as np

FIXED_POINT_ONE = 1 << 32
# Products of token counts can overflow 64 bits, so arrays hold Python integers (object dtype).
Counts = TypeVar("Counts", int, np.ndarray)


@dataclass(frozen=True)
class Fork:
    """One of two branches interleaved in proportion to their token counts, so that both are exhausted together."""

    first_tokens: int
    all_tokens: int
    is_first: bool

    def served(self, n_tokens: Counts) -> Counts:
        """Count this branch's tokens among the fork's first ``n_tokens``. The division remainder is the deficit."""
        n_first = (
            n_tokens * self.first_tokens + self.all_tokens // 2
        ) // self.all_tokens
        return n_first if self.is_first else n_tokens - n_first

    def place(self, position: Counts) -> Counts:
        """Map a token's position in this branch to its position in the fork."""
        if self.is_first:
            return (
                (position + 1) * self.all_tokens - self.all_tokens // 2 - 1
            ) // self.first_tokens
        return (position * self.all_tokens + self.all_tokens // 2) // (
            self.all_tokens - self.first_tokens
        )


@dataclass(frozen=True)
class Phase:
    """Consecutive windows with constant shares, and the scheduler state before the first of them."""

    first_window: int
    n_windows: int
    room: int
    served: Sequence[int]
    deficits: Sequence[int]
    shares: Sequence[int]

    def after(self, n_rounds: Counts) -> tuple[list[Counts], list[Counts]]:
        """Return each queue's served token count and deficit after ``n_rounds`` rounds of this phase."""
        capacity = n_rounds * self.room
        served = []
        deficits = []
        for n_served, deficit, share in zip(self.served, self.deficits, self.shares):
            credit = deficit + capacity * share
            capacity = capacity - credit // FIXED_POINT_ONE
            served.append(n_served + credit // FIXED_POINT_ONE)
            deficits.append(credit % FIXED_POINT_ONE)
        return served, deficits

    def turns(
        self, queue: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end queue positions and the window offset of the queue's turn in each round."""
        (before, _), (after, _) = self.after(rounds), self.after(rounds + 1)
        return (
            before[queue],
            after[queue],
            sum(after[:queue], 0 * rounds) - sum(before[:queue]),
        )

    def round_serving(self, queue: int, position: Counts) -> Counts:
        """Find the round that serves ``position`` by propagating the required capacity back to the first queue."""
        capacity = -(
            (
                self.deficits[queue]
                - (position + 1 - self.served[queue]) * FIXED_POINT_ONE
            )
            // self.shares[queue]
        )
        for earlier in reversed(range(queue)):
            capacity = ((capacity - 1) * FIXED_POINT_ONE + self.deficits[earlier]) // (
                FIXED_POINT_ONE - self.shares[earlier]
            ) + 1
        return (capacity - 1) // self.room


def plan_phases(
    totals: Sequence[int], weights: Sequence[float], window: int
) -> list[Phase]:
    """Plan the phases needed to drain all queues, at most two per queue.

    When a queue is exhausted, its capacity is redistributed by weight. Zero-weight queues are served last.
    """
    phases: list[Phase] = []
    first_window, served, deficits = (
        0,
        [0] * len(totals),
        [FIXED_POINT_ONE // 2] * len(totals),
    )
    while any(pending := [total - n_served for total, n_served in zip(totals, served)]):
        steady_phase = Phase(
            first_window,
            0,
            window,
            served,
            deficits,
            _conditional_shares(weights, pending),
        )
        n_windows = _rounds_until_exhausted(steady_phase, totals)
        if n_windows:
            phases.append(replace(steady_phase, n_windows=n_windows))
            served, deficits = steady_phase.after(n_windows)
        else:
            allocations, deficits = _fill_draining_window(
                weights, pending, deficits, window
            )
            shares = [
                -(-n * FIXED_POINT_ONE // (sum(allocations[queue:]) or 1))
                for queue, n in enumerate(allocations)
            ]
            phases.append(
                Phase(
                    first_window, 1, sum(allocations), served, [0] * len(totals), shares
                )
            )
            served, _ = phases[-1].after(1)
        first_window += phases[-1].n_windows
    return phases


def turns(
    phases: Sequence[Phase],
    queue: int,
    start: int,
    stop: int,
    forks: Sequence[Fork] = (),
) -> np.ndarray:
    """Return the position, window and offset of each turn serving a token range of a queue or one of its sources."""

    def count_source_tokens(queue_tokens: int) -> int:
        return reduce(lambda n_tokens, fork: fork.served(n_tokens), forks, queue_tokens)

    def to_queue_positions(positions: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, fork: fork.place(acc), reversed(forks), positions.astype(object)
        )

    results = []
    for phase in phases:
        first = max(start, count_source_tokens(phase.served[queue]))
        last = (
            min(stop, count_source_tokens(phase.after(phase.n_windows)[0][queue])) - 1
        )
        if first > last:
            continue
        first_round, last_round = phase.round_serving(
            queue, to_queue_positions(np.array([first, last]))
        )
        if last_round - first_round <= last - first:
            rounds = np.arange(first_round, last_round + 1).astype(object)
        else:
            # A small source gets no tokens in most rounds, so look up the round for each token instead.
            rounds = np.unique(
                phase.round_serving(
                    queue, to_queue_positions(np.arange(first, last + 1))
                )
            )
        starts, ends, offsets = phase.turns(queue, rounds)
        for fork in forks:
            fork_tokens = ends - starts
            starts = fork.served(starts)
            ends = fork.served(ends)
            offsets = (
                offsets if fork.is_first else offsets + fork_tokens - (ends - starts)
            )
        results.append(
            np.array([starts, phase.first_window + rounds, offsets], np.int64)[
                :, ends > starts
            ]
        )
    return np.hstack(results)


def _conditional_shares(weights: Sequence[float], pending: Sequence[int]) -> list[int]:
    """Return each active queue's share of the capacity left by earlier queues. Only the last gets a full share."""
    active_weights = [
        weight * (n_tokens > 0) for weight, n_tokens in zip(weights, pending)
    ]
    active_weights = active_weights if any(active_weights) else pending
    shares = []
    for queue, weight in enumerate(active_weights):
        later_weight = sum(active_weights[queue + 1 :])
        shares.append(
            min(
                max(1, round(FIXED_POINT_ONE * weight / (weight + later_weight))),
                FIXED_POINT_ONE - (later_weight > 0),
            )
            if weight
            else 0
        )
    return shares


def _rounds_until_exhausted(phase: Phase, totals: Sequence[int]) -> int:
    def exceeds_totals(n_rounds: int) -> bool:
        return any(
            n_served > total
            for n_served, total in zip(phase.after(n_rounds)[0], totals)
        )

    return (
        bisect_left(range(sum(totals) // phase.room + 2), True, key=exceeds_totals) - 1
    )


def _fill_draining_window(
    weights: Sequence[float], pending: list[int], deficits: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return the allocations and updated deficits for a window that exhausts a queue and needs extra rounds to fill."""
    remaining = list(pending)
    deficits = list(deficits)
    while capacity and any(remaining):
        for queue, share in enumerate(_conditional_shares(weights, remaining)):
            quota, deficits[queue] = divmod(
                deficits[queue] + capacity * share, FIXED_POINT_ONE
            )
            allocated = min(quota, remaining[queue])
            remaining[queue] -= allocated
            capacity -= allocated
    return [before - after for before, after in zip(pending, remaining)], deficits
