"""Probabilistic automata for string formats, inferred by ALERGIA (Carrasco and Oncina, 1994).

A prefix tree is built from the examples. Its states are visited most frequent first, and each is merged into an
earlier state whose suffix distribution is indistinguishable under Hoeffding's bound. A fixed prefix therefore stays a
chain of states, while a random body collapses into a loop. States count individual characters but transition on
character classes, which keeps the tree dense enough for the statistical test.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

# Credential characters, grouped into the classes used for transitions. Hexadecimal letters have separate classes.
CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CLASSES)
_END = "$"
_CLASS_OF = {
    character: char_class for char_class in (*CLASSES, _END) for character in char_class
}


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and character to a cost in bits and a next state. The start state is 0."""

    moves: list[dict[str, tuple[float, int]]]
    shortest: int
    longest: int

    @classmethod
    def infer(cls, examples: Sequence[str], significance: float = 0.01) -> Automaton:
        """Infer an automaton from strings over ``ALPHABET``. A lower ``significance`` merges more states."""
        margin = math.sqrt(math.log(2 / significance) / 2)
        root = _prefix_tree(sorted(examples))
        retained = {root: root.all_counts()}
        while frontier := [
            (state, *edge)
            for state in retained
            for edge in state.next.items()
            if edge[1] not in retained
        ]:
            parent, char_class, state = max(
                frontier, key=lambda edge: edge[2].counts.total()
            )
            subtree_counts = state.all_counts()
            # Per-state tests are weak on small samples, so also compare character counts pooled over each subtree.
            compatible_states = (
                target
                for target in (parent, *retained)
                if _have_similar_frequencies(retained[target], subtree_counts, margin)
                and _are_compatible(target, state, margin)
            )
            if target := next(compatible_states, None):
                parent.next[char_class] = target
                target.absorb(state)
            else:
                retained[state] = subtree_counts
        state_ids = {state: state_id for state_id, state in enumerate(retained)}
        lengths = list(map(len, examples)) or [0]
        return cls(
            [dict(_smoothed_transitions(state, state_ids)) for state in retained],
            min(lengths),
            max(lengths),
        )

    @classmethod
    def from_json(cls, text: str) -> Automaton:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of a string over ``ALPHABET``."""
        total, state = 0.0, 0
        for character in text + _END:
            cost, state = self.moves[state][character]
            total += cost
        return total


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    next: dict[str, _State] = field(default_factory=dict)

    def all_counts(self) -> Counter[str]:
        """Sum the character counts of this state and its descendants."""
        counts: Counter[str] = Counter()
        stack = [self]
        while stack:
            state = stack.pop()
            counts.update(state.counts)
            stack += state.next.values()
        return counts

    def absorb(self, subtree: _State) -> None:
        """Merge a subtree's counts and transitions into this state and its successors."""
        stack = [(self, subtree)]
        while stack:
            target, source = stack.pop()
            target.counts.update(source.counts)
            for char_class, child in source.next.items():
                if target.next.setdefault(char_class, child) is not child:
                    stack.append((target.next[char_class], child))


def _prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in example:
            state.counts[character] += 1
            state = state.next.get(_CLASS_OF[character]) or state.next.setdefault(
                _CLASS_OF[character], _State()
            )
        state.counts[_END] += 1
    return root


def _count_by_class(counts: Counter[str]) -> Counter[str]:
    totals: Counter[str] = Counter()
    for character, count in counts.items():
        totals[_CLASS_OF[character]] += count
    return totals


def _have_similar_frequencies(
    left: Counter[str], right: Counter[str], margin: float
) -> bool:
    """Return whether all character and class frequencies agree within Hoeffding's bound."""
    n_left, n_right = left.total(), right.total()
    bound = margin * (n_left**-0.5 + n_right**-0.5)
    samples = ((left, right), (_count_by_class(left), _count_by_class(right)))
    return all(
        abs(a[key] / n_left - b[key] / n_right) < bound
        for a, b in samples
        for key in a.keys() | b.keys()
    )


def _are_compatible(state: _State, subtree: _State, margin: float) -> bool:
    """Return whether frequencies are similar along every shared path with enough samples for the test to fail."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        if right.counts.total() > margin**2:
            if not _have_similar_frequencies(left.counts, right.counts, margin):
                return False
            stack += [
                (left.next[char_class], child)
                for char_class, child in right.next.items()
                if char_class in left.next
            ]
    return True


def _smoothed_transitions(
    state: _State, state_ids: dict[_State, int]
) -> Iterator[tuple[str, tuple[float, int]]]:
    """Yield each character's cost and next state, using Witten-Bell smoothing to back off to its class.

    An unseen class has a high cost and loops back to the same state.
    """
    total = state.counts.total()
    class_counts = _count_by_class(state.counts)
    n_distinct = max(1, len(state.counts))
    for character, char_class in _CLASS_OF.items():
        backoff_probability = (
            class_counts[char_class] / len(char_class) + 1 / len(_CLASS_OF)
        ) / (total + 1)
        probability = (state.counts[character] + n_distinct * backoff_probability) / (
            total + n_distinct
        )
        yield character, (
            -math.log2(probability),
            state_ids[state.next.get(char_class, state)],
        )
