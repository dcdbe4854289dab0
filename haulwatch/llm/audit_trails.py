"""Minimum-cost paths through a small automaton, with ties broken by the smallest audit string.

Each state stores the path (*trail*) of transitions that reached it. Trails are linked by parent
pointers, so they share common prefixes and can be extended without copying. Equal-cost trails are
compared where they diverge, which binary lifting over rolling hashes finds in logarithmic time.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Transition(NamedTuple):
    """A weighted edge in one step. The ``edits`` from a given source state must be prefix-free."""

    source: int
    target: int
    cost: int
    edits: str


Step = Sequence[Transition]


class Trail:
    """The last node of a path. ``ancestors[k]`` is the path without its last 2**k transitions."""

    __slots__ = ("move", "cost", "digest", "ancestors")

    def __init__(
        self,
        transition: Transition | None = None,
        cost: int = 0,
        digest: int = 0,
        ancestors=(),
    ):
        self.move = transition
        self.cost = cost
        self.digest = digest
        self.ancestors = ancestors

    def extended(self, transition: Transition, modulus: int = _MODULUS) -> "Trail":
        digest, ancestors = self.digest, [self]
        for char in transition.edits:
            digest = (digest * _BASE + ord(char)) % modulus
        while len(jump_table := ancestors[-1].ancestors) >= len(ancestors):
            ancestors.append(jump_table[len(ancestors) - 1])
        return Trail(transition, self.cost + transition.cost, digest, tuple(ancestors))

    def precedes(self, other: "Trail") -> bool:
        """Return whether this trail's audit string sorts before that of ``other``.

        Both trails must have the same root and number of transitions. Unequal hashes prove that
        two prefixes differ, so the search never skips past the point of divergence. Equal hashes
        are verified by node identity, since equal prefixes share a node. After a hash collision,
        the search resumes from the colliding nodes.
        """
        left, right = self, other
        while left is not right:
            for level in reversed(range(len(left.ancestors))):
                if level < len(left.ancestors):
                    left_ancestor = left.ancestors[level]
                    right_ancestor = right.ancestors[level]
                    if left_ancestor.digest != right_ancestor.digest:
                        left, right = left_ancestor, right_ancestor
            if left.ancestors[0] is right.ancestors[0]:
                return left.move.edits < right.move.edits
            left = left.ancestors[0]
            right = right.ancestors[0]
        return False

    def moves(self) -> list[Transition]:
        trail, reversed_transitions = self, []
        while trail.ancestors:
            reversed_transitions.append(trail.move)
            trail = trail.ancestors[0]
        return reversed_transitions[::-1]


def find_best_trails(
    steps: Iterable[Step], start: int, modulus: int = _MODULUS
) -> dict[int, Trail]:
    """Return the minimum-cost trail to each state that is reachable after all steps.

    Ties are broken by the lexicographically smallest audit string. A step must have at most one
    transition per (source, target) pair. ``modulus`` does not affect the result.
    """
    trails = {start: Trail()}
    for step in steps:
        best_by_target = {}
        for transition in step:
            if prefix := trails.get(transition.source):
                cost = prefix.cost + transition.cost
                best_cost, best_prefix, _ = best_by_target.setdefault(
                    transition.target, (cost, prefix, transition)
                )
                if cost < best_cost or (
                    cost == best_cost and prefix.precedes(best_prefix)
                ):
                    best_by_target[transition.target] = cost, prefix, transition
        trails = {
            target: prefix.extended(transition, modulus)
            for target, (_, prefix, transition) in best_by_target.items()
        }
    return trails


def compose_steps(steps: Sequence[Step]) -> list[Transition]:
    """Compose the steps into one equivalent step, so a long sequence can be solved in chunks.

    Each resulting transition's ``edits`` is a single digit: the rank of its audit string among
    those from the same source state.
    """
    transitions = []
    for source in sorted({transition.source for transition in steps[0]}):
        trails = find_best_trails(steps, source)
        for target, trail in trails.items():
            rank = sum(other.precedes(trail) for other in trails.values())
            transitions.append(Transition(source, target, trail.cost, str(rank)))
    return transitions
