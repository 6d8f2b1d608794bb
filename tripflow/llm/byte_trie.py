"""A byte-level trie with vectorised traversal over many inputs."""

from collections.abc import Callable

import numpy as np

ROOT = 0
FEW_WALKS = (
    16  # Up to this many traversals, a scalar loop is faster than vectorised steps
)


def add_path(children: list[dict[int, int]], state: int, path: bytes) -> int:
    """Insert `path` starting at `state`, creating any missing states, and return the final state."""
    for byte in path:
        if byte not in children[state]:
            children[state][byte] = len(children)
            children.append({})
        state = children[state][byte]
    return state


class ByteTrie:
    """Array-backed trie. To keep the table compact, each state reserves slots only from its lowest to its highest byte."""

    def __init__(self, children: list[dict[int, int]]):
        base = []
        slots = []
        owners = []
        targets = []
        next_free_slot = 256
        for state, transitions in enumerate(children):
            base.append(next_free_slot - min(transitions, default=0))
            slots += [base[state] + byte for byte in transitions]
            owners += [state] * len(transitions)
            targets += transitions.values()
            next_free_slot = base[state] + max(transitions, default=-1) + 1
        self._base = np.array(base, np.int32)
        self._owner = np.full(next_free_slot + 256, -1, np.int32)
        self._target = np.zeros(next_free_slot + 256, np.int32)
        self._owner[slots], self._target[slots] = owners, targets

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, byte) pair, or ROOT if there is no such transition."""
        slots = self._base.take(states) + next_bytes
        return self._target.take(slots) * (self._owner.take(slots) == states)

    def single_step(self) -> Callable[[int, int], int]:
        """Return a scalar version of `step` that takes one state and one byte."""
        base, owner, target = map(memoryview, (self._base, self._owner, self._target))
        return lambda state, byte: (
            target[slot] if owner[slot := base[state] + byte] == state else ROOT
        )
