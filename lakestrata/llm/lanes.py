"""Deterministic automata that are worked out as words need them, and run over many words at once."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

#: The state from which nothing can be reached any more.
DEAD = 0
#: Bytes that a lane reads in a row.
CHUNK = 48


class Lanes:
    """``step(state, byte)`` gives the next state and a number to add up; None is the dead state.

    Each pair of state and byte is worked out once. Beyond ``most`` states the
    table starts anew, so memory stays bounded whatever the words are.
    """

    def __init__(self, start: Hashable, step: Callable[[Hashable, int], tuple[Hashable, int]], most: int = 100_000) -> None:
        self.step, self.begin, self.most = step, start, most
        self._reset()

    def _reset(self) -> None:
        self.states: list[Hashable] = [None, self.begin]
        self.index = {None: DEAD, self.begin: 1}
        self.table = np.full((1024, 256), -1, np.int32)
        self.table[DEAD] = DEAD
        self.added = np.zeros((1024, 256), np.int16)

    def _learn(self, pairs: np.ndarray) -> None:
        for state, byte in zip((pairs >> 8).tolist(), (pairs & 255).tolist(), strict=True):
            after, add = self.step(self.states[state], byte)
            if after not in self.index:
                self.index[after] = len(self.states)
                self.states.append(after)
                if len(self.states) > len(self.table):
                    self.table = np.concatenate((self.table, np.full_like(self.table, -1)))
                    self.added = np.concatenate((self.added, np.zeros_like(self.added)))
            self.table[state, byte] = self.index[after]
            self.added[state, byte] = add

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last state of each word ``data[start:end]``, an index into ``states``, and its sum.

        Long words are cut into chunks that run side by side, each from the first
        state; a chunk runs again only when the one before it turns out to end in another.
        """
        if len(self.states) > self.most:
            self._reset()
        chunks = np.maximum(1, -(-(end - start) // CHUNK))
        last = np.cumsum(chunks) - 1
        place = np.arange(int(chunks.sum())) - np.repeat(last + 1 - chunks, chunks)
        begin = np.repeat(start, chunks) + place * CHUNK
        until = np.minimum(begin + CHUNK, np.repeat(end, chunks))
        first = np.ones(len(begin), np.int32)
        state, total = self._run(data, begin, until, first)
        while len(again := np.flatnonzero((place > 0) & (np.roll(state, 1) != first))):
            first[again] = state[again - 1]
            state[again], total[again] = self._run(data, begin[again], until[again], first[again])
        return state[last], np.add.reduceat(total, last + 1 - chunks) if len(last) else total

    def _run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state, total = state.copy(), np.zeros(len(start), np.int64)
        order = np.argsort(start - end, kind="stable")
        length = (end - start)[order]
        for place in range(int(length[0]) if len(length) else 0):
            going = (length > place) & (state[order] != DEAD)
            order, length = order[going], length[going]
            if not len(order):
                break
            now, byte = state[order], data[start[order] + place]
            after = self.table[now, byte]
            if (after < 0).any():
                new = after < 0
                self._learn(np.unique(now[new].astype(np.int64) << 8 | byte[new]))
                after = self.table[now, byte]
            total[order] += self.added[now, byte]
            state[order] = after
        return state, total
