"""A minimal acyclic transducer: many words, each with its own sequence of ids, in a few flat arrays.

Words that end alike share their last states, so the automaton stays small. Every arc
carries how many words it skips; the sum along a word's path is its number in sorted
order, and that number says where the word's ids are. The arcs of all states lie in one
table, each state's shifted to where they fit between the others', so one step is one
lookup. The arrays make up one file that can be memory-mapped, and numpy follows all
words of a text through it side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A state: whether a word ends there, and its arcs as (byte, next state).
State = tuple[bool, tuple[tuple[int, int], ...]]


def minimal_states(words: list[bytes]) -> list[State]:
    """The fewest states that accept exactly the words, which are different and in order. The start is the last."""
    states: dict[State, int] = {}
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        """Fix the states below ``depth`` of the last word: nothing can be added to them any more."""
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            number = states.setdefault((ends, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], number))

    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        path += [(k == len(word) - 1, []) for k in range(shared, len(word))]
        last = word
    close(0)
    return [*states, (False, tuple(path[0][1]))]


@dataclass(frozen=True)
class Transducer:
    """``base`` and ``ends`` by state; ``owner``, ``target`` and ``skip`` by place in the table of arcs.

    ``first`` has the place in ``ids`` where each word's ids begin, and where the last word's end.
    """

    base: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    skip: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, entries: dict[bytes, list[int]]) -> Transducer:
        """The transducer from words to ids. The empty word can't be one of them."""
        words = sorted(entries)
        states = minimal_states(words)
        sizes: list[int] = []
        for ends, arcs in states:
            sizes.append(ends + sum(sizes[target] for _, target in arcs))
        base = np.zeros(len(states), np.int32)
        room = 2 * sum(len(arcs) for _, arcs in states) + 512
        used, free, at, width = bytearray(room), 0, 0, 0
        table = np.full((3, room), -1, np.int32)
        for state in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
            ends, arcs = states[state]
            if len(arcs) != width:  # fewer arcs may fit where more did not: search again from the first free place
                free = used.index(0, free)
                at, width = max(0, free - 255), len(arcs)
            own = [byte for byte, _ in arcs]
            while own and any([used[at + byte] for byte in own]):
                at += 1
                if at + 256 > len(used):
                    used.extend(bytes(room))
                    table = np.hstack([table, np.full((3, room), -1, np.int32)])
            base[state], skipped = at, int(ends)
            for byte, target in arcs:
                used[at + byte] = 1
                table[:, at + byte] = state, target, skipped
                skipped += sizes[target]
        table = table[:, : int(base.max()) + 256]
        lengths = [len(entries[w]) for w in words]
        ids = np.fromiter((i for w in words for i in entries[w]), np.int32, sum(lengths))
        return cls(base, np.array([e for e, _ in states], np.int32), *table, np.cumsum([0, *lengths], dtype=np.int32), ids)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the word in each span of bytes, or -1."""
        found = np.full(len(starts), -1, np.int64)
        row, at, left = np.arange(len(starts)), starts, ends - starts
        state, number = np.full(len(starts), len(self.base) - 1, np.int32), np.zeros(len(starts), np.int32)
        while len(row):
            place = self.base[state] + data[at]
            known = self.owner[place] == state
            row, at, left, place, number = row[known], at[known] + 1, left[known] - 1, place[known], number[known]
            state, number = self.target[place], number + self.skip[place]
            over = left == 0
            done = over & (self.ends[state] == 1)
            found[row[done]] = number[done]
            row, at, left, state, number = (x[~over] for x in (row, at, left, state, number))
        return found

    def to_bytes(self) -> bytes:
        """All arrays as one file: their lengths, then their 32-bit numbers."""
        parts = [self.base, self.ends, self.owner, self.target, self.skip, self.first, self.ids]
        return np.array([len(p) for p in parts], np.int32).tobytes() + b"".join(p.astype(np.int32).tobytes() for p in parts)

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """The transducer in a file, read as its pages are needed and shared by all processes of a machine."""
        numbers = np.memmap(path, np.int32, "r").view(np.ndarray)
        return cls(*np.split(numbers[7:], np.cumsum(numbers[:6])))
