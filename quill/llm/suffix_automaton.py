"""Generalised suffix automaton over word sequences, with matching statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of words of the sequences it was given.

    ``marks`` holds, for each state, the union (or minimum) of the marks of all
    sequences that contain the state's runs; call :meth:`spread_marks` once after
    the last :meth:`add`.
    """

    def __init__(self) -> None:
        self.step: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.marks: list = [None]

    def __len__(self) -> int:
        return len(self.step)

    def _state(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.marks.append(None)
        return len(self.step) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for the runs of ``target`` that also end after ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable, mark, join=min) -> int:
        """Add one sequence; returns the state of the whole sequence."""
        last = 0
        for word in words:
            target = self.step[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state = last
                while state >= 0 and word not in self.step[state]:
                    self.step[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.step[state][word])
                last = new
            old = self.marks[last]
            self.marks[last] = mark if old is None else join(old, mark)
        return last

    def spread_marks(self, join=min, least: int = 1) -> None:
        """Give each state of ``least`` words or more the marks of longer runs ending with it."""
        for state in sorted(range(1, len(self)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if self.length[up] >= least:
                old = self.marks[up]
                self.marks[up] = self.marks[state] if old is None else join(old, self.marks[state])

    def matches(self, words: Sequence, longest: int, least: int = 1):
        """Matching statistics: yields (position, state, length) of ``least`` words or more.

        ``length`` is that of the longest run ending at the word that some sequence
        contains, cut at ``longest``.
        """
        step, link, lengths = self.step, self.link, self.length
        state = length = 0
        for i, word in enumerate(words):
            target = step[state].get(word)
            while target is None and state:
                state = link[state]
                length = lengths[state]
                target = step[state].get(word)
            if target is None:
                continue
            state = target
            length += 1
            if length >= longest:
                while lengths[link[state]] >= longest:
                    state = link[state]
                length = longest
            if length >= least:
                yield i, state, length
