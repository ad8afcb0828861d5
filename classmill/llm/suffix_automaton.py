"""A generalised suffix automaton over word ids, for matching n-grams that indicate test set contamination."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate


class SuffixAutomaton:
    """Accepts every substring of the given items, in space linear in their total length.

    A window of ``items[i]`` is any n-gram of ``window_sizes[i]`` words. Each window is recorded at the state that
    represents it, and ``window_link`` points to the nearest state along the suffix links that has a window.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self.length = array("i", [0])
        self.link = array("i", [-1])
        edges: list[dict[int, int]] = [{}]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(edges, state, word)

        self.items_at: dict[int, dict[int, set[int]]] = {}
        for item_index, (words, window_size) in enumerate(zip(items, window_sizes)):
            state = 0
            for n_read, word in enumerate(words, 1):
                state = edges[state][word]
                while self.length[self.link[state]] >= window_size:
                    state = self.link[state]
                if n_read >= window_size:
                    self.items_at.setdefault(state, {}).setdefault(
                        window_size, set()
                    ).add(item_index)

        self.window_link = array("i", [0]) * len(edges)
        for state in sorted(range(1, len(edges)), key=self.length.__getitem__):
            suffix = self.link[state]
            self.window_link[state] = (
                suffix if suffix in self.items_at else self.window_link[suffix]
            )

        # Flat arrays use a tenth of the memory of the dicts, which matters because every task gets a copy.
        self.first_edge = array("i", accumulate(map(len, edges), initial=0))
        self.edge_word = array(
            "i", (word for out_edges in edges for word in sorted(out_edges))
        )
        self.edge_target = array(
            "i", (out_edges[word] for out_edges in edges for word in sorted(out_edges))
        )

    def windows_in(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan words from the items' vocabulary and yield ``(end, size, state, match_length)`` per matching window.

        ``match_length`` is the length of the longest match with any item that ends at the same word.
        """
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (target := self._step(state, word)) is None:
                state = self.link[state]
                match_length = self.length[state]
            state, match_length = target, match_length + 1
            suffix = state
            while suffix:
                for size in self.items_at.get(suffix, ()):
                    if size <= match_length:
                        yield end, size, suffix, match_length
                suffix = self.window_link[suffix]

    def _step(self, state: int, word: int) -> int | None:
        end = self.first_edge[state + 1]
        edge = bisect_left(self.edge_word, word, self.first_edge[state], end)
        return (
            self.edge_target[edge]
            if edge < end and self.edge_word[edge] == word
            else None
        )

    def _extend(self, edges: list[dict[int, int]], last: int, word: int) -> int:
        if word in edges[last]:
            return self._solid_target(edges, last, word)
        new_state = self._add_state(edges, self.length[last] + 1, 0, {})
        while last >= 0 and word not in edges[last]:
            edges[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(edges, last, word)
        return new_state

    def _solid_target(self, edges: list[dict[int, int]], source: int, word: int) -> int:
        """Return the state whose longest string is that of ``source`` plus ``word``, cloning a state if needed."""
        target = edges[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            edges, self.length[source] + 1, self.link[target], dict(edges[target])
        )
        self.link[target] = clone
        while source >= 0 and edges[source].get(word) == target:
            edges[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(
        self,
        edges: list[dict[int, int]],
        length: int,
        link: int,
        out_edges: dict[int, int],
    ) -> int:
        self.length.append(length)
        self.link.append(link)
        edges.append(out_edges)
        return len(edges) - 1
