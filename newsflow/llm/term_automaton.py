"""Finding misspelled lexicon terms: a trie read by a Levenshtein automaton."""

from __future__ import annotations

# A term that ends in this mark stands for the whole word, any other for all words that begin with it.
WHOLE = "$"


def allowed_edits(letters: int, whole: bool) -> int:
    """Insertions, deletions and substitutions that still make a term: fewer in short ones and in beginnings."""
    letters -= 0 if whole else 3
    return 0 if letters < 5 else 1 if letters < 9 else 2


class TermAutomaton:
    """All words within the allowed edits of some term, as one automaton built while it reads.

    A state holds the trie nodes that the letters so far can lead to, each with its edits.
    States and transitions are made when first needed and kept, so reading a letter is a
    dictionary look-up, and most words end the run after a few letters.  The first letter
    has to be right.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[tuple[int, bool, int]]] = [[]]  # term, whole word, allowed edits
        self.most_edits = [0]  # of any term at or below the node
        for number, term in enumerate(terms):
            letters, whole = term.removesuffix(WHOLE), term.endswith(WHOLE)
            edits, node = allowed_edits(len(letters), whole), 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.most_edits.append(0)
                node = self.children[node][letter]
                self.most_edits[node] = max(self.most_edits[node], edits)
            self.ends[node].append((number, whole, edits))
        self.states: dict[frozenset, int] = {}
        self.members: list[dict[int, int]] = []
        self.next: list[dict[str, int]] = []
        self.found: list[tuple[tuple[int, int] | None, tuple[int, int] | None]] = []
        first = {letter: {node: 0} for letter, node in self.children[0].items()}
        self.start = {letter: self._state(nodes) for letter, nodes in first.items()}

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and those that skipping term letters adds; -1 for none."""
        waiting = list(nodes.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits < self.most_edits[child] and nodes.get(child, 99) > edits + 1:
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        if not nodes:
            return -1
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(nodes)
            self.next.append({})
            ends = [(edits, end) for node, edits in nodes.items() for end in self.ends[node] if edits <= end[2]]
            best = [min(((edits, end[0]) for edits, end in ends if end[1] == whole), default=None)
                    for whole in (False, True)]
            self.found.append((best[0], best[1]))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most_edits[node] and nodes.get(node, 99) > edits:
                nodes[node] = edits

        for node, edits in self.members[state].items():
            reach(node, edits + 1)  # a letter too many
            for known, child in self.children[node].items():
                reach(child, edits + (known != letter))
        self.next[state][letter] = out = self._state(nodes)
        return out

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, term)`` of the nearest term, or None."""
        state, best = self.start.get(word[:1], -1), None
        for letter in word[1:]:
            if state < 0:
                return best
            began = self.found[state][0]
            if began and (best is None or began < best):
                best = began
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
        if state >= 0:
            best = min((x for x in (best, *self.found[state]) if x), default=None)
        return best
