"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton has states of the form (characters read, edits used). Intersecting it
with a trie of the lexicon adds the trie node and accepts the terms within the edit budget (Schulz and
Mihov, "Fast string correction with Levenshtein automata", 2002). The set of active states depends only
on the characters read so far, so each transition between state sets is computed once and cached.
"""

from collections.abc import Iterable

from shelfrank.llm.tasks import WordCache

# A term ending in this wildcard is a stem and matches any suffix.
SUFFIX_WILDCARD = "*"
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

States = frozenset[tuple[int, int]]


def normalize_leetspeak(word: str) -> str:
    """Replace leetspeak digits and symbols with letters. All-digit words are left unchanged."""
    return word if word.isalpha() or word.isdigit() else word.translate(LEETSPEAK_TABLE)


def allowed_edits(term: str) -> int:
    """Return a term's edit budget: 0 for up to three characters, 1 for four to seven, and 2 for eight or more."""
    return min(2, len(term.removesuffix(SUFFIX_WILDCARD)) // 4)


class FuzzyLexicon:
    """A trie for fuzzy term lookup. The first character must match exactly, since most misspellings preserve it."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.budget = [0]
        self.term_at: dict[int, str] = {}
        self.open_ended: set[int] = set()
        for term in terms:
            self._add(term)
        self.steps = WordCache(self._step)
        self.starts = {
            first_char: self._closure({node: 0})
            for first_char, node in self.children[0].items()
        }

    def match(self, word: str) -> tuple[str, int] | None:
        """Return ``(term, edits)`` for the closest term within its edit budget, or None. Longer terms win ties."""
        word = normalize_leetspeak(word)
        states = self.starts.get(word[:1], ())
        for character in word[1:]:
            if not states:
                return None
            states = self.steps[states, character]
        candidates = [
            (self.term_at[node], edits)
            for node, edits in states
            if node in self.term_at
        ]
        matches = [
            (term, edits) for term, edits in candidates if edits <= allowed_edits(term)
        ]
        return min(
            matches,
            key=lambda match: (match[1], -len(match[0]), match[0]),
            default=None,
        )

    def _add(self, term: str) -> None:
        node = 0
        # The empty label leads to a wildcard node that consumes any remaining characters.
        for label in [*term[:-1], ""] if term.endswith(SUFFIX_WILDCARD) else term:
            if label not in self.children[node]:
                self.children[node][label] = len(self.children)
                self.children.append({})
                self.budget.append(0)
            node = self.children[node][label]
            self.budget[node] = max(self.budget[node], allowed_edits(term))
            if not label:
                self.open_ended.add(node)
        self.term_at[node] = term

    def _step(self, transition: tuple[States, str]) -> States:
        """Consume one character as a match, a substitution or an insertion, and return the next states."""
        states, character = transition
        edits_by_node: dict[int, int] = {}
        for node, edits in states:
            successors = [
                (child, edits + (label != character))
                for label, child in self.children[node].items()
            ]
            for target, cost in [
                *successors,
                (node, edits + (node not in self.open_ended)),
            ]:
                edits_by_node[target] = min(cost, edits_by_node.get(target, cost))
        return self._closure(edits_by_node)

    def _closure(self, edits_by_node: dict[int, int]) -> States:
        """Compute the epsilon closure over deletions and wildcard edges, pruning states that exceed the edit budget."""
        active: dict[int, int] = {}
        pending = list(edits_by_node.items())
        while pending:
            node, edits = pending.pop()
            if edits < active.get(node, self.budget[node] + 1):
                active[node] = edits
                pending += [
                    (child, edits + bool(label))
                    for label, child in self.children[node].items()
                ]
        return frozenset(active.items())
