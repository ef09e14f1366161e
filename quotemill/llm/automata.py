"""Probabilistic automata for string formats, inferred by merging the states of a prefix tree.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method",
1994). Random keys share no prefixes, so the tree branches on character classes, while each state counts individual
characters. A fixed prefix therefore keeps its own states, and the states of a random body merge into a loop.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = ""
ALPHABET = (END_SYMBOL, *map(chr, range(0x21, 0x7F)))

_CHAR_CLASSES = {
    char: group[0]
    for group in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for char in group
}
_UNKNOWN_CHAR_BITS = 24.0


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton where ``moves[state][character]`` is the transition's cost in bits and next state.

    State 0 is the initial state. The last state is a unigram model, used as the fallback for transitions not seen
    in the training examples.
    """

    moves: tuple[dict[str, tuple[float, int]], ...]

    def bits(self, text: str) -> float:
        """Return the negative log2 likelihood of ``text``."""
        total = 0.0
        state = 0
        unknown_transition = (_UNKNOWN_CHAR_BITS, -1)
        for char in text:
            cost, state = self.moves[state].get(char, unknown_transition)
            total += cost
        return total + self.moves[state][END_SYMBOL][0]

    def without_order(self) -> Automaton:
        """Return the single-state (unigram) automaton for the same examples."""
        return Automaton(self.moves[-1:])


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge states that do not differ significantly."""
    root, unigram_counts = _State(), Counter()
    for example in sorted(examples):
        state = root
        for char in example:
            state.counts[char] += 1
            state = state.children.setdefault(_char_class(char), _State())
        state.counts[END_SYMBOL] += 1
        unigram_counts.update([*example, END_SYMBOL])
    prior = _smooth_counts(unigram_counts, dict.fromkeys(ALPHABET, 1 / len(ALPHABET)))

    states = [root]
    while frontier := [
        (s, label, child)
        for s in states
        for label, child in s.children.items()
        if child not in states
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].counts.total())
        compatible = [
            other for other in states if _are_compatible(other, state, significance)
        ]
        if compatible:
            parent.children[label] = min(
                compatible,
                key=lambda other: _negative_log_likelihood(
                    state.counts, other.counts, prior
                ),
            )
            _merge_states(state, into=parent.children[label])
        else:
            states.append(state)

    def build_transitions(
        probabilities: dict[str, float], children: dict[str, _State]
    ) -> dict[str, tuple[float, int]]:
        targets = {label: states.index(child) for label, child in children.items()}
        return {
            char: (-math.log2(p), targets.get(_char_class(char), -1))
            for char, p in probabilities.items()
        }

    return Automaton(
        (
            *(
                build_transitions(_smooth_counts(state.counts, prior), state.children)
                for state in states
            ),
            build_transitions(prior, {}),
        )
    )


def _char_class(char: str) -> str:
    return _CHAR_CLASSES.get(char, char)


def _smooth_counts(counts: Counter, prior: dict[str, float]) -> dict[str, float]:
    """Apply Witten-Bell smoothing, weighting the prior by the number of distinct characters observed."""
    weight = max(len(counts), 1)
    total = counts.total()
    return {
        char: (counts[char] + weight * p) / (total + weight)
        for char, p in prior.items()
    }


def _negative_log_likelihood(
    observed: Counter, expected: Counter, prior: dict[str, float]
) -> float:
    probabilities = _smooth_counts(expected, prior)
    return -sum(
        n * math.log(probabilities[char])
        for char, n in observed.items()
        if char in probabilities
    )


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Apply Hoeffding's test to each character and class in both states and their corresponding descendants."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, candidate)]
    while pairs:
        first, second = pairs.pop()
        n_first = first.counts.total()
        n_second = second.counts.total()
        bound = scale * (n_first**-0.5 + n_second**-0.5)
        if bound >= 1:
            continue
        class_diffs = Counter()
        for char in first.counts | second.counts:
            freq_diff = first.counts[char] / n_first - second.counts[char] / n_second
            if abs(freq_diff) > bound:
                return False
            class_diffs[_char_class(char)] += freq_diff
        if max(map(abs, class_diffs.values())) > bound:
            return False
        pairs += [
            (first.children[label], child)
            for label, child in second.children.items()
            if label in first.children
        ]
    return True


def _merge_states(state: _State, into: _State) -> None:
    pairs = [(state, into)]
    while pairs:
        source, target = pairs.pop()
        target.counts.update(source.counts)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                pairs.append((child, target.children[label]))
