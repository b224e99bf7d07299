"""Learn a probabilistic automaton from example strings by state merging.

Implements ALERGIA, from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method" (1994), processing the state with the highest support first.
"""

import math
from collections import Counter
from collections.abc import Iterable

_END = ""
# Smoothing pseudocount for a symbol that was never observed in a state.
_UNSEEN_PROBABILITY = 1 / 128


class _State:
    """A state's outgoing transitions and the observed count of each next symbol, including end of string."""

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


class Automaton:
    """A deterministic automaton with a probability for each transition and a stop probability for each state."""

    def __init__(self, examples: Iterable[str], significance: float = 0.05):
        """Build the examples' prefix tree and merge states that are indistinguishable at this significance level."""
        states = _merge_states(
            _build_prefix_tree(examples), math.sqrt(math.log(2 / significance) / 2)
        )
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self._steps = [
            {
                symbol: (
                    math.log2(count / (state.counts.total() + 1)),
                    state_ids[state.next.get(symbol, state)],
                )
                for symbol, count in state.counts.items()
            }
            for state in states
        ]
        self._surprises = [
            (
                math.log2(_UNSEEN_PROBABILITY / (state.counts.total() + 1)),
                state_ids[state],
            )
            for state in states
        ]

    @property
    def state_count(self) -> int:
        return len(self._steps)

    def log2_likelihood(self, text: str) -> float:
        """Return the log2 probability of this exact string. Unseen symbols are penalized and do not change state."""
        total, state = 0.0, 0
        for symbol in (*text, _END):
            log_prob, state = self._steps[state].get(symbol, self._surprises[state])
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.counts[_END] += 1
    return root


def _merge_states(root: _State, bound_scale: float) -> list[_State]:
    """Merge each frontier state into a compatible retained state, or else retain it. Return the retained states."""
    retained = {root: None}
    while frontier := [
        (source, symbol)
        for source in retained
        for symbol, state in source.next.items()
        if state not in retained
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.next[symbol]
        # A state with low support is compatible with any other, so try the nearest state first.
        target = next(
            (
                other
                for other in [parent, *reversed(retained)]
                if _are_compatible(other, state, bound_scale)
            ),
            None,
        )
        if target is None:
            retained[state] = None
        else:
            parent.next[symbol] = target
            _fold_subtree(target, state)
    return list(retained)


def _are_compatible(target: _State, subtree: _State, bound_scale: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, at these states and along all shared paths."""
    pending = [(target, subtree)]
    while pending:
        left, right = pending.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        bound = bound_scale * (left_total**-0.5 + right_total**-0.5)
        if bound < 1 and any(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            > bound
            for symbol in left.counts.keys() | right.counts.keys()
        ):
            return False
        pending += [
            (left.next[symbol], state)
            for symbol, state in right.next.items()
            if symbol in left.next
        ]
    return True


def _fold_subtree(target: _State, subtree: _State) -> None:
    """Merge a subtree's counts into the states reached from ``target`` by the same strings."""
    pending = [(target, subtree)]
    while pending:
        destination, source = pending.pop()
        destination.counts.update(source.counts)
        for symbol, state in source.next.items():
            if symbol in destination.next:
                pending.append((destination.next[symbol], state))
            else:
                destination.next[symbol] = state
