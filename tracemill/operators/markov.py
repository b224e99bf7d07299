"""Expected total rewards in absorbing Markov chains, one chain per key."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def compute_expected_rewards(
    transitions: DataFrame, keys: Sequence[str], rewards: Sequence[str]
) -> DataFrame:
    """Return ``visits`` and the expected total of each reward until absorption, per key and ``state``.

    ``transitions`` has one row per key, ``state`` and ``next_state`` (null on absorption), with its
    ``visits`` and its per-transition rewards as doubles. It is pre-aggregated, so group size is at most
    quadratic in the number of states, regardless of the size of the source log.
    """
    keys, rewards = list(keys), list(rewards)

    # Nested functions are serialized by value, so executors do not need this package installed.
    def solve(chain):
        states, source_idx = np.unique(chain["state"], return_inverse=True)
        visits = chain.groupby("state")["visits"].sum().to_numpy()
        probs = chain["visits"].to_numpy() / visits[source_idx]
        has_next = chain["next_state"].notna().to_numpy()
        transition_matrix = np.zeros((len(states), len(states)))
        transition_matrix[
            source_idx[has_next], np.searchsorted(states, chain["next_state"][has_next])
        ] = probs[has_next]

        result = chain.iloc[[0] * len(states)][keys].assign(state=states, visits=visits)
        for name in rewards:
            immediate_reward = np.bincount(
                source_idx, weights=probs * chain[name].to_numpy()
            )
            # States that cannot reach the reward are excluded from the linear system and get exactly 0.
            can_reach = immediate_reward != 0
            while (
                expanded := can_reach | (transition_matrix @ can_reach > 0)
            ).sum() > can_reach.sum():
                can_reach = expanded
            system = (
                np.eye(can_reach.sum())
                - transition_matrix[np.ix_(can_reach, can_reach)]
            )
            expected = np.zeros(len(states))
            expected[can_reach] = np.linalg.solve(system, immediate_reward[can_reach])
            result[name] = expected
        return result

    return transitions.groupBy(*keys).applyInPandas(
        solve, transitions.select(*keys, "state", "visits", *rewards).schema
    )
