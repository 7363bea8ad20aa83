"""Hidden Markov model map matching: find a track's most likely road sequence with Viterbi.

Based on Newson and Krumm (2009). Emission probability is higher for roads closer to the fix.
Transition probability is higher when the route distance is closer to the straight-line distance
between the fixes. Costs are negative log-likelihoods.
"""

import pyarrow as pa

from haulwatch.kernels.slices import SLICE_START_COLUMN, slice_bounds

NOISE_KM = 0.01
MISMATCH_KM = 0.05
# A transition that differs from the straight-line distance by this much is treated as off-network.
BREAK_KM = 2.0


def choose_roads(runs: pa.Table) -> pa.Table:
    """Return each run's best road (``choice``, an index into ``offsets``) and incoming ``turn``.

    A slice is a sequence of ambiguous runs, preceded by one unambiguous road or by nothing.
    ``turns`` lists the transitions from an ``origin`` candidate of the previous run to a ``goal``
    candidate of this run, each with its ``mismatch_km``. Any other transition is treated as a
    break and has ``turn`` -1.
    """
    path = []
    for start, end in slice_bounds(runs):
        path += _best_path(
            runs.select(["offsets", "turns"]).slice(start, end - start).to_pylist()
        )
    choices, turns = (pa.array(indices, pa.int32()) for indices in zip(*path))
    return pa.table({"run_seq": runs["run_seq"], "choice": choices, "turn": turns})


def _best_path(slice_runs: list[dict]) -> list[tuple[int, int]]:
    costs, trellis = [0.0], []
    for run in slice_runs:
        min_cost = min(costs)
        break_state = (min_cost + BREAK_KM / MISMATCH_KM, costs.index(min_cost), -1)
        states = [break_state] * len(run["offsets"])
        for turn_idx, turn in enumerate(run["turns"] or ()):
            cost = costs[turn["origin"]] + turn["mismatch_km"] / MISMATCH_KM
            states[turn["goal"]] = min(
                states[turn["goal"]], (cost, turn["origin"], turn_idx)
            )
        costs = [
            state[0] - min_cost + _emission_cost(km)
            for state, km in zip(states, run["offsets"])
        ]
        trellis.append(states)

    choice, path = costs.index(min(costs)), []
    for states in reversed(trellis):
        _, prev_choice, turn = states[choice]
        path.append((choice, turn))
        choice = prev_choice
    return path[::-1]


def _emission_cost(offset_km: float | None) -> float:
    return ((offset_km or 0.0) / NOISE_KM) ** 2 / 2
