"""Gradients of all networks against finite differences, and recurrence against a plain loop."""

import numpy as np
import pyarrow as pa
import pytest

from loom.operators.networks import AttentionNetwork, DenseNetwork, RecurrentNetwork, sigmoid

IDS = [[1, 2, 3, 1], [], [4], [2, 2], [0, 1, 2, 3, 4, 4]]


def batch(**columns):
    return pa.RecordBatch.from_pydict(columns)


CASES = {
    "dense": (DenseNetwork(5, (4, 3), 3), batch(x=[[0.1 * i * j - 0.3 for j in range(5)] for i in range(6)], label=[0, 1, 2, 0, 1, 2],
                                                weight=[1.0, 2.0, 0.5, 1.0, 1.0, 3.0])),
    "plain recurrent": (RecurrentNetwork(5, 3, 4, 2, False), batch(ids=IDS, label=[0, 1, 1, 0, 1])),
    "long short-term memory": (RecurrentNetwork(5, 3, 4, 2, True), batch(ids=IDS, label=[0, 1, 1, 0, 1])),
    "attention": (AttentionNetwork(5, 5, 8, 2, 3), batch(words=IDS, endings=[i[::-1] for i in IDS], label=[[i % 3 for i in ids] for ids in IDS])),
}


@pytest.mark.parametrize("name", CASES)
def test_gradients_equal_finite_differences(name):
    network, rows = CASES[name]
    weights = network.start(3) + np.random.default_rng(1).normal(size=network.size) * 0.1
    gradient = network.totals(weights, rows, True)[4:]
    for i in np.random.default_rng(2).choice(network.size, min(60, network.size), replace=False):
        step = np.zeros(network.size)
        step[i] = 1e-5
        slope = (network.totals(weights + step, rows, False)[2] - network.totals(weights - step, rows, False)[2]) / 2e-5
        assert gradient[i] == pytest.approx(slope, abs=1e-6, rel=1e-4)


@pytest.mark.parametrize("gated", [False, True])
def test_recurrence_equals_a_plain_loop(gated):
    network, rows = CASES["long short-term memory" if gated else "plain recurrent"]
    flat = network.start(5)
    w, scores = network.named(flat), network.forward(network.named(flat), rows)[0]
    for ids, found in zip(IDS, scores):
        ends = []
        for side, order in (("f", ids), ("b", ids[::-1])):
            state, memory, total = np.zeros((3, 4))
            for i in order:
                made = w["_words"][i] @ w[f"in_{side}"] + w[f"bias_{side}"] + state @ w[f"again_{side}"]
                if gated:
                    keep, take, show = np.split(sigmoid(made[:12]), 3)
                    memory = keep * memory + take * np.tanh(made[12:])
                    state = show * np.tanh(memory)
                else:
                    state = np.tanh(made)
                total = total + state
            ends.append(total / max(1, len(ids)))
        assert found == pytest.approx(np.concatenate(ends) @ w["out"] + w["bias"])


def test_other_rows_of_a_batch_do_not_matter():
    for network, rows in CASES.values():
        flat = network.start(7)
        together = network.found(flat, rows)[-1].to_pylist()
        alone = [network.found(flat, rows.slice(i, 1))[-1][0].as_py() for i in range(rows.num_rows)]
        for a, b in zip(together, alone):
            assert np.ravel(a) == pytest.approx(np.ravel(b))
