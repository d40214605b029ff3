"""Test both networks with finite-difference gradient checks and verify that they ignore padding."""

import numpy as np
import pytest

from panelspark.llm import block_labeller, neural, toxicity_network

NON_PADDING_MASK = np.arange(6)[:, None] < np.array([6, 3, 1])


def gru_with_attention(rng):
    weights = neural.init_recurrent_weights(rng, 4, 3, gates=3)
    weights |= {
        "attention": np.zeros((1, 6)),
        "output": np.zeros((1, 6)),
        "bias": np.zeros(1),
    }

    def forward(weights, inputs):
        logits, backward = toxicity_network.forward(weights, inputs, NON_PADDING_MASK)
        return logits, lambda d_logits: backward(d_logits)[1]

    return weights, forward


def lstm_labeller(rng):
    weights = neural.init_recurrent_weights(rng, 5, 3, gates=4)
    weights |= {"embedding": np.zeros((5, 4)), "output": np.zeros((1, 11))}

    def forward(weights, inputs):
        logits, backward = block_labeller.forward(weights, inputs, NON_PADDING_MASK)
        return logits * NON_PADDING_MASK, lambda d_logits: backward(
            d_logits * NON_PADDING_MASK
        )

    return weights, forward


@pytest.fixture(params=[gru_with_attention, lstm_labeller])
def network(request):
    rng = np.random.default_rng(0)
    weights, forward = request.param(rng)
    weights = {name: rng.normal(0, 0.6, value.shape) for name, value in weights.items()}
    return weights, forward, rng.normal(size=(6, 4, 3))


def test_gradients_match_finite_differences(network):
    weights, forward, inputs = network
    logits, backward = forward(weights, inputs)
    gradients = backward(2 * logits)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -1e-6):
                perturbed = values.copy()
                perturbed[index] += step
                losses.append(
                    np.sum(forward(weights | {name: perturbed}, inputs)[0] ** 2)
                )
            numerical_gradient = (losses[0] - losses[1]) / 2e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, rel=1e-4, abs=1e-6
            ), name


def test_logits_ignore_padding_but_depend_on_last_timestep(network):
    weights, forward, inputs = network
    logits = forward(weights, inputs)[0]
    assert np.allclose(
        forward(weights, np.where(NON_PADDING_MASK[:, None], inputs, 9.0))[0], logits
    )
    inputs[-1, :, 0] += 1
    assert forward(weights, inputs)[0].flat[0] != logits.flat[0]
