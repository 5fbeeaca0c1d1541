"""Test LSTM outputs and gradients against the brute-force reference and finite differences."""

import numpy as np
import pytest

from tests.brute_force import run_reference_network
from wayclock.operators import lstm


def random_case(hidden_size, num_steps, num_samples):
    rng = np.random.default_rng(1)
    weights = 3 * lstm.init_weights(hidden_size, rng).astype(np.float64)
    return (
        weights,
        rng.normal(size=(num_steps, 8, num_samples)),
        rng.normal(size=num_samples),
    )


def test_initial_weights():
    weights = lstm.init_weights(64, np.random.default_rng(0))
    assert weights.shape == (147_585,)
    assert np.abs(weights[:137_216]).max() == pytest.approx(64**-0.5, rel=1e-3)
    assert np.abs(weights[137_216:145_472]).max() == pytest.approx(128**-0.5, rel=1e-3)


@pytest.mark.parametrize(("hidden", "steps"), [(1, 1), (5, 30), (64, 30)])
def test_predictions_match_reference(hidden, steps):
    weights, x, _ = random_case(hidden, steps, 3)
    expected = [
        run_reference_network(weights, hidden, x[:, :, sample]) for sample in range(3)
    ]
    assert lstm.Network(hidden).load(weights).forward(x) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize("samples_each", [1, 4])
def test_stacked_networks_predict_their_own_samples(samples_each):
    weights, x, _ = random_case(3, 30, 3 * samples_each)
    stacked_weights = np.stack([weights, -weights, weights[::-1]])
    weights_by_sample = np.repeat(stacked_weights, samples_each, axis=0)
    expected = [
        run_reference_network(w, 3, x[:, :, sample])
        for sample, w in enumerate(weights_by_sample)
    ]
    assert lstm.Network(3).load(stacked_weights).forward(x) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(dropout):
    weights, x, labels = random_case(2, 4, 3)

    def compute_loss(trial_weights):
        predicted = (
            lstm.Network(2)
            .load(trial_weights)
            .forward(x, dropout, np.random.default_rng(7))
        )
        return np.sum((predicted - labels) ** 2)

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    network = lstm.Network(2).load(weights)
    loss, gradient = network.gradient(x, labels, dropout, np.random.default_rng(7))
    assert loss == pytest.approx(compute_loss(weights))
    np.testing.assert_allclose(gradient, numerical_gradient, rtol=1e-5, atol=1e-6)


def test_stacked_network_gradients_use_only_their_unmasked_samples():
    weights, x, labels = random_case(3, 30, 8)
    stacked_weights = np.stack([weights, weights[::-1]])
    sample_mask = np.arange(8) < 7
    losses, gradients = (
        lstm.Network(3).load(stacked_weights).gradient(x, labels, counted=sample_mask)
    )
    for n, sample_slice in enumerate([slice(0, 4), slice(4, 7)]):
        loss, gradient = (
            lstm.Network(3)
            .load(stacked_weights[n])
            .gradient(x[:, :, sample_slice], labels[sample_slice])
        )
        assert losses[n] == pytest.approx(loss, rel=1e-12)
        np.testing.assert_allclose(gradients[n], gradient, rtol=1e-10, atol=1e-12)


@pytest.mark.parametrize("networks", [1, 2])
def test_small_batch_computes_same_gradient_with_fewer_gate_calls(
    monkeypatch, networks
):
    weights, x, labels = random_case(16, 30, 32)
    weights, original_gates, call_counts = (
        np.stack([weights, -weights][:networks]),
        lstm._gates,
        [],
    )

    def gates_spy(preactivations, out):
        call_counts[-1] += 1
        return original_gates(preactivations, out)

    def compute_gradient():
        call_counts.append(0)
        return (
            lstm.Network(16)
            .load(weights)
            .gradient(x, labels, 0.1, np.random.default_rng(7))[1]
        )

    monkeypatch.setattr(lstm, "_gates", gates_spy)
    fused_gradient = compute_gradient()
    assert call_counts == [61]
    monkeypatch.setattr(lstm, "PAIRED_UNITS", 0)
    monkeypatch.setattr(lstm, "SLOPE_BYTES", 0)
    np.testing.assert_allclose(
        fused_gradient, compute_gradient(), rtol=1e-10, atol=1e-12
    )
    assert call_counts == [61, 91]


def test_per_sample_gradients_sum_to_batch_gradient():
    weights, x, labels = random_case(3, 30, 4)
    network = lstm.Network(3).load(weights)
    gradient_sum = sum(network.gradient(x[:, :, [n]], labels[[n]])[1] for n in range(4))
    np.testing.assert_allclose(
        gradient_sum, network.gradient(x, labels)[1], rtol=1e-10, atol=1e-12
    )


@pytest.mark.filterwarnings("error")
def test_saturated_gates_match_in_float32_and_float64():
    weights, x, _ = random_case(3, 30, 4)
    float32_predictions = (
        lstm.Network(3).load(np.float32(weights)).forward(np.float32(1e9 * x))
    )
    assert lstm.Network(3).load(weights).forward(1e9 * x) == pytest.approx(
        float32_predictions, rel=1e-3
    )
