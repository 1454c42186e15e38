"""A gated attention network that classifies bags of vectors.

Based on Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018). Bags are passed
as a single matrix of stacked instances, along with the number of instances in each bag.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quoteloom.llm.words import group_indices
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ENCODED, _ATTENDED = 32, 16
_STEPS, _BATCH_BAGS = 1_200, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001


class ForwardPass(NamedTuple):
    """Intermediate activations and per-bag probabilities from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def run(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run a forward pass: encode the instances, apply attention pooling and score each bag."""
        offsets = np.cumsum(bag_sizes) - bag_sizes
        bag_ids = group_indices(bag_sizes)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
        attention /= np.add.reduceat(attention, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        probability = sigmoid(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, probability)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean per-bag log loss with respect to each weight."""
        forward = self.run(instances, bag_sizes)
        bag_ids = group_indices(bag_sizes)
        error = (forward.probability - labels) / len(labels)
        weighted_error = error[bag_ids] * forward.attention
        d_logits = weighted_error * (
            (forward.encoded - forward.pooled[bag_ids]) @ self.output
        )
        d_gated = np.outer(d_logits, self.attention)
        d_content = d_gated * forward.gate * (1 - forward.content**2)
        d_gate = d_gated * forward.content * forward.gate * (1 - forward.gate)
        d_encoded = (
            np.outer(weighted_error, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoded *= 1 - forward.encoded**2
        return GatedAttention(
            encoder=instances.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=forward.encoded.T @ d_content,
            gate=forward.encoded.T @ d_gate,
            attention=(forward.content * forward.gate).T @ d_logits,
            output=forward.pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )


def init_network(input_dim: int) -> GatedAttention:
    """Initialise a network with a zeroed output layer, so it predicts 0.5 for every bag."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return GatedAttention(
        encoder=init_weights(input_dim, _ENCODED),
        encoder_bias=np.zeros(_ENCODED),
        content=init_weights(_ENCODED, _ATTENDED),
        gate=init_weights(_ENCODED, _ATTENDED),
        attention=init_weights(_ATTENDED),
        output=np.zeros(_ENCODED),
        output_bias=np.zeros(1),
    )


def train(bags: Sequence[np.ndarray], labels: np.ndarray) -> GatedAttention:
    """Train the network with Adam on mini-batches of bags. Training is deterministic."""
    rng = np.random.default_rng(1)
    network = init_network(bags[0].shape[1])
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(bags), size=_BATCH_BAGS)
        batch_bags = [bags[index] for index in batch_indices]
        bag_sizes = np.array([len(bag) for bag in batch_bags])
        grads = network.gradient(
            np.concatenate(batch_bags), bag_sizes, labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
