"""A gated attention network that classifies bags of passages using only bag-level labels.

Follows Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Each passage is encoded
as ``h = tanh(x E + e)``. Its attention weight is the softmax, within the bag, of ``(tanh(h V) * sigmoid(h U)) w``.
The score is a logistic function of the weighted mean of the encodings. Plain softmax attention is diluted in bags
longer than those seen in training, so the logits are scaled by the log of the bag size (Chiang and Cholak, 2022).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mallscope.llm.passages import NUM_FEATURES, PassageBags

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
BAGS_PER_STEP = 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 3e-4
# Adam's standard decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Trace(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per bag; the other fields are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttentionNetwork(NamedTuple):
    """The network weights. Their size is fixed and independent of the training data."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> GatedAttentionNetwork:
        """Initialise a network that has uniform attention and scores every bag 0.5."""

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        attention_layers = (init_layer(ENCODING_SIZE, ATTENTION_SIZE) for _ in range(2))
        zero_weights = map(np.zeros, (ATTENTION_SIZE, ENCODING_SIZE, 1))
        return cls(
            init_layer(NUM_FEATURES, ENCODING_SIZE),
            np.zeros(ENCODING_SIZE),
            *attention_layers,
            *zero_weights,
        )

    def forward(self, bags: PassageBags) -> Trace:
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention * _attention_scale(bags)
        starts = bags.starts
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return Trace(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> GatedAttentionNetwork:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        error = (scores - labels) / len(labels)
        weighted_error = np.repeat(error, bags.sizes) * attention
        grad_logits = (
            weighted_error
            * _attention_scale(bags)
            * (encoded @ self.output - np.repeat(pooled @ self.output, bags.sizes))
        )
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_error, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttentionNetwork(
            bags.features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            (content * gate).T @ grad_logits,
            pooled.T @ error,
            error.sum(keepdims=True),
        )


def train(
    bags: PassageBags, labels: np.ndarray, steps: int, seed: int
) -> GatedAttentionNetwork:
    """Train a network with Adam on random mini-batches of bags, using linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = GatedAttentionNetwork.untrained(rng)
    if not len(labels):
        return network
    feature_means = bags.features.mean(axis=0, dtype=np.float64)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        batch = bags.take(batch_indices)
        grads = network.gradient(
            PassageBags(batch.features - feature_means, batch.sizes),
            labels[batch_indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * weights
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _attention_scale(bags: PassageBags) -> np.ndarray:
    return np.repeat(np.log(bags.sizes), bags.sizes)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
