"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each instance is encoded, gated attention weights the instances in a bag, and a logistic unit scores their weighted
mean. Only bags have labels, so the model learns which instances drive the prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bidsift.llm.arrays import RaggedArray

N_HIDDEN, N_ATTENTION = 24, 12
BAGS_PER_STEP = 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-3
_ADAM_DECAYS = (0.9, 0.999)
# Prevents a feature with near-zero training variance from dominating when it does occur.
_MIN_STD = 0.1


@dataclass(frozen=True)
class Activations:
    """Layer outputs of a forward pass. The first five have one row per instance, the last two one per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, mean: np.ndarray, std: np.ndarray) -> GatedAttention:
        """Initialize a model that scores every bag as 0.5."""
        rng = np.random.default_rng(0)
        branch_shape = (N_HIDDEN, N_ATTENTION)
        shapes = {
            "encoder": (len(mean), N_HIDDEN),
            "content": branch_shape,
            "gate": branch_shape,
            "attention": (N_ATTENTION,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zeros = {
            "encoder_bias": np.zeros(N_HIDDEN),
            "output": np.zeros(N_HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(mean, std, weights | zeros)

    @classmethod
    def fit(
        cls, bags: Sequence[np.ndarray], labels: np.ndarray, n_steps: int
    ) -> GatedAttention:
        """Minimize cross-entropy with Adam. Training is deterministic for the same bags in the same order."""
        n_instances = sum(map(len, bags))
        mean = sum(bag.sum(axis=0, dtype=float) for bag in bags) / n_instances
        variance = sum(((bag - mean) ** 2).sum(axis=0) for bag in bags) / n_instances
        model = cls.untrained(mean, np.sqrt(variance) + _MIN_STD)
        rng = np.random.default_rng(1)
        moments = {
            name: np.zeros((2, *weights.shape))
            for name, weights in model.weights.items()
        }
        for step in range(1, n_steps + 1):
            indices = rng.integers(len(bags), size=BAGS_PER_STEP)
            batch = RaggedArray.of_lengths(
                np.concatenate([bags[i] for i in indices]),
                [len(bags[i]) for i in indices],
            )
            for name, gradient in model.gradients(batch, labels[indices]).items():
                gradient = gradient + WEIGHT_DECAY * model.weights[name]
                for moment, decay, term in zip(
                    moments[name], _ADAM_DECAYS, (gradient, gradient**2)
                ):
                    moment += (term - moment) * (1 - decay) / (1 - decay**step)
                first_moment, second_moment = moments[name]
                model.weights[name] -= (
                    LEARNING_RATE
                    * (1 - step / (n_steps + 1))
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def forward(self, bags: RaggedArray) -> Activations:
        """Run a forward pass on non-empty bags whose values are feature vectors."""
        weights = self.weights
        starts = bags.bounds[:-1]
        bag_indices = bags.owners()
        inputs = (bags.values - self.centre) / self.spread
        encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_indices])
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        bag_indices = bags.owners()
        acts = self.forward(bags)
        grad_logit = (acts.scores - labels) / len(bags)
        grad_pooled = np.outer(grad_logit, weights["output"])[bag_indices]
        grad_energy = acts.attention * (
            grad_pooled * (acts.encoded - acts.pooled[bag_indices])
        ).sum(axis=1)
        grad_product = np.outer(grad_energy, weights["attention"])
        grad_content = grad_product * acts.gate * (1 - acts.content**2)
        grad_gate = grad_product * acts.content * acts.gate * (1 - acts.gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded = (grad_pooled * acts.attention[:, None] + grad_via_attention) * (
            acts.encoded > 0
        )
        return {
            "encoder": acts.inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": acts.encoded.T @ grad_content,
            "gate": acts.encoded.T @ grad_gate,
            "attention": grad_energy @ (acts.content * acts.gate),
            "output": grad_logit @ acts.pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
