"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50
RIDGE = 1e-6
TEMPERATURES = np.geomspace(0.25, 4, 41)


@dataclass(frozen=True)
class PlattScale:
    """Platt scaling: a sigmoid that maps scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> "PlattScale":
        """Fit on examples held out from the classifier's training data.

        The targets are smoothed to avoid overconfidence on small, perfectly separable samples.
        """
        n_positive = np.count_nonzero(labels)
        n_negative = len(labels) - n_positive
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.stack((scores, np.ones(len(scores))))
        params = np.zeros(2)
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(params @ inputs)
            gradient = inputs @ (weights * (probs - targets)) + RIDGE * params
            hessian = inputs * (
                weights * probs * (1 - probs)
            ) @ inputs.T + RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params -= step / max(1, np.abs(step).max())
        return cls(*params.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each score."""
        return _sigmoid(self.slope * scores + self.intercept)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax temperature that maximises the likelihood of held-out labels."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    return float(max(TEMPERATURES, key=log_likelihood))


def find_precision_threshold(
    min_precision: float, probs: np.ndarray, is_correct: np.ndarray
) -> float:
    """Return the lowest threshold, at least 0.5, that meets ``min_precision`` on held-out data."""
    for threshold in np.unique(np.append(probs[~is_correct & (probs > 0.5)], 0.5)):
        accepted_is_correct = is_correct[probs > threshold]
        if np.count_nonzero(accepted_is_correct) >= min_precision * len(
            accepted_is_correct
        ):
            break
    return float(threshold)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
