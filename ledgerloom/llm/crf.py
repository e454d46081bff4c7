"""A linear-chain conditional random field with the labels 0 and 1 (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores each label 1 as `features @ weights` and a -> b as `transitions[a, b]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely labels for each sequence delimited by `offsets`; ties go to 1.

        With binary labels, the forward pass and backtracking only need the score margin of the
        best path ending in 1 over the best path ending in 0.
        """
        (t00, t01), (t10, t11) = self.transitions.tolist()
        margins = (features @ self.weights).tolist()
        labels = [False] * len(margins)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for i in range(start + 1, end):
                prev_margin = margins[i - 1]
                margins[i] += max(prev_margin + t11, t01) - max(prev_margin + t10, t00)
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins[i] >= threshold
                threshold = t01 - t11 if labels[i] else t00 - t10
        return np.array(labels, dtype=bool)


def fit_crf(
    sequences: list[tuple[np.ndarray, np.ndarray]],
    prior: ChainCrf,
    prior_strength: float = 1.0,
    max_steps: int = 20,
) -> ChainCrf:
    """Maximise the likelihood of the known labels under a Gaussian prior centred on `prior`.

    Each sequence is a (features, labels) pair. `UNKNOWN` labels are marginalised out. Sequences are
    padded to the longest, so keep them short. Returns `prior` if there are no sequences.
    """
    if not sequences:
        return prior
    data = _TrainingChains(sequences)
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def compute_objective_and_step(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_likelihood, grad, hessian = data.likelihood(build_model(params))
        penalty_grad = prior_strength * (params - prior_mean)
        step = np.linalg.solve(
            hessian + prior_strength * np.eye(len(params)), grad - penalty_grad
        )
        return log_likelihood - penalty_grad @ (params - prior_mean) / 2, step

    params, (best_objective, step) = prior_mean, compute_objective_and_step(prior_mean)
    for _ in range(max_steps):
        if np.abs(step).max() < 1e-2:
            break
        objective, next_step = compute_objective_and_step(params + step)
        if objective > best_objective:
            params, best_objective, step = params + step, objective, next_step
        else:
            step = step / 2
    return build_model(params)


class _TrainingChains:
    """Training sequences padded into arrays indexed by (position, sequence, feature or label)."""

    def __init__(self, sequences: list[tuple[np.ndarray, np.ndarray]]) -> None:
        shape = (max(len(labels) for _, labels in sequences), len(sequences))
        self.features = np.zeros((*shape, sequences[0][0].shape[1]))
        self.present = np.zeros(shape, dtype=bool)
        self.allowed = np.ones((*shape, 2))
        for i, (features, labels) in enumerate(sequences):
            self.features[: len(labels), i] = features
            self.present[: len(labels), i] = True
            self.allowed[: len(labels), i] = np.column_stack([labels != 1, labels != 0])

    def likelihood(self, model: ChainCrf) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log-likelihood, its gradient and an approximate negative Hessian.

        The approximation treats positions as independent.
        """
        odds = np.exp(np.clip(self.features @ model.weights, -50, 50))
        factors = np.stack([np.ones_like(odds), odds], axis=-1)
        free_log_z, free_probs, free_counts = self._forward_backward(factors, model)
        clamped_log_z, clamped_probs, clamped_counts = self._forward_backward(
            factors * self.allowed, model
        )

        rows = self.features[self.present]
        grad = np.concatenate(
            [(clamped_probs - free_probs) @ rows, clamped_counts - free_counts]
        )
        hessian = np.diag(
            np.concatenate([np.zeros(rows.shape[1]), free_counts + clamped_counts])
        )
        hessian[:-4, :-4] = (rows.T * (free_probs * (1 - free_probs))) @ rows
        return clamped_log_z - free_log_z, grad, hessian

    def _forward_backward(
        self, factors: np.ndarray, model: ChainCrf
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, label-1 marginals and expected transition counts."""
        transitions = np.exp(model.transitions)
        forward = np.empty_like(factors)
        scale = np.empty((*factors.shape[:2], 1))
        for i, factor in enumerate(factors):
            unscaled = (forward[i - 1] @ transitions if i else 1) * factor
            scale[i] = unscaled.sum(axis=1, keepdims=True)
            forward[i] = unscaled / scale[i]

        backward = np.ones_like(factors)
        transition_counts = np.zeros((2, 2))
        for i in reversed(range(1, len(factors))):
            mask = self.present[i]
            message = (factors[i] * backward[i] / scale[i])[mask]
            transition_counts += transitions * (forward[i - 1, mask].T @ message)
            backward[i - 1, mask] = message @ transitions.T
        marginals = (forward * backward)[self.present][:, 1]
        return (
            float(np.log(scale[self.present]).sum()),
            marginals,
            transition_counts.ravel(),
        )
