"""Brute-force reference implementations of the library's Spark computations."""

from collections.abc import Sequence

import numpy as np


def parse_quoted_fields(line: str) -> list[str]:
    is_quoted = line.startswith('"')
    quote_end = line.find('"', 1) if is_quoted else 0
    if quote_end < 0:
        return [line[1:]]
    end = (line + "\t").index("\t", quote_end)
    field = line[1:quote_end] if is_quoted and end == quote_end + 1 else line[:end]
    return (
        [field] if end == len(line) else [field, *parse_quoted_fields(line[end + 1 :])]
    )


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    difference = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(difference).mean() + 1) / 2) if difference.size else None


def ridge_objective(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    reg_param: float,
) -> float:
    """Return the mean log loss plus the L2 penalty on the standardised weights."""
    margins = x @ weights + intercept
    loss = np.mean(np.logaddexp(0, margins) - y * margins)
    return float(loss + reg_param / 2 * np.sum((weights * x.std(axis=0, ddof=1)) ** 2))


def newton_fit(
    x: np.ndarray, y: np.ndarray, reg_param: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise ``ridge_objective``."""
    std = x.std(axis=0, ddof=1)
    non_constant = np.ptp(x, axis=0) > 0
    design = np.column_stack([x[:, non_constant] / std[non_constant], np.ones(len(y))])
    penalty = np.append(np.full(non_constant.sum(), reg_param), 0.0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (probs - y) / len(y) + penalty * coefficients
        hessian = (design.T * (probs * (1 - probs))) @ design / len(y) + np.diag(
            penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-9
    weights = np.zeros(x.shape[1])
    weights[non_constant] = coefficients[:-1] / std[non_constant]
    return weights, float(coefficients[-1])
