"""RuleFit (Friedman and Popescu, 2008): lasso-weighted rules from boosted trees, fitted on a bounded sample."""

from collections.abc import Iterator, Sequence

import numpy as np

# A rule is a conjunction of conditions, each given as (feature, whether it must exceed the threshold, threshold).
Rule = tuple[tuple[str, bool, float], ...]

_NUM_BINS = 64
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_NEWTON_STEPS, _SWEEPS, _ENTRANTS = 40, 30, 15


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the likelihood gain of the best split and the index of the bin to split after."""
    cum_resid, cum_hess, cum_count = (
        np.cumsum(np.bincount(bins, values, _NUM_BINS))
        for values in (residuals, hessians, None)
    )
    gains = cum_resid**2 / (cum_hess + _L2_PENALTY) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    gains = np.where(
        np.minimum(cum_count, cum_count[-1] - cum_count) >= _MIN_LEAF_ROWS,
        gains - gains[-1],
        0,
    )
    return gains.max(), gains.argmax()


def generate_tree_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
) -> list[Rule]:
    """Fit shallow boosted trees, subsampling half the rows and features, and return each node's path as a rule."""
    rng = np.random.default_rng(seed)
    names = list(features)
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    margins = np.full(len(labels), _prior_log_odds(labels))

    def grow_tree(
        rows: np.ndarray, path: Rule, candidates: Sequence[str]
    ) -> Iterator[Rule]:
        probs = _sigmoid(margins[rows])
        residuals = labels[rows] - probs
        hessians = probs * (1 - probs)
        in_bag = subsample_mask[rows]
        splits = {
            name: _find_best_split(
                bins[name][rows[in_bag]], residuals[in_bag], hessians[in_bag]
            )
            for name in candidates
        }
        name = max(splits, key=splits.get, default=None)
        if name is None or splits[name][0] <= 0:
            margins[rows] += (
                _LEARNING_RATE * residuals.sum() / (hessians.sum() + _L2_PENALTY)
            )
            return
        above = bins[name][rows] > splits[name][1]
        threshold = float(
            f"{(features[name][rows[~above]].max() + features[name][rows[above]].min()) / 2:.4g}"
        )
        for side in (False, True):
            child_path = (*path, (name, side, threshold))
            # Keep only the last bound for each feature and direction, since it is the tightest.
            yield tuple(
                sorted({condition[:2]: condition for condition in child_path}.values())
            )
            yield from grow_tree(
                rows[above == side],
                child_path,
                candidates if len(child_path) < depth else [],
            )

    rules = set()
    for _ in range(trees):
        subsample_mask = rng.random(len(labels)) < 0.5
        rules.update(
            grow_tree(
                np.arange(len(labels)),
                (),
                rng.permutation(names)[: (len(names) + 1) // 2].tolist(),
            )
        )
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic approximation around `initial_weights` by coordinate descent."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for j in list(range(len(weights))) * _SWEEPS:
        rho = hessian[j, j] * weights[j] - current_gradient[j]
        new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
        current_gradient += hessian[j] * (new_weight - weights[j])
        weights[j] = new_weight
    return weights


def fit_lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and one weight per row of `activations`, minimising mean log loss + `penalty` * |w|.

    Each Newton step updates an active set: the rules with nonzero weights, plus the few whose gradient magnitude
    most exceeds the penalty.
    """
    design = np.vstack([np.ones(len(labels), bool), activations]).astype(np.float32)
    penalties = np.append(0, np.full(len(activations), penalty))
    weights = np.append(_prior_log_odds(labels), np.zeros(len(activations)))

    def compute_margins(candidate: np.ndarray) -> np.ndarray:
        return candidate[candidate != 0] @ design[candidate != 0]

    def compute_loss(candidate: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * compute_margins(candidate)
        ).mean() + penalties @ abs(candidate)

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(compute_margins(weights))
        gradient = (design @ (probs - labels).astype(np.float32)).astype(float) / len(
            labels
        )
        violations = np.where(
            (weights != 0) | (penalties == 0), np.inf, abs(gradient) - penalties
        )
        active = np.argsort(-violations, kind="stable")[
            : min(np.isinf(violations).sum() + _ENTRANTS, (violations > 0).sum())
        ]
        hessian = (
            (design[active] * (probs * (1 - probs) + 1e-6))
            @ design[active].T
            / len(labels)
        )
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                hessian, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        loss_threshold = compute_loss(weights) - 1e-9
        candidates = (
            weights + step / 2**num_backtracks for num_backtracks in range(10)
        )
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < loss_threshold
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Rule, float]]:
    """Return the intercept and the rules with nonzero weights, or only the smoothed prior if a class is missing."""
    if len(set(labels)) < 2:
        return _prior_log_odds(labels), {}
    rules_by_mask = {}
    for rule in generate_tree_rules(features, labels, trees, depth, seed):
        activations = np.all(
            [(features[name] > threshold) == above for name, above, threshold in rule],
            axis=0,
        )
        if activations.any():
            # Deduplicate rules that match the same rows. Rules are sorted by length, so the shortest is kept.
            rules_by_mask.setdefault(activations.tobytes(), rule)
    activations = np.frombuffer(b"".join(rules_by_mask), bool).reshape(
        len(rules_by_mask), len(labels)
    )
    intercept, *weights = fit_lasso_logistic(activations, labels, penalty).tolist()
    return intercept, {
        rule: weight for rule, weight in zip(rules_by_mask.values(), weights) if weight
    }
