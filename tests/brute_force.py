"""Naive single-machine reference implementations of the regressors."""

import math

import numpy as np


def ridge(features, labels, alpha=0.5):
    """Return the intercept and coefficients from least squares on a penalty-augmented matrix."""
    num_features = features.shape[1]
    design = np.block(
        [
            [np.ones((len(labels), 1)), features],
            [np.zeros((num_features, 1)), alpha**0.5 * np.eye(num_features)],
        ]
    )
    return np.linalg.lstsq(design, np.append(labels, np.zeros(num_features)))[0]


def elastic_net(features, labels, alpha=0.001, l1_ratio=0.5):
    """Fit the intercept and coefficients by the alternating direction method of multipliers."""
    centred = features - features.mean(axis=0)
    num_features = features.shape[1]
    rho = 0.02
    covariance = centred.T @ centred / len(labels)
    inverse = np.linalg.inv(
        covariance + (alpha * (1 - l1_ratio) + rho) * np.eye(num_features)
    )
    cross_covariance = centred.T @ (labels - labels.mean()) / len(labels)
    weights = dual = np.zeros(num_features)
    for _ in range(200_000):
        unthresholded = inverse @ (cross_covariance + rho * (weights - dual)) + dual
        if abs(unthresholded - weights - dual).max() < 1e-13:
            break
        weights = np.sign(unthresholded) * np.maximum(
            abs(unthresholded) - alpha * l1_ratio / rho, 0
        )
        dual = unthresholded - weights
    return np.append(labels.mean() - features.mean(axis=0) @ weights, weights)


def lasso(features, labels, alpha=0.001):
    return elastic_net(features, labels, alpha, l1_ratio=1.0)


def apply(weights, features):
    return weights[0] + features @ weights[1:]


def rmse(actual, predicted):
    return math.sqrt(np.mean((actual - predicted) ** 2))


def predict_out_of_fold(fit, features, labels):
    """Return out-of-fold predictions over five contiguous folds."""
    predicted = np.empty(len(labels))
    for fold in np.array_split(np.arange(len(labels)), 5):
        weights = fit(np.delete(features, fold, axis=0), np.delete(labels, fold))
        predicted[fold] = apply(weights, features[fold])
    return predicted


def find_best_split(features, residuals, rows, candidate_features, l2, min_rows):
    """Return the gain and left/right row indices of the best split, trying every threshold."""

    def score(indices):
        return residuals[indices].sum() ** 2 / (len(indices) + l2)

    best = (1e-12, None)
    for feature in candidate_features:
        for threshold in np.unique(features[rows, feature])[:-1]:
            left_mask = features[rows, feature] <= threshold
            children = rows[left_mask], rows[~left_mask]
            gain = sum(map(score, children)) - score(rows)
            if min(map(len, children)) >= min_rows and gain > best[0] * (1 + 1e-9):
                best = (gain, children)
    return best


def fit_predict_boosted_trees(features, labels, settings):
    """Fit boosted trees with strict leaf-wise growth and return the training predictions."""
    predicted = np.full(
        len(labels), labels.mean() if settings.start is None else settings.start
    )
    num_features = features.shape[1]
    for tree_index in range(settings.trees):
        residuals = labels - predicted
        feature_ranks = np.random.default_rng([settings.seed, tree_index]).permutation(
            num_features
        )
        candidate_features = np.flatnonzero(
            feature_ranks < int(settings.feature_share * num_features)
        )

        def make_leaf(rows, depth):
            if depth == settings.max_depth:
                return 0.0, None, rows, depth
            split_params = settings.l2, settings.min_leaf_rows
            return (
                *find_best_split(
                    features, residuals, rows, candidate_features, *split_params
                ),
                rows,
                depth,
            )

        leaves = [make_leaf(np.arange(len(labels)), 0)]
        while len(leaves) != settings.max_leaves and leaves[-1][1] is not None:
            _, children, _, depth = leaves.pop()
            leaves += [make_leaf(child, depth + 1) for child in children]
            leaves.sort(key=lambda leaf: leaf[0])
        for _, _, rows, _ in leaves:
            predicted[rows] += (
                settings.rate * residuals[rows].sum() / (len(rows) + settings.l2)
            )
    return predicted
