"""Split criteria. Each side of the splits is a pair of arrays: row counts and target sums."""

import numpy as np


def squared_error_fall(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Return the reduction in the sum of squared errors.

    For a 0/1 target, this is half the reduction in Gini impurity.
    """
    (yes_count, yes_sum), (no_count, no_sum) = yes, no
    mean_diff = yes_sum / yes_count - no_sum / no_count
    return yes_count * no_count / (yes_count + no_count) * mean_diff**2


def information_gain(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Return the reduction in count-weighted entropy of a 0/1 target.

    The result is exactly 0 if both sides have the same class proportions.
    """
    (yes_count, yes_positives), (no_count, no_positives) = yes, no
    proportions_differ = yes_positives * no_count != no_positives * yes_count
    return (_entropy(yes + no) - (_entropy(yes) + _entropy(no))) * proportions_differ


def _entropy(stats: np.ndarray) -> np.ndarray:
    count, positives = stats
    class_counts = np.stack([positives, count - positives])
    return -(
        class_counts * np.log(np.where(class_counts > 0, class_counts / count, 1))
    ).sum(axis=0)
