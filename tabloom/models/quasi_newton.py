"""Limited-memory BFGS (L-BFGS) for a batch of convex problems that are evaluated together."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4
# A problem has converged when its expected decrease is below this fraction of its objective value.
TOLERANCE = 1e-4
# A problem also stops when backtracking reaches this step size, as only rounding error remains.
MIN_STEP_SIZE = 1e-9


def minimize_columns(
    objective: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    hessian_diag: np.ndarray,
    first_step: float,
) -> np.ndarray:
    """Minimise one problem per column, starting from zero.

    `hessian_diag` estimates the diagonal of each problem's Hessian. `objective(points, problems)`
    returns the values and gradients of the listed problems, and costs one pass over a table.
    A problem whose step is rejected backtracks in the next pass while the others advance, so no
    pass is spent on a line search alone.
    """
    points = np.zeros_like(hessian_diag)
    problems = np.arange(hessian_diag.shape[1])
    values, gradients = objective(points, problems)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    scale = np.full(len(problems), first_step)
    step_size = np.ones(len(problems))
    while True:
        direction = -_apply_inverse_hessian(gradients, history, scale / hessian_diag)
        expected_decrease = -_columnwise_dot(gradients, direction)
        if not len(
            active := problems[
                (expected_decrease > TOLERANCE * values) & (step_size > MIN_STEP_SIZE)
            ]
        ):
            return points
        trial_steps = direction[:, active] * step_size[active]
        new_values, new_gradients = objective(points[:, active] + trial_steps, active)
        accepted = (
            new_values
            <= (values - SUFFICIENT_DECREASE * step_size * expected_decrease)[active]
        )
        step_size[active] = np.where(accepted, 1.0, step_size[active] / 3)
        updated = active[accepted]
        step, grad_diff = np.zeros((2, *points.shape))
        step[:, updated] = trial_steps[:, accepted]
        grad_diff[:, updated] = new_gradients[:, accepted] - gradients[:, updated]
        points += step
        gradients += grad_diff
        values[updated] = new_values[accepted]
        scale[updated] = (
            _columnwise_dot(step, grad_diff)[updated]
            / _columnwise_dot(grad_diff, grad_diff / hessian_diag)[updated]
        )
        history.append((step, grad_diff))


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _apply_inverse_hessian(
    vectors: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    diagonal: np.ndarray,
) -> np.ndarray:
    """Multiply `vectors` by the approximate inverse Hessian, using the two-loop recursion.

    Each column skips the history entries of passes in which it wasn't updated.
    """
    corrections = []
    for step, grad_diff in reversed(history):
        curvature = _columnwise_dot(step, grad_diff)
        rho = np.divide(1, curvature, out=np.zeros_like(curvature), where=curvature > 0)
        alpha = rho * _columnwise_dot(step, vectors)
        vectors = vectors - alpha * grad_diff
        corrections.append((step, grad_diff, rho, alpha))
    vectors = vectors * diagonal
    for step, grad_diff, rho, alpha in reversed(corrections):
        vectors = vectors + step * (alpha - rho * _columnwise_dot(grad_diff, vectors))
    return vectors
