"""Truncated PCA of a wide, sparse matrix using restarted block Lanczos iteration.

Neither the covariance matrix nor the centred matrix, which would be dense, is materialised. Each
iteration multiplies a few vectors by the sparse matrix and by its transpose, subtracting the means
in between (Baglama and Reichel, 2005). New vectors are orthogonalised twice against the basis, and
a full basis restarts from its leading Ritz vectors (Wu and Simon, 2000). The vectors stay in column
bands on the executors; the driver only decomposes small matrices sized by the basis.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tabloom.functions.randomness import derive_random_bits
from tabloom.plans.banded import BandedMatrix, SparseRowBlock
from tabloom.plans.blocks import Block
from tabloom.plans.materialize import create_small_df

# Each iteration uses one vector per component, to find repeated eigenvalues, plus this many extra.
OVERSAMPLING_VECTORS = 14
STEPS_PER_RESTART = 8
# A variance below this fraction of the total is treated as rounding error.
ZERO_TOLERANCE = 1e-11

_LOADINGS_SCHEMA = "index bigint, loadings array<double>"


@dataclass(frozen=True)
class TruncatedComponents:
    """Leading principal components, with `variances` in descending order.

    `total_variance` is summed over all columns. `loadings` has one array per column `index` and
    `scores` has one per row, each with an entry per component. `steps` is the iteration count.
    """

    variances: np.ndarray
    total_variance: float
    loadings: DataFrame
    scores: DataFrame
    steps: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        columns: int,
        components: int,
        scale: bool = False,
        tolerance: float = 2e-4,
        max_steps: int = 500,
    ) -> Self:
        """Fit PCA on sparse rows of distinct `indices` and finite `values`.

        With `scale`, columns are standardised. The fit converges when every component's residual is
        within `tolerance` times its variance, and raises if that takes more than `max_steps`. Fewer
        components are returned if the rank is lower than requested. Signs are chosen so that each
        component's largest-magnitude loading is positive.
        """
        if components < 1:
            raise ValueError("at least one component is needed")
        scores_schema = f"{key} bigint, scores array<double>"
        with BandedMatrix(rows, key, columns) as matrix:
            total_variance = _standardise(matrix, scale) if matrix.rows > 1 else 0.0
            if not total_variance:
                empty_dfs = (
                    create_small_df(rows.sparkSession, [], schema)
                    for schema in (_LOADINGS_SCHEMA, scores_schema)
                )
                return cls(np.zeros(0), total_variance, *empty_dfs, 0)
            variances, ritz_coeffs, steps = _solve_eigenproblem(
                matrix, total_variance, components, tolerance, max_steps
            )
            max_positive, max_negative = matrix.total(
                partial(_loading_extremes, ritz_coeffs), np.maximum
            )
            ritz_coeffs = (
                ritz_coeffs * np.where(max_positive >= max_negative, 1, -1)[:, None]
            )
            matrix.update(lambda band: {"loadings": ritz_coeffs @ band["basis"]})
            offsets = matrix.total(lambda band: band["loadings"] @ band["mean"])
            return cls(
                variances,
                total_variance,
                matrix.band_table(
                    lambda band: [band["columns"], band["loadings"].T], _LOADINGS_SCHEMA
                ),
                matrix.row_table(
                    lambda band: band["loadings"] * band["scale"],
                    lambda block, vectors: [
                        block.keys,
                        block.times(vectors).T - offsets,
                    ],
                    scores_schema,
                ),
                steps,
            )


def _standardise(matrix: BandedMatrix, scale: bool) -> float:
    """Store each column's `scale` and scaled `mean` in the bands; return total scaled variance."""
    num_rows = matrix.rows

    def compute_moments(block: SparseRowBlock, _: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(block.column, block.value**power) for power in (1, 2)], float
        )

    def compute_column_stats(band: Block) -> Block:
        mean, mean_square = band["moments"] / num_rows
        has_variance = mean_square - mean * mean > ZERO_TOLERANCE * mean_square
        variance = (
            np.where(has_variance, mean_square - mean * mean, 1)
            * num_rows
            / (num_rows - 1)
        )
        scale_factor = has_variance / (np.sqrt(variance) if scale else 1)
        return {
            "scale": scale_factor,
            "mean": mean * scale_factor,
            "variance": variance * scale_factor**2,
        }

    matrix.multiply(
        lambda band: np.zeros((2, len(band["columns"]))), compute_moments, "moments"
    )
    matrix.update(compute_column_stats)
    return float(matrix.total(lambda band: band["variance"].sum()))


def _solve_eigenproblem(
    matrix: BandedMatrix,
    total: float,
    components: int,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the variances, their eigenvectors' coefficients in `basis`, and the iteration count.

    `projected_cov` is the covariance matrix projected onto the basis. A band's `residual` is the
    part of the latest product orthogonal to the basis; it provides both the components' error
    estimates and the next basis vectors.
    """
    width = components + OVERSAMPLING_VECTORS
    projected_cov = np.zeros((0, 0))
    matrix.update(partial(_init_random_vectors, width, total))
    for step in range(max_steps + 1):
        overlaps, gram, basis_means, residual_means = matrix.total(_inner_products)
        gram = gram - overlaps @ overlaps.T
        gram_eigvals, gram_eigvecs = np.linalg.eigh(gram)
        is_independent = gram_eigvals > max(
            1e-12 * gram_eigvals[-1], (ZERO_TOLERANCE * total) ** 2
        )

        variances, ritz_coeffs = np.linalg.eigh(projected_cov)
        variances = variances[::-1]
        ritz_coeffs = ritz_coeffs.T[::-1]
        if step:
            rank = int((variances[:components] > ZERO_TOLERANCE * total).sum())
            latest_coeffs = ritz_coeffs[:rank, -len(gram) :]
            squared_errors = np.einsum(
                "ij,jk,ik->i", latest_coeffs, gram, latest_coeffs
            )
            if (
                not is_independent.any()
                or (squared_errors <= (tolerance * variances[:rank]) ** 2).all()
            ):
                return variances[:rank], ritz_coeffs[:rank], step

        restart = None
        if len(projected_cov) >= STEPS_PER_RESTART * width:
            restart = ritz_coeffs[: 2 * width]
            projected_cov = np.diag(variances[: 2 * width])
        whitening = (
            gram_eigvecs[:, is_independent] / np.sqrt(gram_eigvals[is_independent])
        ).T
        offsets = whitening @ (residual_means - overlaps @ basis_means)
        matrix.update(partial(_extend_basis, overlaps, whitening, restart))
        apply_covariance = partial(_multiply_by_covariance, offsets, matrix.rows - 1)
        matrix.multiply(
            lambda band: band["latest"] * band["scale"], apply_covariance, "image"
        )
        border = matrix.total(
            lambda band: band["image"] * band["scale"] @ band["basis"].T
        )
        matrix.update(partial(_compute_residual, border))
        projected_cov = np.pad(projected_cov, (0, len(border)))
        projected_cov[-len(border) :], projected_cov[:, -len(border) :] = (
            border,
            border.T,
        )
    raise RuntimeError(f"the components did not settle within {max_steps} steps")


def _init_random_vectors(width: int, size: float, band: Block) -> Block:
    noise = (
        derive_random_bits(band["columns"] << 32, np.arange(width)[:, None]) / 2**16
        - 0.5
    )
    return {"basis": noise[:0], "residual": size * noise}


def _inner_products(band: Block) -> list[np.ndarray]:
    basis = band["basis"]
    residual = band["residual"]
    mean = band["mean"]
    return [residual @ basis.T, residual @ residual.T, basis @ mean, residual @ mean]


def _extend_basis(
    overlaps: np.ndarray, whitening: np.ndarray, restart: np.ndarray | None, band: Block
) -> Block:
    new_vectors = whitening @ (band["residual"] - overlaps @ band["basis"])
    retained_basis = band["basis"] if restart is None else restart @ band["basis"]
    return {"basis": np.vstack([retained_basis, new_vectors]), "latest": new_vectors}


def _multiply_by_covariance(
    offsets: np.ndarray, degrees: int, block: SparseRowBlock, vectors: np.ndarray
) -> np.ndarray:
    return block.transposed_times(block.times(vectors) - offsets[:, None]) / degrees


def _compute_residual(border: np.ndarray, band: Block) -> Block:
    return {"residual": band["image"] * band["scale"] - border @ band["basis"]}


def _loading_extremes(mixes: np.ndarray, band: Block) -> np.ndarray:
    loadings = mixes @ band["basis"]
    return np.array([loadings.max(axis=1, initial=0), -loadings.min(axis=1, initial=0)])
