"""L2-regularised logistic regression on categorical and numeric features, and ROC AUC.

The fit uses Newton's method, with one pass over the data per iteration. It converges in about six
passes, whereas a gradient method needs a hundred and converges more slowly on rare categories.
Rows and the Hessian are sparse throughout: a pass returns one entry for each pair of categories
that co-occur for some user, and the Newton step is solved by conjugate gradients.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    when,
)

from waymark.functions.columns import count_rows, total
from waymark.functions.ratios import ratio
from waymark.operators.partial_sums import Sparse, Summer
from waymark.operators.running import with_range_slices, with_running_sums
from waymark.sources.scratch import materialize

MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7
_RESIDUAL_TOLERANCE = 1e-12
_TRACE = 1e-4


def encode_indicators(categorical_cols: Sequence[str], prefix: str = "") -> Column:
    """Build an array with one ``column=value`` indicator per non-null categorical column."""
    indicators = [
        concat(lit(f"{prefix}{name}="), col(name).cast("string"))
        for name in categorical_cols
    ]
    return array_compact(array(*indicators))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: an intercept and one coefficient per indicator and numeric column."""

    intercept: float
    by_indicator: Mapping[str, float]
    by_column: Mapping[str, float]

    def log_odds(self, indicators: Column) -> Column:
        """Return the predicted log-odds. Indicators not seen in training contribute zero."""
        terms = [col(name) * coef for name, coef in self.by_column.items()]
        vocab = pa.array(list(self.by_indicator), pa.string())
        coefs = np.array([*self.by_indicator.values(), 0.0])

        @arrow_udf("double")
        def sum_coefficients(arrays: pa.Array) -> pa.Array:
            indices = (
                pc.index_in(arrays.flatten(), vocab).fill_null(len(vocab)).to_numpy()
            )
            row_idx = np.repeat(np.arange(len(arrays)), arrays.value_lengths())
            return pa.array(
                np.bincount(row_idx, coefs[indices], len(arrays)), pa.float64()
            )

        if self.by_indicator:
            terms.append(sum_coefficients(indicators))
        return sum(terms, lit(self.intercept))

    def chance(self, indicators: Column) -> Column:
        """Return the predicted probability of the positive class."""
        return 1 / (1 + exp(-self.log_odds(indicators)))


def fit_logistic(
    df: DataFrame,
    label_col: str,
    indicators: Column,
    numeric_cols: Sequence[str] = (),
    weight: str | None = None,
    reg_param: float = 0.001,
    exempt: Sequence[str] = (),
) -> LogisticModel:
    """Fit a logistic regression of a boolean label on ``indicators`` and ``numeric_cols``.

    Minimises the mean log loss plus ``reg_param / 2`` times the sum of squared coefficients,
    excluding the intercept. Features are not scaled. ``exempt`` indicators get only a tiny
    fraction of the penalty, to keep their coefficients finite. Identical rows are aggregated into
    one weighted row. If the training data has only one class, the model always predicts it.
    """
    grouped_df = materialize(
        df.groupBy(
            indicators.alias("present"), col(label_col).alias("label"), *numeric_cols
        ).agg((F.sum(weight) if weight else count_rows()).alias("weight"))
    )
    positive_weight = when(col("label"), col("weight"))
    n_positive, n = grouped_df.agg(total(positive_weight), total("weight")).first()
    if n_positive in (0, n):
        return LogisticModel(np.inf if n_positive else -np.inf, {}, {})
    vocab = sorted(
        row[0] for row in grouped_df.select(explode("present")).distinct().collect()
    )
    summer = Summer(grouped_df)

    penalty_factors = [
        _TRACE if name in exempt else 1 for name in (*numeric_cols, *vocab)
    ]
    ridge = reg_param * n * np.array([0, *penalty_factors])
    beta = np.r_[np.log(n_positive / (n - n_positive)), np.zeros(len(ridge) - 1)]
    best_loss, step = np.inf, np.zeros(len(ridge))
    for _ in range(MAX_ITERATIONS):
        trial_beta = beta - step
        loss, gradient, hessian = _loss_and_derivatives(
            summer, numeric_cols, vocab, trial_beta
        )
        loss += ridge @ trial_beta**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        beta, best_loss = trial_beta, loss
        step = _solve_newton_step(hessian, ridge, gradient + ridge * beta)
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *coefs = (beta - step).tolist()
            by_indicator = dict(zip(vocab, coefs[len(numeric_cols) :], strict=True))
            return LogisticModel(
                intercept, by_indicator, dict(zip(numeric_cols, coefs))
            )
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_ITERATIONS} steps"
    )


def _loss_and_derivatives(
    summer: Summer, numeric_cols: Sequence[str], vocab: Sequence[str], beta: np.ndarray
) -> tuple[float, np.ndarray, Sparse]:
    """Compute the total log loss at ``beta``, its gradient and its Hessian in one pass.

    All three are accumulated in one sparse vector: Hessian entries at index
    ``row * size + column``, followed by the gradient and then the loss.
    """
    size = len(beta)
    indicator_offset = 1 + len(numeric_cols)
    vocab_array = pa.array(vocab, pa.string())

    def compute_batch_terms(batch: pa.RecordBatch) -> Sparse:
        # Store only each row's active features, zero-padded to the longest row in the batch.
        lengths = batch["present"].value_lengths().to_numpy()
        mask = np.arange(lengths.max()) < lengths[:, None]
        values = np.column_stack(
            [np.ones(len(mask)), *(batch[name] for name in numeric_cols), mask]
        )
        feature_idx = np.zeros(values.shape, np.int64)
        feature_idx[:, :indicator_offset] = np.arange(indicator_offset)
        vocab_idx = pc.index_in(batch["present"].flatten(), vocab_array).to_numpy()
        feature_idx[:, indicator_offset:][mask] = indicator_offset + vocab_idx

        label = np.asarray(batch["label"], float)
        weight = np.asarray(batch["weight"], float)
        logit = (values * beta[feature_idx]).sum(axis=1)
        softplus = np.logaddexp(0, logit)
        prob = np.exp(logit - softplus)
        hessian = np.einsum("n,ni,nj->nij", weight * prob * (1 - prob), values, values)
        gradient = (weight * (prob - label))[:, None] * values
        hessian_idx = size * feature_idx[:, :, None] + feature_idx[:, None, :]
        return (
            np.r_[
                hessian_idx.ravel(),
                size * size + feature_idx.ravel(),
                size * size + size,
            ],
            np.r_[
                hessian.ravel(), gradient.ravel(), weight @ (softplus - label * logit)
            ],
        )

    indices, sums = summer.sparse(compute_batch_terms)
    n_pairs = len(indices) - size - 1
    return sums[-1], sums[n_pairs:-1], (indices[:n_pairs], sums[:n_pairs])


def _solve_newton_step(
    hessian: Sparse, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    size, entries = len(ridge), hessian[1]
    row, column = np.divmod(hessian[0], size)
    diagonal = np.bincount(row, entries * (row == column), size) + ridge
    step = np.zeros(size)
    residual = gradient
    direction = gradient / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    # Every iterate is a descent direction, so stopping early costs an extra Newton iteration
    # but no accuracy.
    for _ in range(10 * size):
        if sq_norm <= _RESIDUAL_TOLERANCE**2 * initial_sq_norm:
            break
        hessian_product = (
            np.bincount(row, entries * direction[column], size) + ridge * direction
        )
        alpha = sq_norm / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return step


def area_under_roc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the ROC AUC of each score column, identified by ``ranked_by``.

    The AUC is the probability that a positive outranks a negative, with ties counting as half.
    Exact scores are ranked in range partitions, so no single task sorts all of them.
    """
    positives = col("positives")
    negatives = col("negatives")
    histogram = (
        df.unpivot(
            label_col,
            [col(name).cast("double") for name in score_cols],
            "ranked_by",
            "value",
        )
        .groupBy("ranked_by", "value")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    sliced = with_range_slices(histogram, "ranked_by", "value")
    concordant_pairs = positives * (col("not_above") - negatives / 2)
    return (
        with_running_sums(sliced, "ranked_by", "value", not_above=negatives)
        .groupBy("ranked_by")
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            ratio(
                ratio(F.sum(concordant_pairs), F.sum(positives)), F.sum(negatives)
            ).alias("auc"),
        )
    )
