"""Shared classifier utilities: bounded sampling of labelled documents, optimisation and scoring."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    isnotnull,
    struct,
    xxhash64,
)

from stacktide.functions.binding import evaluate_once
from stacktide.llm.arrays import slice_texts_by_bytes
from stacktide.llm.splitting import sanitize_text
from stacktide.operators.ranking import get_top_n_per_group

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` documents by id hash, returning `doc_id`, `text` and `label`.

    Only labels 0 and 1 are used. Ids with conflicting labels are dropped, and rows are deduplicated by id.
    """
    sampled_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter("label IN (0, 1)")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = get_top_n_per_group(labelled, ["doc_id"], [xxhash64("text")], 1)
    return deduplicated.select(
        col("doc_id").cast("long"), sanitize_text(), col("label").cast("int")
    )


def score_column(score_fn: Callable[[pa.Array], np.ndarray], text_col: str) -> Column:
    """Apply `score_fn` to batches of full texts from `text_col`, without a shuffle."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slice_texts_by_bytes(texts):
                yield pa.array(score_fn(texts[span]))

    return score(sanitize_text(text_col))


def keep(docs: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive condition, evaluating it once regardless of downstream filters or joins."""
    return (
        docs.select(struct("*").alias("row"), evaluate_once(condition).alias("kept"))
        .filter("kept")
        .select("row.*")
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective,
    params: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must return its value and gradient."""
    value, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        while -gradient @ step > tolerance * max(abs(value), 1):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + SUFFICIENT_DECREASE * gradient @ step:
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
