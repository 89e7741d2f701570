"""Batch inference with any model that maps a prompt to a reply."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

# Takes a prompt, plus the reply's JSON Schema if the caller provides one.
Model = Callable[..., str]
ModelFactory = Callable[[], Model]


class ModelUnavailableError(Exception):
    """The model cannot serve any request. This fails the job, whereas other errors fail only one row."""


def run_inference(
    prompts_df: DataFrame,
    model_factory: ModelFactory,
    max_concurrency: int = 1,
    schema: dict | None = None,
) -> DataFrame:
    """Add the model's `reply` to each `prompt`, or the `call_error` if the call raised.

    Each task initializes the model once, on its first non-null prompt; null prompts are skipped. An
    initialization error fails the job instead of every row. For remote models, `max_concurrency`
    sets the number of concurrent calls per task. If given, `schema` is passed to every call.

    Spark calls the model again whenever the result is recomputed, so materialize it before reuse.
    """

    @arrow_udf("reply string, call_error string")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("reply", pa.string()), ("call_error", pa.string())])
        model = None
        with ThreadPoolExecutor(max_concurrency) as pool:
            map_fn = pool.map if max_concurrency > 1 else map
            for batch in batches:
                if model is None and batch.null_count < len(batch):
                    model = model_factory()
                yield pa.array(
                    list(
                        map_fn(partial(_call_model, model, schema), batch.to_pylist())
                    ),
                    result_type,
                )

    results_df = prompts_df.withColumn(
        "_outcome", predict.asNondeterministic()("prompt")
    )
    return results_df.select(*prompts_df.columns, "_outcome.*")


def _call_model(
    model: Model, schema: dict | None, prompt: str | None
) -> tuple[bytes | None, bytes | None]:
    if prompt is None:
        return None, None
    try:
        return (
            model(prompt) if schema is None else model(prompt, schema)
        ).encode(), None
    except ModelUnavailableError:
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}".encode(errors="replace")
