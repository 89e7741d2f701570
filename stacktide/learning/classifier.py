"""Train, save and apply a classifier with a fixed list of classes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, lit

from stacktide.operators.layout import repartition_if_small
from stacktide.session import checkpointed

EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Classifier:
    """An ML pipeline of `stages` over `inputs`, which are named feature expressions that must handle nulls."""

    classes: Sequence
    inputs: dict[str, Column]
    stages: Sequence[Transformer | Estimator]

    def fit(self, examples: DataFrame, label_col: str, model_path: str) -> None:
        """Train on repository `examples` to predict `label_col`, and save the model to `model_path`.

        One example with null inputs is added per class as a prior, so a class missing from the
        training data keeps its label index and a small probability.
        """
        classes = lit(list(self.classes))
        prior = examples.sparkSession.range(0, 1, 1, 1).select(
            explode(classes).alias(label_col)
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        label = (array_position(classes, col(label_col)) - 1).alias(
            "label", metadata=label_metadata
        )
        training_data = (
            repartition_if_small(examples)
            .unionByName(prior, allowMissingColumns=True)
            .select(
                "repo_name",
                label,
                *[expr.alias(name) for name, expr in self.inputs.items()],
            )
        )
        Pipeline(stages=list(self.stages)).fit(
            _order_deterministically(checkpointed(training_data))
        ).save(model_path)

    def predict(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add the `predicted` class and class probabilities (`chances`) using the model at `model_path`."""
        scored = PipelineModel.load(model_path).transform(
            repartition_if_small(df).withColumns(self.inputs)
        )
        return scored.select(
            *df.columns,
            lit(list(self.classes))[col("prediction").cast("int")].alias("predicted"),
            vector_to_array("probability").alias("chances"),
        )


def _order_deterministically(examples: DataFrame) -> DataFrame:
    """Repartition and sort examples by their values so that training is reproducible."""
    num_partitions = math.ceil(examples.count() / EXAMPLES_PER_TASK)
    return examples.repartition(num_partitions, "repo_name").sortWithinPartitions(
        *examples.columns
    )
