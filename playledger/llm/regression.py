"""Logistic regression on sparse feature vectors, using Spark MLlib."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from playledger.llm.arrays import build_struct_array
from playledger.llm.tasks import map_blocks

ITERATIONS, EXAMPLES_PER_TASK = 40, 10_000


def fit_logistic(
    examples: DataFrame,
    num_features: int,
    class_counts: dict[int, int],
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit on ``label``, ``indices`` and ``values``, and return the coefficients and intercept.

    Class weights are balanced. Features are not standardized, so their scale acts as a prior.
    """

    def to_sparse_vectors(block: pa.RecordBatch) -> dict:
        sparse_vectors = build_struct_array(
            type=np.zeros(len(block), np.int8),
            size=np.full(len(block), num_features),
            indices=block["indices"],
            values=block["values"],
        )
        return {"label": block["label"], "features": sparse_vectors}

    num_examples = sum(class_counts.values())
    schema = StructType().add("label", "double").add("features", VectorUDT())
    vectors = map_blocks(
        examples.coalesce(ceil(num_examples / EXAMPLES_PER_TASK)),
        to_sparse_vectors,
        schema,
    )
    class_count = when(col("label") == 1, class_counts[1]).otherwise(class_counts[0])
    estimator = LogisticRegression(
        maxIter=ITERATIONS,
        regParam=l2_penalty / num_examples,
        standardization=False,
        weightCol="weight",
    )
    model = estimator.fit(vectors.withColumn("weight", num_examples / 2 / class_count))
    return model.coefficients.toArray(), model.intercept
