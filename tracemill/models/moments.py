"""Gram matrix computation for estimating covariances and standard errors."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def compute_gram_matrix(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> np.ndarray:
    """Compute the weighted sum of outer products of x = [1, *columns] in a single aggregation.

    Entry [0, 0] is the total weight, and the rest of the first row holds the weighted column sums.
    """
    input_cols = ["_one", *columns]
    vectors = VectorAssembler(inputCols=input_cols, outputCol="_x").transform(
        df.withColumn("_one", lit(1.0))
    )
    vector_pairs = vectors.withColumn("_x_again", col("_x"))
    outer_products = Interaction(
        inputCols=["_x", "_x_again"], outputCol="_products"
    ).transform(vector_pairs)
    sums = (
        outer_products.groupBy("_one")
        .agg(Summarizer.sum(col("_products"), weight))
        .collect()
    )
    shape = len(input_cols), len(input_cols)
    return sums[0][1].toArray().reshape(shape) if sums else np.zeros(shape)
