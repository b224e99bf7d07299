"""Target encoding of categorical features, such as job name or user, for linear models.

Each category is encoded as the smoothed deviation of its training labels from the global mean. Encodings are
joined from a lookup table, so cardinality is not limited. Null and unseen categories are encoded as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tracemill.functions.columns import explode_records, all_not_null
from tracemill.operators.skew import skew_aware_join

# Pseudo-count of examples with the mean label, which shrinks the encodings of rare categories towards 0.
SMOOTHING = 2


def effect_column(name: str) -> str:
    """Return the output column name that ``apply_target_encoding`` uses for a categorical column."""
    return f"{name}_effect"


def fit_target_encoding(
    train_df: DataFrame, categorical_cols: Sequence[str], deviation: Column
) -> DataFrame:
    """Compute the row count (``examples``) and summed deviation from the mean label per column and category."""
    categories = explode_records(
        {"name": lit(name), "value": col(name).cast("string")}
        for name in categorical_cols
    )
    return (
        train_df.select(categories, deviation.alias("deviation"))
        .filter(all_not_null("value"))
        .groupBy("name", "value")
        .agg(count("*").alias("examples"), F.sum("deviation").alias("deviation"))
    )


def apply_target_encoding(
    df: DataFrame,
    encodings: DataFrame,
    categorical_cols: Sequence[str],
    own_deviation: Column | None = None,
) -> DataFrame:
    """Add a target-encoded column for each categorical column.

    Pass ``own_deviation`` for training data to use leave-one-out encoding. Otherwise, a category that
    occurs once would leak its label and the model would overfit to the encoded features.
    """
    deviation_sum = col("_deviation")
    example_count = col("_examples")
    if own_deviation is not None:
        deviation_sum = deviation_sum - own_deviation
        example_count = example_count - 1
    encoded_value = coalesce(deviation_sum / (example_count + SMOOTHING), lit(0.0))

    encoded = df
    for name in categorical_cols:
        category = col("value").try_cast(df.schema[name].dataType)
        lookup_df = encodings.filter(col("name") == name).select(
            category, "examples", "deviation"
        )
        joined = skew_aware_join(
            encoded,
            lookup_df.toDF(name, "_examples", "_deviation"),
            [name],
            "left",
            like=df,
        )
        encoded = joined.withColumn(effect_column(name), encoded_value).drop(
            "_examples", "_deviation"
        )
    return encoded
