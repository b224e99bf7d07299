"""K-means clustering of tasks by resource usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from tracemill.functions.columns import named, all_not_null
from tracemill.scratch import materialize_and_measure, new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.sinks import write_result
from tracemill.vocabulary import RESOURCES, TASK_KEY

MEAN_USAGE_FEATURES = {
    f"mean_{resource.name}": resource.measure for resource in RESOURCES
}


def cluster_tasks(
    task_usage: DataFrame, cluster_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each task's mean CPU, memory and disk usage with its k-means ``cluster_id``.

    Features are standardized first; otherwise disk usage, which is 100x smaller, would barely affect the distances.
    """
    mean_usage = (
        task_usage.filter(all_not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(
            *named(
                {
                    name: avg(usage_col)
                    for name, usage_col in MEAN_USAGE_FEATURES.items()
                }
            )
        )
        .filter(all_not_null(*MEAN_USAGE_FEATURES))
    )
    mean_aggs = {f"centre_{name}": avg(name) for name in MEAN_USAGE_FEATURES}
    stddev_aggs = {
        f"spread_{name}": when(F.min(name) < F.max(name), stddev_pop(name))
        for name in MEAN_USAGE_FEATURES
    }
    tasks, stats = materialize_and_measure(mean_usage, **mean_aggs, **stddev_aggs)

    def standardize(name: str) -> Column:
        return (col(name) - stats[f"centre_{name}"]) / stats[f"spread_{name}"]

    scaled_features = [
        standardize(name) for name in MEAN_USAGE_FEATURES if stats[f"spread_{name}"]
    ]
    if not scaled_features:
        return tasks.withColumn("cluster_id", lit(0))
    vectors = tasks.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(
        k=cluster_count, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def workload_clusters(
    spark: SparkSession, trace_dir: str, output_path: str, cluster_count: int = 5
) -> DataFrame:
    """Cluster tasks by usage, and write the assignments (``tasks``) and cluster centroids and sizes (``clusters``)."""
    tasks = write_result(
        cluster_tasks(Trace(spark, trace_dir).task_usage(), cluster_count),
        f"{output_path}/tasks",
    )
    centroid_aggs = [avg(name).alias(name) for name in MEAN_USAGE_FEATURES]
    clusters = tasks.groupBy("cluster_id").agg(
        count("*").alias("task_count"), *centroid_aggs
    )
    write_result(clusters, f"{output_path}/clusters")
    return tasks


def query_workload_clusters(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each task's mean usage and cluster assignment."""
    return workload_clusters(spark, trace_dir, new_scratch_path(spark, "workloads"))
