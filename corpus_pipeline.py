"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
return input rows with every column preserved, regardless of column name. Every stage processes the full text
without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sequence, struct

from tracemill.llm.corpus import read_table, row_key
from tracemill.llm.exact_dedup import exact_duplicates
from tracemill.llm.jaccard import jaccard_groups
from tracemill.llm.language import train_language_classifier
from tracemill.llm.mixing import mix_sources
from tracemill.llm.packing import pack_documents
from tracemill.scratch import IterationScratch, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``.

    The classifier is trained on the input's language labels. Without labels, only the letter check applies.
    Null and empty texts are dropped. Nulls in other columns are allowed, and duplicate rows get the same result.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(classifier.identify(col("text"))["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest id.

    Null and blank texts are treated as equal. Null ids sort last, and duplicate rows collapse to one.
    """
    return _replicate_rows(
        docs,
        exact_duplicates(docs).filter("kept").select("row_key", lit(1).alias("times")),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and blank texts never match and are kept. Null ids sort last, and duplicate rows collapse to one.
    """
    groups = jaccard_groups(docs, shingle_words=5, threshold=0.8)
    return _replicate_rows(
        docs, groups.filter("kept").groupBy("row_key").agg(lit(1).alias("times"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting one row each time a document is sampled.

    A document cut at a source's block boundary counts if at least half of it is sampled. Null and blank texts have
    no words and are dropped. A null source is treated as its own source, and duplicate rows are sampled separately.
    """
    repeat_count = F.round(col("taken") / col("size")).cast("int")
    return _replicate_rows(
        docs,
        mix_sources(docs)
        .filter("taken > 0")
        .groupBy("row_key")
        .agg(F.sum(repeat_count).alias("times")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1,024 tokens.

    A null or empty text becomes a single EOS token. Every row is packed, including duplicates and rows with null ids.
    """
    return pack_documents(docs)


def _replicate_rows(docs: DataFrame, repeat_counts: DataFrame) -> DataFrame:
    """Select one document per ``row_key`` in ``repeat_counts`` and replicate it according to the ``times`` column."""
    tiebreaker = struct(
        *[col("row")[name] for name in docs.columns if name != "text"]
    ).cast("string")
    row_num = row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    deduped_df = (
        docs.select(row_key(), struct("*").alias("row"))
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    selected_df = deduped_df.join(repeat_counts.filter("times > 0"), "row_key")
    return selected_df.select("row", explode(sequence(lit(1), "times"))).select("row.*")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is materialized as Parquet, replacing the last."""
    docs = read_table(spark, sf_dir)
    scratch = IterationScratch()
    for _, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
