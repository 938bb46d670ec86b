"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Every stage processes texts without truncation and returns an empty table for empty input. All stages but the last
preserve their input columns, whatever their names, and keep rows with null or empty text. They treat rows with the same
id and text as one document, keeping or dropping them together. Mixing uses each of those rows and skips empty texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from thinfile.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    queries,
    toxicity,
)
from thinfile.session import make_temp_path
from thinfile.sources.store import Store


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest all input columns in a ``row`` struct so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    scored_df = toxicity.score_toxicity(
        _nest_input_row(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored_df.where(col("predicted") == 0).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars``. Drop documents that lose all their words."""
    is_changed = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    deduped_df = line_dedup.dedup_lines(
        _nest_input_row(docs).withColumn("row", col("row").withField("text", lit("")))
    )
    return (
        deduped_df.where(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, threshold 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    leaks_df = decontamination.find_leaks(docs, Store(spark, sf_dir).read("benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign the blocks to shards, cycling through source weights of 5, 2 and 1."""
    return mixing.build_block_texts(
        docs,
        mixing.plan_mix(
            docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's result is written as Parquet under the stage name in ``output_dir`` and read back as the next stage's
    input. ``output_dir`` defaults to a new subdirectory of the cluster's shared directory. Rerunning with the same
    ``output_dir`` skips completed stages.
    """
    docs = Store(spark, sf_dir).read("documents")
    output_store = Store(spark, output_dir or make_temp_path(spark, "corpus"))
    for name, stage in STAGES:
        docs = (
            output_store.read(name)
            if output_store.holds(name)
            else output_store.replace(name, stage(spark, docs, sf_dir))
        )
    return docs
