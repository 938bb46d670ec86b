"""Jobs that replace the hosted transaction description classifier with a model trained on its logged responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when, zeroifnull

from thinfile.functions.text import ascii_lower
from thinfile.models.categorizer import (
    CategorizerConfig,
    fit_categorizer,
    load_categorizer,
)
from thinfile.operators import categorization
from thinfile.operators.joins import skew_aware_join
from thinfile.operators.splits import TEST, TRAIN, filter_by_split
from thinfile.operators.statements import parse_transactions
from thinfile.plans.statements import CATEGORIZED_TABLE
from thinfile.schemas import CLASSIFIER_LOG_SCHEMA, STATEMENT_SCHEMA
from thinfile.session import checkpoint
from thinfile.sources.store import Store, log_report, read_path


def _assign_split_by_text() -> Column:
    """Hold out 20% of texts by hashing the text, so duplicates of a test text cannot leak into training."""
    return when(crc32("text") % 5 == 0, TEST).otherwise(TRAIN)


def _load_labelled_texts(source_store: Store, log: str | None) -> DataFrame:
    calls_df = read_path(
        source_store.spark,
        log or source_store.locate("classifier_log"),
        CLASSIFIER_LOG_SCHEMA,
        table="classifier_log",
    )
    return checkpoint(
        categorization.aggregate_category_votes(calls_df).withColumn(
            "split", _assign_split_by_text()
        )
    )


def categorize_with_saved_model(
    spark: SparkSession, uploads: str, model: str, output: str | None = None
) -> DataFrame:
    """Categorise every transaction in the statements at ``uploads`` with the categoriser saved at ``model``.

    Does not require the hosted classifier or its log. Overwrites ``categorized_transactions`` in ``output``.
    """
    categorizer = load_categorizer(spark, model)
    transactions_df = checkpoint(
        parse_transactions(read_path(spark, uploads, STATEMENT_SCHEMA))
    )
    return Store(spark, output).replace(
        CATEGORIZED_TABLE, categorizer.categorize(transactions_df)
    )


def train_statement_categorizer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    log: str | None = None,
    uploads: str | None = None,
    config: CategorizerConfig = CategorizerConfig(),
) -> DataFrame:
    """Train a categoriser on the classifier's accepted responses, save it, and apply it to all statements.

    ``log`` and ``uploads`` default to the tables in ``source``. The model is saved to a new numbered ``categorizer``
    folder, with its accuracy and per-category recall on the test split in ``agreement``. Returns each transaction
    with the number of ``votes`` for its text, the top-voted ``logged_category`` and the predicted ``category``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    uploads = uploads or source_store.locate("bank_statements")
    texts_df = _load_labelled_texts(source_store, log)
    categorizer = fit_categorizer(filter_by_split(texts_df, TRAIN), config)
    bundle = output_store.numbered("categorizer")
    agreement_df = categorization.agreement(
        categorizer.answers(filter_by_split(texts_df, TEST)), {"recall": "category"}
    )
    bundle.publish({"agreement": agreement_df}, "csv")
    categorizer.save(bundle)
    log_report(bundle.path("agreement"), bundle.read("agreement"))

    categorized_df = categorize_with_saved_model(
        spark, uploads, bundle.location, output_store.location
    )
    labels_df = texts_df.select("text", "votes", "logged_category")
    joined_df = skew_aware_join(
        categorized_df.withColumn("text", ascii_lower("description")),
        labels_df,
        "text",
        "left",
    )
    votes = zeroifnull("votes").alias("votes")
    split = _assign_split_by_text().alias("split")
    return joined_df.select(
        "statement_id",
        "line_no",
        "description",
        votes,
        "logged_category",
        split,
        "category",
    )


def compare_categorizers(
    spark: SparkSession,
    source: str,
    log: str | None = None,
    min_votes: int = 5,
    config: CategorizerConfig = CategorizerConfig(),
) -> DataFrame:
    """Compare the recall of merchant keyword matching and a trained categoriser on the test split.

    Returns one row per logged category and one for 'all'. Individual responses are often wrong, so only texts with
    at least ``min_votes`` votes are evaluated.
    """
    source_store = Store(spark, source)
    texts_df = _load_labelled_texts(source_store, log)
    test_df = (
        filter_by_split(texts_df, TEST)
        .where(col("votes") >= min_votes)
        .select("text", "logged_category")
    )
    predictions_df = fit_categorizer(filter_by_split(texts_df, TRAIN), config).answers(
        test_df
    )
    predictions_df = predictions_df.withColumnsRenamed(
        {"text": "description", "category": "learned"}
    )
    comparison_df = categorization.categorize_by_keyword(
        predictions_df, source_store.read("merchant_categories")
    )
    return categorization.agreement(
        comparison_df, {"keyword_recall": "category", "learned_recall": "learned"}
    )
