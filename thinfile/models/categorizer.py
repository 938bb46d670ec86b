"""A transaction narration categoriser, trained on a hosted classifier's responses, that needs no external calls.

Each text is represented as a set of character n-grams hashed into a fixed number of features, so a merchant is
recognised despite prefixes, suffixes or misspellings. The classifier is MLlib's multinomial logistic regression.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.functions.text import UNRECOGNISED, ascii_lower
from thinfile.models.training import materialize_for_training
from thinfile.operators.joins import skew_aware_join
from thinfile.sources import filesystem as fs
from thinfile.sources.store import Store

MANIFEST_FILE = "categorizer.json"
WEIGHTS_TABLE = "weights"


@dataclass(frozen=True)
class CategorizerConfig:
    """The character n-gram range, number of hashed features, regularisation strength and maximum iterations.

    ``penalty`` is relative to the summed loss, so its effect decreases as the training set grows.
    """

    shortest_run: int = 3
    longest_run: int = 5
    slots: int = 1 << 15
    penalty: float = 0.3
    iterations: int = 50

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest_run <= self.longest_run
            or min(self.slots, self.penalty, self.iterations) <= 0
        ):
            raise InvalidInputError(
                f"Every setting must be above 0, and the runs in order: {self}"
            )

    def with_features(self, df: DataFrame, text: Column) -> DataFrame:
        """Add an L2-normalised ``features`` vector of hashed n-grams. The text is padded with a space at each end."""
        padded = concat(lit(" "), text, lit(" "))
        lengths = range(self.shortest_run, self.longest_run + 1)
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
                for length in lengths
            )
        )
        hashing_tf = HashingTF(
            numFeatures=self.slots, binary=True, inputCol="_runs", outputCol="_slots"
        )
        normalizer = Normalizer(inputCol="_slots", outputCol="features")
        return normalizer.transform(
            hashing_tf.transform(df.withColumn("_runs", ngrams))
        ).drop("_runs", "_slots")


@dataclass(frozen=True)
class Categorizer:
    """A fitted model and the category name for each class index."""

    settings: CategorizerConfig
    categories: Sequence[str]
    weights: LogisticRegressionModel

    def answers(self, texts_df: DataFrame) -> DataFrame:
        """Add the predicted ``category`` and ``confidence`` for each ``text``. Null or empty text gets 'misc_debit'."""
        predictions_df = self.weights.transform(
            self.settings.with_features(texts_df, coalesce("text", lit("")))
        )
        has_text = col("text") != ""
        category = get(lit(list(self.categories)), col("prediction").cast("int"))
        return predictions_df.select(
            *texts_df.columns,
            when(has_text, category).otherwise(UNRECOGNISED).alias("category"),
            when(has_text, array_max(vector_to_array("probability"))).alias(
                "confidence"
            ),
        )

    def categorize(self, transactions_df: DataFrame) -> DataFrame:
        """Add ``category`` and ``confidence`` to stored transactions, classifying each distinct text only once."""
        keyed_df = transactions_df.withColumn(
            "text", ascii_lower(coalesce("description", lit("")))
        )
        categorized_df = skew_aware_join(
            keyed_df, self.answers(keyed_df.select("text").distinct()), "text"
        )
        return categorized_df.select(*transactions_df.columns, "category", "confidence")

    def save(self, bundle: Store) -> None:
        """Save the model to a folder with no existing model. The manifest is written last as a completion marker."""
        self.weights.save(bundle.path(WEIGHTS_TABLE))
        manifest = {
            "categories": list(self.categories),
            "settings": asdict(self.settings),
        }
        fs.write_json(bundle.spark, bundle.path(MANIFEST_FILE), manifest)


def load_categorizer(spark: SparkSession, folder: str) -> Categorizer:
    """Load a model saved by ``Categorizer.save``."""
    if not fs.exists(spark, fs.join(folder, MANIFEST_FILE)):
        raise MissingInputError(f"There is no complete categoriser in {folder}")
    manifest = fs.read_json(spark, fs.join(folder, MANIFEST_FILE))
    model = LogisticRegressionModel.load(fs.join(folder, WEIGHTS_TABLE))
    return Categorizer(
        CategorizerConfig(**manifest["settings"]), manifest["categories"], model
    )


def fit_categorizer(
    texts_df: DataFrame, settings: CategorizerConfig = CategorizerConfig()
) -> Categorizer:
    """Fit a categoriser on every row of the stored output of ``aggregate_category_votes``.

    Each text's weight is split across its categories by vote share. That weight grows logarithmically with the vote
    count, so confirmed labels outweigh single votes without letting a few very frequent texts dominate.
    """
    votes_df = texts_df.select("text", col("votes").alias("of_text"), inline("ballots"))
    weighted_df = votes_df.withColumn(
        "weight", col("votes") / col("of_text") * log2(1 + col("of_text"))
    )
    totals_df = weighted_df.agg(
        sort_array(collect_set("category")), count("*"), F.sum("weight")
    )
    categories, num_rows, total_weight = totals_df.first()
    if not num_rows:
        raise InvalidInputError("There is no accepted reply to learn from")
    label = (array_position(lit(categories), col("category")) - 1).alias("label")
    train_df = weighted_df.select(
        struct("text", "category").alias("key"), "text", label, "weight"
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", standardization=False
    )
    estimator.setParams(
        regParam=settings.penalty / round(total_weight), maxIter=settings.iterations
    )
    model = estimator.fit(
        settings.with_features(
            materialize_for_training(train_df, num_rows, "key"), col("text")
        )
    )
    return Categorizer(settings, categories, model)
