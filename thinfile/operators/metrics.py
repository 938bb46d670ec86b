"""Binary classification metrics for loan default scores.

Operators expect a ``loan_default`` label of 0 or 1 and ignore rows with a missing label or score.
Those that take a mapping of model names to score columns evaluate all models in one pass and return a row per model,
even if the input is empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    log1p,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from thinfile.functions.decisions import DECISION_THRESHOLD, predicted_class
from thinfile.functions.numeric import column, named, ratio_or_zero
from thinfile.operators.labels import LABEL, is_known_outcome
from thinfile.operators.ranking import (
    RANGE_COLUMN,
    assign_ranges,
    exclusive_running_sum,
)
from thinfile.operators.reshape import stack_rows

Scores = Mapping[str, Column | str]

# Each class is summarized by AUC_QUANTILES quantiles, each with a relative rank error of at most 1 / AUC_ACCURACY.
# Together they bound the error of an approximate AUC by 1/1000 + 2/2000.
AUC_QUANTILES = 1_000
AUC_ACCURACY = 2_000

_CONFUSION_CELLS = [(label, prediction) for label in (0, 1) for prediction in (0, 1)]


def _confusion_cell(label: int, prediction: int) -> Column:
    return col(f"cell_{label}{prediction}")


def _class_metrics(label: int) -> dict[str, Column]:
    tp = _confusion_cell(label, label)
    fn = _confusion_cell(label, 1 - label)
    fp = _confusion_cell(1 - label, label)
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fn + fp),
    }


def _support(label: int) -> Column:
    return _confusion_cell(label, 0) + _confusion_cell(label, 1)


def _accuracy() -> Column:
    return ratio_or_zero(
        _confusion_cell(0, 0) + _confusion_cell(1, 1), _support(0) + _support(1)
    )


def confusion_counts(
    scored_df: DataFrame, scores: Scores, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count the confusion matrix cells per ``model_name``, in columns named ``cell_<label><prediction>``."""
    counts = {}
    model_rows = {name: {} for name in scores}
    for index, (name, score) in enumerate(scores.items()):
        for label, prediction in _CONFUSION_CELLS:
            alias = f"count_{index}_{label}{prediction}"
            counts[alias] = count_if(
                (col(LABEL) == label)
                & (predicted_class(score, threshold) == prediction)
            )
            model_rows[name][f"cell_{label}{prediction}"] = col(alias)
    return scored_df.agg(*named(counts)).select(stack_rows("model_name", model_rows))


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows per model, with the ``loans`` count of each label and prediction."""
    cells = [
        struct(
            lit(label).alias(LABEL),
            lit(prediction).alias("prediction"),
            _confusion_cell(label, prediction).alias("loans"),
        )
        for label, prediction in _CONFUSION_CELLS
    ]
    return counts_df.select("model_name", inline(array(*cells)))


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Compute each model's accuracy, and its precision, recall and F1 for defaults, from ``confusion_counts``."""
    loan_count = _support(0) + _support(1)
    return counts_df.select(
        "model_name",
        loan_count.alias("loans"),
        _accuracy().alias("accuracy"),
        *named(_class_metrics(1)),
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages, from ``confusion_counts``."""
    repaid = _class_metrics(0)
    default = _class_metrics(1)
    loan_count = _support(0) + _support(1)
    macro = {name: (repaid[name] + default[name]) / 2 for name in repaid}
    weighted = {
        name: ratio_or_zero(
            repaid[name] * _support(0) + default[name] * _support(1), loan_count
        )
        for name in repaid
    }
    report_rows = {
        "0": {**repaid, "support": _support(0)},
        "1": {**default, "support": _support(1)},
        "macro": {**macro, "support": loan_count},
        "weighted": {**weighted, "support": loan_count},
    }
    return counts_df.select(
        "model_name", stack_rows("row_name", report_rows), _accuracy().alias("accuracy")
    )


def log_loss(scored_df: DataFrame, log_odds: Scores) -> DataFrame:
    """Compute the mean ``log_loss`` per ``model_name`` from log-odds, in a form that is stable for extreme values."""
    negated_margins = {
        name: column(score) * (1 - 2 * col(LABEL)) for name, score in log_odds.items()
    }
    losses = [
        avg((x + F.abs(x)) / 2 + log1p(exp(-F.abs(x))))
        for x in negated_margins.values()
    ]
    means_df = scored_df.where(is_known_outcome(LABEL)).agg(
        array(*losses).alias("means")
    )
    model_rows = {
        name: {"log_loss": col("means")[index]}
        for index, name in enumerate(negated_margins)
    }
    return means_df.select(stack_rows("model_name", model_rows))


def _merge_score_runs(
    runs_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's consecutive score runs, ordered by ``order_col``, into one.

    ``wins`` counts the concordant (correctly ranked) default/repaid pairs within a run. When runs are merged, each
    default also forms a concordant pair with every repaid loan in the preceding runs.
    """
    concordant_pairs = col("wins") + col("defaults").cast(
        "double"
    ) * exclusive_running_sum("repaid", group_cols, order_col)
    sums = [F.sum(name).alias(name) for name in ("defaults", "repaid", "wins")]
    return runs_df.withColumn("wins", concordant_pairs).groupBy(*group_cols).agg(*sums)


def _group_tied_scores(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate rows into one run per distinct ``score``. Tied pairs count as half a concordant pair."""
    defaults = count_if(col(LABEL) == 1)
    repaid = count_if(col(LABEL) == 0)
    concordant_pairs = defaults.cast("double") * repaid / 2
    return points_df.groupBy(*group_cols, "score").agg(
        defaults.alias("defaults"),
        repaid.alias("repaid"),
        concordant_pairs.alias("wins"),
    )


def _auc_from_pair_counts() -> Column:
    return try_divide("wins", col("defaults").cast("double") * col("repaid"))


def roc_auc(scored_df: DataFrame, scores: Scores) -> DataFrame:
    """Compute ``defaults``, ``repaid`` and the exact ``auc`` per ``model_name``. The AUC is null if a class is absent.

    Tied scores are aggregated before the shuffle. The distinct scores are then range-partitioned, counted in parallel
    and merged, so no single task processes all scores and pairs are never materialized.
    """
    model_scores = stack_rows(
        "model_name",
        {
            name: {"score": column(score).cast("double")}
            for name, score in scores.items()
        },
    )
    points_df = (
        scored_df.where(is_known_outcome(LABEL))
        .select(LABEL, model_scores)
        .where(col("score").isNotNull())
    )
    runs_df = assign_ranges(
        _group_tied_scores(points_df, ["model_name"]), "model_name", "score"
    )
    ranges_df = _merge_score_runs(runs_df, ["model_name", RANGE_COLUMN], "score")
    names_df = scored_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(scores))).alias("model_name")
    )
    models_df = _merge_score_runs(
        ranges_df.unionByName(names_df, allowMissingColumns=True).fillna(0),
        ["model_name"],
        RANGE_COLUMN,
    )
    return models_df.select(
        "model_name", "defaults", "repaid", _auc_from_pair_counts().alias("auc")
    )


def roc_auc_by(
    scored_df: DataFrame, score: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``auc`` for each group that has labelled rows, using range partitioning as in ``roc_auc``."""
    points_df = (
        scored_df.where(is_known_outcome(LABEL))
        .select(*group_cols, LABEL, score.alias("score"))
        .dropna(subset="score")
    )
    ranges_df = _merge_score_runs(
        assign_ranges(_group_tied_scores(points_df, group_cols), *group_cols, "score"),
        [*group_cols, RANGE_COLUMN],
        "score",
    )
    return _merge_score_runs(ranges_df, group_cols, RANGE_COLUMN).select(
        *group_cols, _auc_from_pair_counts().alias("auc")
    )


def roc_auc_approx(scored_df: DataFrame, score_col: str, group_col: str) -> DataFrame:
    """Compute exact class counts and the AUC to within 0.002 per group, in one pass that shuffles only sketches.

    The AUC is computed from evenly spaced quantiles of the two classes. Unlike fixed-width bins, this keeps the error
    bound however tightly the scores are clustered.
    """
    fractions = expr(
        f"array({','.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})"
    )
    class_scores = {
        label: when(col(LABEL) == label, col(score_col)) for label in (0, 1)
    }
    sketches_df = (
        scored_df.where(is_known_outcome(LABEL) & col(score_col).isNotNull())
        .groupBy(group_col)
        .agg(
            *(
                count(value).alias(f"size_{label}")
                for label, value in class_scores.items()
            ),
            *(
                percentile_approx(value, fractions, AUC_ACCURACY).alias(f"at_{label}")
                for label, value in class_scores.items()
            ),
        )
    )
    group_keys = [group_col, "size_0", "size_1"]
    quantiles_df = sketches_df.select(
        *group_keys,
        stack_rows(
            LABEL, {label: {"quantiles": col(f"at_{label}")} for label in (0, 1)}
        ),
    )
    points_df = quantiles_df.select(
        *group_keys, LABEL, explode("quantiles").alias("score")
    )
    return _merge_score_runs(
        _group_tied_scores(points_df, group_keys), group_keys, "score"
    ).select(
        group_col,
        col("size_1").alias("defaults"),
        col("size_0").alias("repaid"),
        _auc_from_pair_counts().alias("auc"),
    )


def compare_models(
    scored_df: DataFrame, scores: Scores, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return each model's AUC and ``binary_metrics``, flagging the model with the highest AUC as ``selected``.

    Ties go to the model listed first in ``scores``.
    """
    # Both sides of the join have exactly one row per model.
    metrics_df = binary_metrics(confusion_counts(scored_df, scores, threshold))
    models_df = (
        roc_auc(scored_df, scores)
        .select("model_name", "auc")
        .join(broadcast(metrics_df), "model_name")
    )
    sort_key = struct("auc", -array_position(lit(list(scores)), col("model_name")))
    summary_df = models_df.agg(
        collect_list(struct("*")).alias("models"),
        max_by("model_name", sort_key).alias("best"),
    )
    comparison_df = summary_df.select(inline("models"), "best")
    return comparison_df.withColumn("selected", col("model_name") == col("best")).drop(
        "best"
    )
