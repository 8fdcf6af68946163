"""Classification metrics for examples with ``label``, ``probability`` and ``split_name`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from aislewise.ml.sampling import TEST, TRAIN
from aislewise.operators.ranking import with_running_total

DECISION_THRESHOLD = 0.5
# Training accuracy exceeding test accuracy by more than this suggests overfitting.
OVERFIT_GAP = 0.05
# Test accuracy above this is implausibly high and suggests label leakage.
LEAKAGE_ACCURACY = 0.90

# Confusion matrix cells, keyed by (label, prediction).
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def with_predictions(scored: DataFrame) -> DataFrame:
    """Add each example's ``prediction`` and confusion matrix ``cell``."""
    prediction = (col("probability") > DECISION_THRESHOLD).cast("int")
    cell = get(lit(list(CONFUSION_CELLS.values())), col("label") * 2 + prediction)
    return scored.withColumns({"prediction": prediction, "cell": cell})


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the examples in each confusion matrix cell. Always returns four rows."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            lit(cell).alias("cell"),
            count_if(col("cell") == cell).alias("example_count"),
        )
        for (label, prediction), cell in CONFUSION_CELLS.items()
    ]
    return (
        with_predictions(scored)
        .agg(array(*cells).alias("cells"))
        .select(inline("cells"))
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC as a single value. Ties count as half; null unless both classes are present."""
    counts_by_score = scored.groupBy("probability").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    ranked = with_running_total(
        counts_by_score, ["probability"], col("negatives"), "negatives_up_to"
    )
    concordant_pairs = col("positives") * (
        col("negatives_up_to") - col("negatives") / 2
    )
    return ranked.agg(
        try_divide(
            F.sum(concordant_pairs),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with train and test accuracy, the test confusion counts and metrics, and a ``verdict``."""
    is_test = col("split_name") == TEST
    is_correct = (col("prediction") == col("label")).cast("int")
    counts = with_predictions(scored).agg(
        avg(when(col("split_name") == TRAIN, is_correct)).alias("train_accuracy"),
        avg(when(is_test, is_correct)).alias("test_accuracy"),
        *[
            count_if(is_test & (col("cell") == cell)).alias(cell)
            for cell in CONFUSION_CELLS.values()
        ],
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    fp, fn, tp = col("fp"), col("fn"), col("tp")
    verdict = (
        when(col("train_accuracy") - col("test_accuracy") > OVERFIT_GAP, "overfit")
        .when(col("test_accuracy") > LEAKAGE_ACCURACY, "leakage")
        .otherwise("acceptable")
    )
    return counts.withColumns(
        {
            "test_precision": safe_divide(tp, tp + fp),
            "test_recall": safe_divide(tp, tp + fn),
            "test_f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "test_auc": roc_auc(scored.filter(is_test)).scalar(),
            "verdict": verdict,
        }
    )
