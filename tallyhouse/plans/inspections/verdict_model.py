"""Predict the lab's verdict for an inspection record from its measurements.

Verdicts are threshold-based, so the model is a decision tree, which is also easy to interpret and audit.
To avoid label leakage, features use only measurements and findings, never the notes explaining a verdict.
"""

from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit, lower, trim, when

from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.models import get_latest_model_path, save_model

# UMS: unusual but meets the specification. DNMS: does not meet the specification.
VERDICTS = ["Pass", "UMS", "DNMS"]
DEFAULT_TRAINING_END = date(2023, 10, 1)

# Maps each yes/no finding to the first letter of the answer that indicates a defect.
_ADVERSE_ANSWERS = {
    "correct_markings": "n",
    "jacket_defects": "y",
    "shield_cylindrical": "n",
    "xlpe_contamination": "y",
    "tracking_contamination": "y",
    "semicon_circular": "n",
}

# Maps each feature name to its SQL expression.
_FEATURES = {
    "adverse_findings": " + ".join(
        f"IF(startswith(lower(trim({name})), '{answer}'), 1, 0)"
        for name, answer in _ADVERSE_ANSWERS.items()
    ),
    **{
        f"{layer}_{test}": f"coalesce({layer}_{test}_average, {layer}_{test}_a, {layer}_{test}_b, {layer}_{test}_c)"
        for layer in ("tracking", "xlpe")
        for test in ("elongation", "set")
    },
    "covering_thickness": "coalesce(xlpe_tracking_min, xlpe_min + tracking_min)",
    "conductor_ovality": "conductor_od_max - conductor_od_min",
    "overall_ovality": "overall_od_max - overall_od_min",
    **{
        name: name
        for name in (
            "conductor_od_average",
            "overall_od_average",
            "shield_min",
            "xlpe_min",
            "tracking_min",
            "xlpe_concentricity",
            "tracking_concentricity",
            "covering_concentricity",
            "density",
        )
    },
}
# Lower than any real measurement, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1


def verdict_label() -> Column:
    """Return the verdict in its canonical form, or null if it is not one of ``VERDICTS``."""
    normalized_verdict = lower(trim("verdict"))
    return coalesce(
        *(when(normalized_verdict == verdict.lower(), verdict) for verdict in VERDICTS)
    )


def _with_features(records: DataFrame) -> DataFrame:
    feature_exprs = [
        f"IF(abs({sql}) < double('inf'), double({sql}), {_MISSING_SENTINEL}) AS {name}"
        for name, sql in _FEATURES.items()
    ]
    features_df = records.withColumn("label", verdict_label()).selectExpr(
        "entry", "label", *feature_exprs
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        features_df
    )


def fit_verdict_model(records: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on the labelled records, or return None if there are none."""
    labelled_records = records.filter(verdict_label().isNotNull())
    if labelled_records.isEmpty():
        return None
    label_index = (array_position(lit(VERDICTS), col("label")) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "vals": VERDICTS}}
    training_df = _with_features(labelled_records).select(
        "features", label_index.alias("label", metadata=label_metadata)
    )
    return DecisionTreeClassifier(
        maxDepth=7, maxBins=128, minInstancesPerNode=10, seed=0
    ).fit(training_df)


def predict_verdicts(
    model: DecisionTreeClassificationModel | None, records: DataFrame
) -> DataFrame:
    """Return each record's ``label``, if any, and ``predicted_verdict``. Predicts Pass if ``model`` is None."""
    features_df = _with_features(records)
    predictions = (
        features_df.withColumn("prediction", lit(0))
        if model is None
        else model.transform(features_df)
    )
    return predictions.select(
        "entry",
        "label",
        lit(VERDICTS)[col("prediction").cast("int")].alias("predicted_verdict"),
    )


def inspection_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on records completed before ``training_end``, save the ``model``, and score the remaining records."""
    records = read_input(spark, data_dir, "inspections")
    in_training_period = col("testing_completed") < lit(training_end.isoformat())
    model = fit_verdict_model(records.filter(in_training_period))
    if model is not None:
        save_model(spark, model, f"{resolve_output_dir(spark, output_dir)}/model")
    return predict_verdicts(
        model, records.filter(col("testing_completed").isNull() | ~in_training_period)
    )


def predict_with_verdict_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict a verdict for every record using the latest model saved in ``model_dir``."""
    model = DecisionTreeClassificationModel.load(
        get_latest_model_path(spark, model_dir)
    )
    return predict_verdicts(model, read_input(spark, data_dir, "inspections"))
