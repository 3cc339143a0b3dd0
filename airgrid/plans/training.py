"""Training-set jobs: the CSV export, its class counts and data-calibrated imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from airgrid.operators import features, imputation, regression, training
from airgrid.plans import stages
from airgrid.session import new_work_dir
from airgrid.sources.sinks import export_csv, materialize, read_csv_export

_INT_COLUMNS = {"dia_semana", "intensidad", "max_o3", "avg_o3", "max_pm25", "avg_pm25", "max_nox", "avg_nox",
                "altitud", "intensidad_cat", "max_no2_cat"}
TRAINING_SCHEMA = StructType(
    [
        StructField(
            c,
            StringType() if c == "hora" else LongType() if c == "distrito" else IntegerType() if c in _INT_COLUMNS else DoubleType(),
            True,
        )
        for c in training.TRAINING_COLUMNS
    ]
)


def training_rows(spark: SparkSession, data_dir: str, lines=training.DEFAULT_LINES) -> DataFrame:
    """Kept training rows before export, still with ``fecha``, integer ``hora`` and the NO2 columns."""
    return training.training_rows(features.complete_cases(stages.feature_rows(spark, data_dir)), lines)


def training_rows_without_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``training_rows``, with missing pollutants estimated from everything but NO2."""
    complete = materialize(features.complete_cases(stages.feature_rows(spark, data_dir)), "complete_cases")
    filled = training.truncate_pollutants(imputation.fill_from_estimates(complete))
    return training.with_classes(training.plausible(filled))


def impute_without_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured and estimated ozone, PM2.5 and NOx of every complete feature row, with NO2 left out of the estimates."""
    return imputation.estimate_pollutants(features.complete_cases(stages.feature_rows(spark, data_dir)))


def build_training_export(spark: SparkSession, data_dir: str, target: str | None = None, impute_from: str = "no2") -> DataFrame:
    """Clean, impute, range-filter and bin the feature table, and export it as CSV with a header.

    Missing pollutants are computed from ``no2``, or with ``impute_from="others"``
    from everything else, which keeps the prediction target out of the
    predictors.  The export fails if ``target`` exists.  Returns the exported
    rows, read back from the CSV files.
    """
    if impute_from not in ("no2", "others"):
        raise ValueError(f"impute_from must be 'no2' or 'others', not {impute_from!r}")
    rows = training_rows if impute_from == "no2" else training_rows_without_no2
    path = target or new_work_dir(spark, "training_export")
    export_csv(training.training_export(rows(spark, data_dir)), path)
    return read_csv_export(spark, path, TRAINING_SCHEMA)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.class_counts(training.training_export(training_rows(spark, data_dir)))


def fitted_imputation_lines(calibration: DataFrame) -> tuple[training.ImputationLine, ...]:
    """Imputation lines whose intercept and slope come from fitted calibration lines.

    Each default line is replaced by the fit of its NO2 column on its target
    (``avg_nox`` uses the ``avg_no2`` on ``avg_nox`` fit and is inverted with
    ``avg_no2``).  The six fits are six rows, read on the driver.
    """
    fits = {(r["y"], r["x"]): (r["intercept"], r["slope"]) for r in calibration.collect()}
    lines = []
    for line in training.DEFAULT_LINES:
        source = "avg_no2" if line.target.startswith("avg_") else "max_no2"
        intercept, slope = fits.get((source, line.target), (None, None))
        lines.append(training.ImputationLine(line.target, source, intercept, slope, line.limit))
    return tuple(lines)


def calibrated_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with missing pollutants imputed from lines fitted on the complete feature rows."""
    complete = materialize(features.complete_cases(stages.feature_rows(spark, data_dir)), "complete_cases")
    calibration = regression.fit_pairs(complete, regression.CALIBRATION_PAIRS, truncate_x=True)
    lines = fitted_imputation_lines(calibration)
    return training.training_export(training.training_rows(complete, lines))
