"""From the feature table to the model-ready training set.

Steps, in this order: keep complete cases, impute missing pollutants from NO2
by inverting a calibration line, truncate the six pollutant columns to
integers, drop rows outside the plausible range, and bin intensity and peak
NO2 into classes.  Every step is a per-row expression or filter, so the whole
chain runs inside one stage with no shuffle.

Caution for modelling: the imputed pollutants are computed from NO2, and peak
NO2 is the prediction target, so imputed rows carry the target into the
predictors.  ``operators.imputation`` estimates them without NO2.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.columns import clamped_class, hour_label, truncate_int


@dataclass(frozen=True)
class ImputationLine:
    """``target = (source - intercept) / slope``; above ``limit`` of the source the estimate is 0."""

    target: str
    source: str
    intercept: float
    slope: float
    limit: float | None = None


# Calibration lines used to impute missing pollutants from NO2: for each
# target, the NO2 column it is computed from, the intercept b and slope m of
# the line NO2 = m * target + b, and the NO2 level above which the estimate is 0.
DEFAULT_LINES = (
    ImputationLine("avg_o3", "avg_no2", 61.27692401, -0.51746665),
    ImputationLine("max_o3", "max_no2", 65.28363081, -0.5163941),
    ImputationLine("avg_pm25", "avg_no2", 16.62141325, 1.93788304, 100.0),
    ImputationLine("max_pm25", "max_no2", 18.19584719, 2.08983974, 125.0),
    ImputationLine("avg_nox", "max_no2", 19.50490427, 0.2777936),
    ImputationLine("max_nox", "max_no2", 21.26937607, 0.26389714),
)

POLLUTANT_COLUMNS = ("max_o3", "avg_o3", "max_pm25", "avg_pm25", "max_nox", "avg_nox")
# Upper bound of a plausible peak PM2.5 value.
MAX_PM25_LIMIT = 110
INTENSITY_CLASS_WIDTH, INTENSITY_TOP_CLASS = 2000, 5
NO2_CLASS_WIDTH, NO2_TOP_CLASS = 25, 16

TRAINING_COLUMNS = (
    "hora", "dia_semana", "distrito", "intensidad",
    "max_o3", "avg_o3", "max_pm25", "avg_pm25", "max_nox", "avg_nox",
    "tmax", "tmed", "tmin", "velmedia", "prec", "altitud", "intensidad_cat", "max_no2_cat",
)


def impute(features: DataFrame, lines: tuple[ImputationLine, ...] = DEFAULT_LINES) -> DataFrame:
    """Fill NULL pollutants from NO2 and truncate the six pollutant columns toward zero.

    A line whose slope is NULL or 0 cannot be inverted; rows that need it are
    dropped.
    """
    out = features
    for line in lines:
        target, source = F.col(line.target), F.col(line.source)
        usable = line.slope is not None and line.slope != 0 and line.intercept is not None
        estimate = (source - F.lit(line.intercept)) / F.lit(line.slope) if usable else F.lit(None).cast("double")
        if line.limit is not None:
            estimate = F.when(source > F.lit(line.limit), F.lit(0.0)).otherwise(estimate)
        out = out.withColumn(line.target, F.coalesce(target.cast("double"), estimate))
        if not usable:
            out = out.where(F.col(line.target).isNotNull())
    return truncate_pollutants(out)


def truncate_pollutants(rows: DataFrame) -> DataFrame:
    """The six pollutant columns as integers, truncated toward zero."""
    return rows.select(*[truncate_int(c).alias(c) if c in POLLUTANT_COLUMNS else F.col(c) for c in rows.columns])


def plausible(imputed: DataFrame) -> DataFrame:
    """Rows with all six pollutant columns non-negative and peak PM2.5 at most 110."""
    cond = F.col("max_pm25") <= MAX_PM25_LIMIT
    for c in POLLUTANT_COLUMNS:
        cond = cond & (F.col(c) >= 0)
    return imputed.where(cond)


def with_classes(rows: DataFrame) -> DataFrame:
    """Adds ``intensidad_cat`` (steps of 2,000, 0-5) and ``max_no2_cat`` (steps of 25, 0-16)."""
    return rows.withColumn(
        "intensidad_cat", clamped_class("intensidad", INTENSITY_CLASS_WIDTH, INTENSITY_TOP_CLASS)
    ).withColumn("max_no2_cat", clamped_class("max_no2", NO2_CLASS_WIDTH, NO2_TOP_CLASS))


def training_rows(complete: DataFrame, lines: tuple[ImputationLine, ...] = DEFAULT_LINES) -> DataFrame:
    """Imputed, range-filtered and binned rows, keeping ``fecha``, ``hora`` (int) and the NO2 columns."""
    return with_classes(plausible(impute(complete, lines)))


def training_export(rows: DataFrame) -> DataFrame:
    """The 18 exported columns; ``hora`` as ``HH:00`` text, no date and no raw NO2."""
    return rows.select(
        hour_label("hora").alias("hora"),
        *[F.col(c) for c in TRAINING_COLUMNS[1:]],
    )


def class_counts(export: DataFrame) -> DataFrame:
    """Rows per intensity class and NO2 class (NULL is a class)."""
    return export.groupBy("intensidad_cat", "max_no2_cat").agg(F.count("*").alias("n"))
