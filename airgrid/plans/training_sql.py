"""Reference SQL (DuckDB dialect) for the training-set and regression jobs."""

from airgrid.plans.features_sql import FEATURE_CTES


def _fit_select(prefix: str = "") -> str:
    """Columns n, slope, intercept, r2, abs_r, r from columns n, sxx, syy, sxy, mx, my."""
    ok = "n >= 2 AND sxx > 0"
    r2 = f"CASE WHEN {ok} THEN CASE WHEN syy = 0 THEN 1.0 ELSE sxy * sxy / (sxx * syy) END END"
    return f"""{prefix}CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN {ok} THEN sxy / sxx END AS slope,
       CASE WHEN {ok} THEN my - sxy / sxx * mx END AS intercept,
       {r2} AS r2,
       sqrt({r2}) AS abs_r,
       CASE WHEN {ok} AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r"""


def _stats(y: str, x: str) -> str:
    return (
        f"regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy, "
        f"regr_sxy({y}, {x}) AS sxy, regr_avgx({y}, {x}) AS mx, regr_avgy({y}, {x}) AS my"
    )


# Imputed, truncated, range-filtered and binned training rows.
TRAINING_CTES = f"""{FEATURE_CTES},
imputed AS (
    SELECT fecha, hora, dia_semana, distrito, intensidad, max_no2, avg_no2,
           CAST(trunc(coalesce(max_o3, (max_no2 - 65.28363081) / -0.5163941)) AS INTEGER) AS max_o3,
           CAST(trunc(coalesce(avg_o3, (avg_no2 - 61.27692401) / -0.51746665)) AS INTEGER) AS avg_o3,
           CAST(trunc(coalesce(max_pm25, CASE WHEN max_no2 > 125 THEN 0.0 ELSE (max_no2 - 18.19584719) / 2.08983974 END)) AS INTEGER) AS max_pm25,
           CAST(trunc(coalesce(avg_pm25, CASE WHEN avg_no2 > 100 THEN 0.0 ELSE (avg_no2 - 16.62141325) / 1.93788304 END)) AS INTEGER) AS avg_pm25,
           CAST(trunc(coalesce(max_nox, (max_no2 - 21.26937607) / 0.26389714)) AS INTEGER) AS max_nox,
           CAST(trunc(coalesce(avg_nox, (max_no2 - 19.50490427) / 0.2777936)) AS INTEGER) AS avg_nox,
           tmax, tmed, tmin, velmedia, prec, altitud
    FROM complete
),
kept AS (
    SELECT *,
           CASE WHEN intensidad IS NOT NULL THEN CAST(least(5, greatest(0, floor(intensidad / 2000))) AS INTEGER) END AS intensidad_cat,
           CASE WHEN max_no2 IS NOT NULL THEN CAST(least(16, greatest(0, floor(max_no2 / 25))) AS INTEGER) END AS max_no2_cat
    FROM imputed
    WHERE max_o3 >= 0 AND avg_o3 >= 0 AND max_pm25 >= 0 AND avg_pm25 >= 0 AND max_nox >= 0 AND avg_nox >= 0
      AND max_pm25 <= 110
)"""

BUILD_TRAINING_EXPORT_SQL = f"""WITH {TRAINING_CTES}
SELECT printf('%02d:00', hora) AS hora, dia_semana, distrito, intensidad, max_o3, avg_o3, max_pm25, avg_pm25,
       max_nox, avg_nox, tmax, tmed, tmin, velmedia, prec, altitud, intensidad_cat, max_no2_cat
FROM kept"""

CLASS_COUNTS_SQL = f"""WITH {TRAINING_CTES}
SELECT intensidad_cat, max_no2_cat, count(*) AS n FROM kept GROUP BY intensidad_cat, max_no2_cat"""

CALIBRATION_LINES_SQL = f"""WITH {FEATURE_CTES},
c AS (
    SELECT avg_no2, max_no2, CAST(trunc(avg_o3) AS INTEGER) AS avg_o3, CAST(trunc(avg_pm25) AS INTEGER) AS avg_pm25,
           CAST(trunc(avg_nox) AS INTEGER) AS avg_nox, CAST(trunc(max_o3) AS INTEGER) AS max_o3,
           CAST(trunc(max_pm25) AS INTEGER) AS max_pm25, CAST(trunc(max_nox) AS INTEGER) AS max_nox
    FROM complete
),
s AS (
    SELECT 'avg_no2' AS y, 'avg_o3' AS x, {_stats('avg_no2', 'avg_o3')} FROM c
    UNION ALL SELECT 'avg_no2', 'avg_pm25', {_stats('avg_no2', 'avg_pm25')} FROM c
    UNION ALL SELECT 'avg_no2', 'avg_nox', {_stats('avg_no2', 'avg_nox')} FROM c
    UNION ALL SELECT 'max_no2', 'max_o3', {_stats('max_no2', 'max_o3')} FROM c
    UNION ALL SELECT 'max_no2', 'max_pm25', {_stats('max_no2', 'max_pm25')} FROM c
    UNION ALL SELECT 'max_no2', 'max_nox', {_stats('max_no2', 'max_nox')} FROM c
)
SELECT y, x, {_fit_select()} FROM s"""

_SCREEN_PAIRS = (
    ("intensidad", "max_no2"), ("tmed", "max_no2"), ("intensidad", "avg_no2"), ("tmed", "avg_no2"),
    ("max_no2", "prec"), ("max_no2", "velmedia"), ("max_no2", "dia_semana"), ("max_no2", "max_o3"),
    ("max_no2", "max_pm25"), ("max_no2", "max_nox"), ("avg_no2", "prec"), ("avg_no2", "velmedia"),
    ("avg_no2", "dia_semana"), ("avg_no2", "avg_o3"), ("avg_no2", "avg_pm25"), ("avg_no2", "avg_nox"),
)

PAIR_SCREEN_REPORT_SQL = f"""WITH {TRAINING_CTES},
s AS (
    {" UNION ALL ".join(f"SELECT '{y}' AS y, '{x}' AS x, {_stats(y, x)} FROM kept" for y, x in _SCREEN_PAIRS)}
)
SELECT y, x, {_fit_select()} FROM s"""

OLS_FIT_PAIR_SQL = f"""WITH {FEATURE_CTES},
s AS (SELECT 'max_no2' AS y, 'intensidad' AS x, {_stats('max_no2', 'intensidad')} FROM features)
SELECT y, x, {_fit_select()} FROM s"""

OLS_FITTED_VALUES_SQL = f"""WITH {FEATURE_CTES},
s AS (SELECT {_stats('max_no2', 'intensidad')} FROM features),
line AS (SELECT CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
                CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept FROM s)
SELECT f.fecha, f.hora, f.distrito, CAST(f.intensidad AS DOUBLE) AS x_value, f.max_no2 AS y_value,
       l.slope * f.intensidad + l.intercept AS fitted, f.max_no2 - (l.slope * f.intensidad + l.intercept) AS residual
FROM features f CROSS JOIN line l
WHERE f.intensidad IS NOT NULL AND f.max_no2 IS NOT NULL"""

TRAFFIC_NO2_FIT_BY_DISTRICT_SQL = f"""WITH {FEATURE_CTES},
s AS (SELECT distrito, {_stats('max_no2', 'intensidad')} FROM features GROUP BY distrito)
SELECT distrito, {_fit_select()} FROM s"""

LAGGED_TRAFFIC_NO2_FIT_SQL = f"""WITH {FEATURE_CTES},
earlier AS (
    SELECT distrito, CASE WHEN hora = 23 THEN fecha + 1 ELSE fecha END AS fecha, (hora + 1) % 24 AS hora,
           intensidad_mean AS lag_intensidad
    FROM traffic_district_hour
),
paired AS (
    SELECT f.distrito, f.avg_no2, e.lag_intensidad FROM features f
    JOIN earlier e ON e.distrito = f.distrito AND e.fecha = f.fecha AND e.hora = f.hora
),
s AS (SELECT distrito, {_stats('avg_no2', 'lag_intensidad')} FROM paired GROUP BY distrito)
SELECT distrito, {_fit_select()} FROM s"""
