"""Reference SQL (DuckDB dialect) for the feature-table jobs, over views named after the input tables.

Means of whole numbers rounded half up to 2 decimals are computed exactly from
the sum and count: ``(200 * sum + n) // (2 * n) / 100``.
"""

from airgrid.plans.air_sql import AIR_DAY_CTES
from airgrid.plans.traffic_sql import LOCATED_CTES
from airgrid.plans.weather_sql import TRIAGE_CTES


def _round2(name: str) -> str:
    return (
        f"CASE WHEN count({name}) > 0 THEN ((200 * CAST(sum({name}) AS HUGEINT) + count({name})) "
        f"// (2 * count({name}))) / 100.0 END"
    )


# The feature table, built from all three feeds.
FEATURE_CTES = f"""{LOCATED_CTES},
{AIR_DAY_CTES},
{TRIAGE_CTES},
air_district_hour AS (
    SELECT fecha, hora, distrito,
           max(no2) AS max_no2, CAST(round(avg(no2)) AS INTEGER) AS avg_no2,
           max(o3) AS max_o3, {_round2('o3')} AS avg_o3,
           max(pm25) AS max_pm25, {_round2('pm25')} AS avg_pm25,
           max(nox) AS max_nox, {_round2('nox')} AS avg_nox
    FROM station_hours WHERE distrito IS NOT NULL GROUP BY fecha, hora, distrito
),
features AS (
    SELECT t.fecha, t.hora, CAST(isodow(t.fecha) AS INTEGER) AS dia_semana, t.distrito, t.intensidad,
           a.max_no2, a.avg_no2, a.max_o3, a.avg_o3, a.max_pm25, a.avg_pm25, a.max_nox, a.avg_nox,
           w.tmax, w.tmed, w.tmin, w.velmedia, w.prec, w.altitud
    FROM traffic_district_hour t
    JOIN air_district_hour a ON a.fecha = t.fecha AND a.hora = t.hora AND a.distrito = t.distrito
    LEFT JOIN weather_days w ON w.distrito = t.distrito AND w.fecha = t.fecha
),
complete AS (
    SELECT * FROM features
    WHERE avg_no2 IS NOT NULL AND max_no2 IS NOT NULL AND tmed IS NOT NULL AND prec IS NOT NULL
      AND tmax IS NOT NULL AND tmin IS NOT NULL AND velmedia IS NOT NULL
)"""

BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM features"

DISTRICT_HOUR_POLLUTION_SQL = f"""WITH {FEATURE_CTES}
SELECT fecha, hora, distrito, intensidad, max_no2, avg_no2 FROM features"""

REPLACE_FEATURE_PERIOD_SQL = f"""WITH {FEATURE_CTES}
SELECT * FROM features WHERE fecha >= DATE '2013-01-01' AND fecha < DATE '2013-02-01'"""

FEATURE_POINT_LOOKUP_SQL = f"""WITH {FEATURE_CTES}
SELECT * FROM features WHERE fecha = DATE '2013-01-07' AND distrito = 1 AND hora = 1"""

FIRST_DISTRICT_HOURS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM features ORDER BY fecha, hora, distrito LIMIT 20"

COMPLETE_CASES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM complete"

FEATURE_COVERAGE_BY_DISTRICT_SQL = f"""WITH {FEATURE_CTES},
t AS (SELECT distrito, count(DISTINCT (fecha, hora)) AS n FROM traffic_district_hour GROUP BY distrito),
a AS (SELECT distrito, count(DISTINCT (fecha, hora)) AS n FROM station_hours WHERE distrito IS NOT NULL GROUP BY distrito),
f AS (SELECT distrito, count(*) AS n, count(tmed) AS w FROM features GROUP BY distrito),
d AS (SELECT distrito FROM t UNION SELECT distrito FROM a UNION SELECT distrito FROM f)
SELECT d.distrito, coalesce(t.n, 0) AS traffic_hours, coalesce(a.n, 0) AS air_hours,
       coalesce(f.n, 0) AS both_hours, coalesce(f.w, 0) AS weather_hours
FROM d LEFT JOIN t ON t.distrito = d.distrito LEFT JOIN a ON a.distrito = d.distrito LEFT JOIN f ON f.distrito = d.distrito"""

MONTHLY_DISTRICT_REPORT_SQL = f"""WITH {FEATURE_CTES}
SELECT distrito, date_trunc('month', fecha)::DATE AS month, count(*) AS hours, avg(intensidad) AS mean_intensidad,
       avg(avg_no2) AS mean_no2, max(max_no2) AS peak_no2, count(*) FILTER (WHERE max_no2 > 200) AS hours_no2_over_200,
       avg(tmed) AS mean_tmed
FROM features GROUP BY distrito, date_trunc('month', fecha)::DATE"""

DISTRICT_DIURNAL_NO2_PROFILE_SQL = f"""WITH {FEATURE_CTES}
SELECT distrito, hora, avg(avg_no2) AS mean_avg_no2, avg(max_no2) AS mean_max_no2,
       avg(intensidad) AS mean_intensidad, count(*) AS days
FROM features GROUP BY distrito, hora"""

WEEKDAY_HOUR_NO2_PROFILE_SQL = f"""WITH {FEATURE_CTES}
SELECT dia_semana, hora, avg(max_no2) AS mean_max_no2, avg(intensidad) AS mean_intensidad, count(*) AS rows
FROM features GROUP BY dia_semana, hora"""

TOP_NO2_DISTRICT_HOURS_SQL = f"""WITH {FEATURE_CTES},
ranked AS (
    SELECT distrito, fecha, hora, max_no2, intensidad,
           row_number() OVER (PARTITION BY distrito ORDER BY max_no2 DESC, fecha, hora) AS rank
    FROM features WHERE max_no2 IS NOT NULL
)
SELECT distrito, CAST(rank AS INTEGER) AS rank, fecha, hora, max_no2, intensidad FROM ranked WHERE rank <= 10"""

RAINY_VS_DRY_NO2_SQL = f"""WITH {FEATURE_CTES}
SELECT distrito, prec > 0 AS wet, avg(avg_no2) AS mean_avg_no2, avg(intensidad) AS mean_intensidad, count(*) AS hours
FROM features WHERE prec IS NOT NULL AND avg_no2 IS NOT NULL GROUP BY distrito, prec > 0"""

WIND_CLASS_NO2_SQL = f"""WITH {FEATURE_CTES}
SELECT CAST(least(6, greatest(0, floor(velmedia))) AS INTEGER) AS wind_class,
       avg(max_no2) AS mean_max_no2, avg(avg_no2) AS mean_avg_no2, count(*) AS hours
FROM features WHERE velmedia IS NOT NULL GROUP BY 1"""

DISTRICT_DAILY_NO2_RANK_SQL = f"""WITH {FEATURE_CTES},
district_daily AS (
    SELECT distrito, fecha, avg(avg_no2) AS mean_no2 FROM features GROUP BY distrito, fecha HAVING avg(avg_no2) IS NOT NULL
)
SELECT distrito, fecha, mean_no2,
       CAST(dense_rank() OVER (PARTITION BY distrito // 100, fecha ORDER BY mean_no2 DESC) AS INTEGER) AS rank
FROM district_daily"""

STREAM_DISTRICT_HOUR_POLLUTION_SQL = f"""WITH {AIR_DAY_CTES}
SELECT fecha, hora, distrito, max(no2) AS max_no2, avg(no2) AS mean_no2
FROM station_hours WHERE distrito IS NOT NULL GROUP BY fecha, hora, distrito"""
