"""Reference SQL (DuckDB dialect) for the traffic jobs, over views named after the input tables.

Each constant is a complete query stating what its job returns; the test
suite runs it in DuckDB and compares the result with the Spark job.  The CTE
blocks are shared by the queries that build on the same stages.
"""

# Valid readings with their date and clock hour, and hourly sums per sensor.
SENSOR_HOURS_CTES = """
traffic_valid AS (
    SELECT identif, archivo, intensidad,
           CASE WHEN regexp_full_match(substr(fecha, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(fecha, 1, 10) AS DATE) END AS d,
           CASE WHEN regexp_full_match(substr(fecha, 12, 2), '[0-9]{2}')
                 AND TRY_CAST(substr(fecha, 12, 2) AS INTEGER) BETWEEN 0 AND 23
                THEN TRY_CAST(substr(fecha, 12, 2) AS INTEGER) END AS h
    FROM traffic_readings
    WHERE error = 'N'
),
sensor_hours AS (
    SELECT identif, d AS fecha, h AS hora, sum(intensidad) AS intensidad
    FROM traffic_valid
    WHERE d IS NOT NULL AND h IS NOT NULL
    GROUP BY identif, d, h
),
measured_hours AS (
    SELECT * FROM sensor_hours WHERE intensidad IS NOT NULL AND NOT isnan(intensidad)
)"""

# Located sensor hours: code first, numeric id only when the code matches nothing.
LOCATED_CTES = SENSOR_HOURS_CTES + """,
code_keys AS (SELECT DISTINCT cod_cent AS k, distrito FROM traffic_sensors WHERE distrito IS NOT NULL),
id_keys AS (SELECT DISTINCT id AS k, distrito FROM traffic_sensors WHERE distrito IS NOT NULL),
hours_with_id AS (
    SELECT *, CASE WHEN regexp_full_match(trim(identif), '[+-]?[0-9]+') THEN TRY_CAST(trim(identif) AS BIGINT) END AS id_key
    FROM measured_hours
),
located AS (
    SELECT m.identif, m.fecha, m.hora, c.distrito, m.intensidad
    FROM measured_hours m JOIN code_keys c ON m.identif = c.k
    UNION ALL
    SELECT m.identif, m.fecha, m.hora, i.distrito, m.intensidad
    FROM hours_with_id m JOIN id_keys i ON m.id_key = i.k
    WHERE NOT EXISTS (SELECT 1 FROM code_keys c WHERE c.k = m.identif)
),
traffic_district_hour AS (
    SELECT fecha, hora, distrito, avg(intensidad) AS intensidad_mean,
           CAST(round(avg(intensidad)) AS INTEGER) AS intensidad, count(*) AS n_sensor_hours
    FROM located GROUP BY fecha, hora, distrito
)"""

LOCATE_TRAFFIC_HOURS_SQL = f"WITH {LOCATED_CTES} SELECT identif, fecha, hora, distrito, intensidad FROM located"

UNLOCATED_TRAFFIC_HOURS_SQL = f"""WITH {LOCATED_CTES}
SELECT identif, fecha, hora, intensidad FROM hours_with_id m
WHERE NOT EXISTS (SELECT 1 FROM code_keys c WHERE c.k = m.identif)
  AND NOT EXISTS (SELECT 1 FROM id_keys i WHERE i.k = m.id_key)"""

INGEST_TRAFFIC_FILES_SQL = f"""WITH {SENSOR_HOURS_CTES}
SELECT f.periodo, v.identif, v.d AS fecha, v.h AS hora, printf('%02d:00', v.h) AS hora_label, sum(v.intensidad) AS intensidad
FROM traffic_valid v JOIN source_files f ON v.archivo = f.archivo
WHERE v.d IS NOT NULL AND v.h IS NOT NULL
GROUP BY f.periodo, v.identif, v.d, v.h"""

SENSOR_LOOKUP_KEYS_SQL = """WITH keys AS (
    SELECT DISTINCT 'code' AS key_kind, cod_cent AS key, distrito FROM traffic_sensors WHERE distrito IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'id' AS key_kind, CAST(id AS VARCHAR) AS key, distrito FROM traffic_sensors WHERE distrito IS NOT NULL
)
SELECT key_kind, key, distrito, count(*) OVER (PARTITION BY key_kind, distrito) AS keys_in_district FROM keys"""

LOCATED_TRAFFIC_COUNT_SQL = f"""WITH {LOCATED_CTES}
SELECT distrito, count(*) AS n FROM located GROUP BY distrito
UNION ALL SELECT NULL AS distrito, count(*) AS n FROM located"""

TRAFFIC_DISTRICT_DAY_SQL = f"""WITH {LOCATED_CTES}
SELECT fecha, distrito, CAST(trunc(avg(intensidad)) AS INTEGER) AS intensidad, count(*) AS n_hours
FROM located GROUP BY fecha, distrito"""

TRAFFIC_DISTRICT_HOUR_SQL = f"WITH {LOCATED_CTES} SELECT * FROM traffic_district_hour"

SENSOR_REPORTING_REPORT_SQL = """WITH r AS (
    SELECT identif, fecha, intensidad, coalesce(error = 'N', false) AS ok_error,
           CASE WHEN regexp_full_match(substr(fecha, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(fecha, 1, 10) AS DATE) END AS d,
           CASE WHEN regexp_full_match(substr(fecha, 12, 2), '[0-9]{2}')
                 AND TRY_CAST(substr(fecha, 12, 2) AS INTEGER) BETWEEN 0 AND 23
                THEN TRY_CAST(substr(fecha, 12, 2) AS INTEGER) END AS h,
           CASE WHEN regexp_full_match(substr(fecha, 15, 2), '[0-5][0-9]') THEN TRY_CAST(substr(fecha, 15, 2) AS INTEGER) ELSE 0 END AS mi,
           CASE WHEN regexp_full_match(substr(fecha, 18, 2), '[0-5][0-9]') THEN TRY_CAST(substr(fecha, 18, 2) AS INTEGER) ELSE 0 END AS s
    FROM traffic_readings
), v AS (
    SELECT *, ok_error AND d IS NOT NULL AND h IS NOT NULL AS valid,
           CAST(d AS TIMESTAMP) + to_hours(h) + to_minutes(mi) + to_seconds(s) AS ts
    FROM r
)
SELECT identif,
       count(*) AS readings,
       count(*) FILTER (WHERE NOT ok_error) AS bad_error,
       count(*) FILTER (WHERE ok_error AND (d IS NULL OR h IS NULL)) AS bad_fecha,
       count(*) FILTER (WHERE isnan(intensidad)) AS nan_readings,
       count(*) FILTER (WHERE intensidad IS NULL) AS null_readings,
       count(DISTINCT (d, h)) FILTER (WHERE valid) AS valid_hours,
       min(ts) FILTER (WHERE valid) AS first_fecha,
       max(ts) FILTER (WHERE valid) AS last_fecha
FROM v GROUP BY identif"""

LATE_TRAFFIC_READINGS_SQL = """WITH months(abbr, m) AS (
    VALUES ('ene', 1), ('feb', 2), ('mar', 3), ('abr', 4), ('may', 5), ('jun', 6),
           ('jul', 7), ('ago', 8), ('sep', 9), ('oct', 10), ('nov', 11), ('dic', 12)
), periods AS (
    SELECT f.archivo, f.periodo,
           TRY_CAST(right(f.periodo, 4) AS INTEGER) AS y,
           CASE WHEN regexp_full_match(lower(trim(f.periodo)), '[0-9]{1,2}-[0-9]{4}')
                THEN TRY_CAST(split_part(lower(trim(f.periodo)), '-', 1) AS INTEGER)
                ELSE (SELECT m FROM months WHERE abbr = split_part(lower(trim(f.periodo)), '_', 1)) END AS m
    FROM source_files f
), dated AS (
    SELECT archivo,
           CASE WHEN regexp_full_match(substr(fecha, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(fecha, 1, 10) AS DATE) END AS fecha
    FROM traffic_readings
)
SELECT d.archivo, p.periodo, d.fecha, count(*) AS n
FROM dated d JOIN periods p ON d.archivo = p.archivo
WHERE d.fecha IS NOT NULL AND (year(d.fecha) <> p.y OR month(d.fecha) <> p.m)
GROUP BY d.archivo, p.periodo, d.fecha"""

TRAFFIC_SENSOR_PEAK_HOUR_SQL = f"""WITH {SENSOR_HOURS_CTES},
per_hour AS (
    SELECT identif, hora, avg(intensidad) AS mean_intensity, count(*) AS days FROM measured_hours GROUP BY identif, hora
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY identif ORDER BY mean_intensity DESC, hora) AS rn FROM per_hour
)
SELECT identif, hora AS peak_hour, mean_intensity, days FROM ranked WHERE rn = 1"""

DISTRICT_TRAFFIC_SHARE_SQL = f"""WITH {LOCATED_CTES},
totals AS (SELECT distrito, fecha, sum(intensidad_mean) AS total FROM traffic_district_hour GROUP BY distrito, fecha)
SELECT distrito, fecha, total, total / sum(total) OVER (PARTITION BY distrito // 100, fecha) AS share FROM totals"""

SENSOR_INTENSITY_ANOMALIES_SQL = f"""WITH {SENSOR_HOURS_CTES},
usual AS (
    SELECT identif, hora, avg(intensidad) AS mean, stddev_pop(intensidad) AS sd FROM measured_hours GROUP BY identif, hora
)
SELECT m.identif, m.fecha, m.hora, m.intensidad, (m.intensidad - u.mean) / u.sd AS z
FROM measured_hours m JOIN usual u ON m.identif = u.identif AND m.hora = u.hora
WHERE u.sd > 0 AND abs((m.intensidad - u.mean) / u.sd) > 3"""

STREAM_TRAFFIC_HOURLY_SQL = f"WITH {SENSOR_HOURS_CTES} SELECT identif, fecha, hora, intensidad FROM sensor_hours"

SENSOR_DISTRICT_CONFLICTS_SQL = """WITH keys AS (
    SELECT DISTINCT 'code' AS key_kind, cod_cent AS key, distrito FROM traffic_sensors WHERE distrito IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'id' AS key_kind, CAST(id AS VARCHAR) AS key, distrito FROM traffic_sensors WHERE distrito IS NOT NULL
)
SELECT key_kind, key, count(*) AS n_districts, list_sort(list(distrito)) AS districts
FROM keys GROUP BY key_kind, key HAVING count(*) > 1"""
