"""Reference SQL (DuckDB dialect) for the air-quality jobs, over views named after the input tables."""

# Loading lines of both layouts parsed into day rows and hourly readings.
AIR_DAY_CTES = """
air_loading AS (
    SELECT l.archivo, l.num_linea, l.linea, f.separador = ',' AS is_csv, string_split(l.linea, ',') AS parts
    FROM air_lines l JOIN source_files f ON l.archivo = f.archivo
    WHERE TRY_CAST(right(f.periodo, 4) AS INTEGER) > 2012
),
air_parsed AS (
    SELECT archivo, num_linea, linea, is_csv, parts,
           CASE WHEN is_csv THEN len(parts) ELSE length(linea) END AS n_fields,
           CASE WHEN is_csv THEN parts[1] ELSE substr(linea, 1, 2) END AS f1,
           CASE WHEN is_csv THEN parts[2] ELSE substr(linea, 3, 3) END AS f2,
           CASE WHEN is_csv THEN parts[3] ELSE substr(linea, 6, 3) END AS f3,
           CASE WHEN is_csv THEN parts[4] ELSE substr(linea, 9, 2) END AS f4,
           CASE WHEN is_csv THEN parts[7] ELSE substr(linea, 15, 2) END AS f7,
           CASE WHEN is_csv THEN parts[8] ELSE substr(linea, 17, 2) END AS f8,
           CASE WHEN is_csv THEN parts[9] ELSE substr(linea, 19, 2) END AS f9
    FROM air_loading
),
air_dated AS (
    SELECT *,
           is_csv AND TRY_CAST(trim(f1) AS INTEGER) IS NULL AS is_header,
           f1 || f2 || f3 AS station,
           TRY_CAST(trim(f4) AS INTEGER) AS pollutant,
           TRY_CAST(CASE WHEN length(trim(f7)) = 2 THEN '20' || trim(f7) ELSE trim(f7) END AS INTEGER) AS y,
           TRY_CAST(trim(f8) AS INTEGER) AS m,
           TRY_CAST(trim(f9) AS INTEGER) AS dd
    FROM air_parsed
),
air_all_days AS (
    SELECT *,
           CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND dd BETWEEN 1 AND 31
                THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, dd) AS DATE) END AS fecha
    FROM air_dated
),
air_days AS (
    SELECT * FROM air_all_days WHERE NOT is_header AND fecha IS NOT NULL
),
air_raw_hours AS (
    SELECT station, pollutant, fecha, CAST(t.h AS INTEGER) AS hora,
           CASE WHEN is_csv THEN parts[8 + 2 * t.h] ELSE substr(linea, CAST(21 + 6 * (t.h - 1) AS INTEGER), 5) END AS raw_value,
           CASE WHEN is_csv THEN parts[9 + 2 * t.h] ELSE substr(linea, CAST(26 + 6 * (t.h - 1) AS INTEGER), 1) END AS flag
    FROM air_days CROSS JOIN range(1, 25) AS t(h)
    WHERE pollutant IN (8, 9, 12, 14)
),
air_readings AS (
    SELECT station, pollutant, fecha, hora,
           CASE WHEN flag IS NOT NULL AND flag <> 'V' THEN 0.0 ELSE TRY_CAST(trim(raw_value) AS DOUBLE) END AS value,
           flag
    FROM air_raw_hours
),
station_hours AS (
    SELECT r.station, r.fecha, r.hora,
           max(value) FILTER (WHERE pollutant = 8) AS no2,
           max(value) FILTER (WHERE pollutant = 9) AS pm25,
           max(value) FILTER (WHERE pollutant = 12) AS nox,
           max(value) FILTER (WHERE pollutant = 14) AS o3,
           any_value(s.distrito) AS distrito
    FROM air_readings r LEFT JOIN air_stations s ON s.identif = r.station
    GROUP BY r.station, r.fecha, r.hora
)"""

INGEST_AIR_FILES_SQL = f"WITH {AIR_DAY_CTES} SELECT station, pollutant, fecha, hora, value, flag FROM air_readings"

AIR_STATION_HOURS_SQL = f"WITH {AIR_DAY_CTES} SELECT * FROM station_hours"

AIR_DAILY_MAX_MEAN_SQL = f"""WITH {AIR_DAY_CTES},
per_hour AS (
    SELECT station, pollutant, fecha, hora, max(value) AS value FROM air_readings GROUP BY station, pollutant, fecha, hora
)
SELECT station, pollutant, fecha, max(value) AS max_cont,
       CASE WHEN count(value) = 24 THEN sum(value) / 24 END AS avg_cont
FROM per_hour GROUP BY station, pollutant, fecha"""

SCAN_SOURCE_MANIFEST_SQL = """WITH a AS (SELECT archivo, count(*) AS n FROM air_lines GROUP BY archivo),
t AS (SELECT archivo, count(*) AS n FROM traffic_readings GROUP BY archivo)
SELECT f.archivo, f.tipo, f.periodo,
       CASE WHEN f.tipo = 'trafico' THEN 'traffic_csv' WHEN f.tipo = 'aire' AND f.separador = ',' THEN 'csv'
            WHEN f.tipo = 'aire' THEN 'fixed' END AS layout,
       CASE WHEN f.tipo = 'aire' THEN coalesce(TRY_CAST(right(f.periodo, 4) AS INTEGER) > 2012, false) ELSE true END AS loads,
       coalesce(CASE WHEN f.tipo = 'aire' THEN a.n WHEN f.tipo = 'trafico' THEN t.n END, 0) AS lines
FROM source_files f LEFT JOIN a ON a.archivo = f.archivo LEFT JOIN t ON t.archivo = f.archivo"""

INVALID_AIR_LINES_SQL = f"""WITH {AIR_DAY_CTES}
SELECT archivo, num_linea,
       CASE WHEN n_fields < CASE WHEN is_csv THEN 57 ELSE 164 END THEN 'short' ELSE 'bad_date' END AS reason,
       linea
FROM air_all_days
WHERE NOT is_header AND (n_fields < CASE WHEN is_csv THEN 57 ELSE 164 END OR fecha IS NULL)"""

DUPLICATE_AIR_DAYS_SQL = f"""WITH {AIR_DAY_CTES}
SELECT station, pollutant, fecha, count(*) AS lines, count(DISTINCT linea) = 1 AS identical
FROM air_days GROUP BY station, pollutant, fecha HAVING count(*) >= 2"""

STATION_VALIDITY_REPORT_SQL = f"""WITH {AIR_DAY_CTES},
agg AS (
    SELECT station, pollutant, date_trunc('month', fecha)::DATE AS month,
           count(flag) AS hours, count(*) FILTER (WHERE flag = 'V') AS valid_hours,
           avg(value) FILTER (WHERE flag = 'V') AS mean_valid
    FROM air_readings GROUP BY station, pollutant, date_trunc('month', fecha)::DATE
)
SELECT station, pollutant, month, hours, valid_hours,
       CASE WHEN hours > 0 THEN valid_hours / hours END AS valid_share, mean_valid
FROM agg"""

LONGEST_INVALID_RUN_SQL = f"""WITH {AIR_DAY_CTES},
hours AS (
    SELECT station, pollutant, fecha, hora, bool_or(coalesce(flag = 'V', false)) AS valid
    FROM air_readings GROUP BY station, pollutant, fecha, hora
),
bad AS (
    SELECT station, pollutant, (fecha - DATE '1970-01-01') * 24 + hora AS t FROM hours WHERE NOT valid
),
runs AS (
    SELECT station, pollutant, t - row_number() OVER (PARTITION BY station, pollutant ORDER BY t) AS grp, t FROM bad
),
lens AS (
    SELECT station, pollutant, count(*) AS longest_run, min(t) AS start FROM runs GROUP BY station, pollutant, grp
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY station, pollutant ORDER BY longest_run DESC, start) AS rn FROM lens
)
SELECT station, pollutant, longest_run,
       CAST(DATE '1970-01-01' + CAST((start - 1) // 24 AS INTEGER) AS DATE) AS run_start_fecha,
       CAST((start - 1) % 24 + 1 AS INTEGER) AS run_start_hora
FROM best WHERE rn = 1"""

O3_DAILY_MAX_8H_MEAN_SQL = f"""WITH {AIR_DAY_CTES},
o3 AS (
    SELECT station, (fecha - DATE '1970-01-01') * 24 + hora AS t, max(value) AS value
    FROM air_readings WHERE pollutant = 14 AND flag = 'V' GROUP BY station, fecha, hora
),
means AS (
    SELECT a.station, a.t AS e, count(*) AS n, avg(b.value) AS mean
    FROM o3 a JOIN o3 b ON a.station = b.station AND b.t BETWEEN a.t - 7 AND a.t
    GROUP BY a.station, a.t HAVING count(*) >= 6
)
SELECT station, CAST(DATE '1970-01-01' + CAST((e - 1) // 24 AS INTEGER) AS DATE) AS fecha,
       max(mean) AS max_8h_mean, CAST(count(*) AS INTEGER) AS hours_defined
FROM means GROUP BY 1, 2"""

PM25_DAILY_MEANS_SQL = f"""WITH {AIR_DAY_CTES},
pm AS (
    SELECT station, fecha, hora, max(value) AS value FROM air_readings
    WHERE pollutant = 9 AND flag = 'V' GROUP BY station, fecha, hora
)
SELECT station, fecha, avg(value) AS daily_mean, CAST(count(*) AS INTEGER) AS valid_hours, avg(value) > 25 AS above
FROM pm GROUP BY station, fecha HAVING count(*) >= 18"""

NO2_HOURLY_EXCEEDANCES_SQL = f"""WITH {AIR_DAY_CTES},
no2 AS (
    SELECT station, fecha, hora, max(value) AS value FROM air_readings
    WHERE pollutant = 8 AND flag = 'V' GROUP BY station, fecha, hora
)
SELECT station, fecha, CAST(count(*) FILTER (WHERE value > 200) AS INTEGER) AS hours_over,
       CAST(count(*) AS INTEGER) AS valid_hours, max(value) AS peak
FROM no2 GROUP BY station, fecha"""

POLLUTANT_CROSS_CORRELATION_SQL = f"""WITH {AIR_DAY_CTES},
pairs AS (
    SELECT distrito, 'no2' AS a, 'nox' AS b, no2 AS va, nox AS vb FROM station_hours WHERE distrito IS NOT NULL
    UNION ALL SELECT distrito, 'no2', 'o3', no2, o3 FROM station_hours WHERE distrito IS NOT NULL
    UNION ALL SELECT distrito, 'no2', 'pm25', no2, pm25 FROM station_hours WHERE distrito IS NOT NULL
    UNION ALL SELECT distrito, 'nox', 'o3', nox, o3 FROM station_hours WHERE distrito IS NOT NULL
    UNION ALL SELECT distrito, 'nox', 'pm25', nox, pm25 FROM station_hours WHERE distrito IS NOT NULL
    UNION ALL SELECT distrito, 'o3', 'pm25', o3, pm25 FROM station_hours WHERE distrito IS NOT NULL
),
s AS (
    SELECT distrito, a, b, regr_count(vb, va) AS n, regr_sxx(vb, va) AS sxx, regr_syy(vb, va) AS syy, regr_sxy(vb, va) AS sxy
    FROM pairs GROUP BY distrito, a, b
)
SELECT distrito, a, b, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM s"""

AIR_POLLUTANT_SUMMARY_SQL = f"""WITH {AIR_DAY_CTES},
all_hours AS (
    SELECT station, pollutant, fecha,
           CASE WHEN is_csv THEN parts[9 + 2 * t.h] ELSE substr(linea, CAST(26 + 6 * (t.h - 1) AS INTEGER), 1) END AS flag,
           CASE WHEN is_csv THEN parts[8 + 2 * t.h] ELSE substr(linea, CAST(21 + 6 * (t.h - 1) AS INTEGER), 5) END AS raw_value
    FROM air_days CROSS JOIN range(1, 25) AS t(h)
),
per_code AS (
    SELECT pollutant, CAST(count(*) / 24 AS BIGINT) AS lines, count(DISTINCT station) AS stations,
           count(DISTINCT fecha) AS days,
           count(*) FILTER (WHERE flag = 'V') / count(flag) AS valid_share,
           avg(TRY_CAST(trim(raw_value) AS DOUBLE)) FILTER (WHERE flag = 'V') AS mean_valid
    FROM all_hours GROUP BY pollutant
)
SELECT p.pollutant, c.magnitud, c.unidad, p.lines, p.stations, p.days, p.valid_share, p.mean_valid
FROM per_code p LEFT JOIN pollutant_codes c ON c.codigo = p.pollutant"""
