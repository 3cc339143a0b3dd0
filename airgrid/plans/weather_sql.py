"""Reference SQL (DuckDB dialect) for the weather jobs, over views named after the input tables."""

# Triage of every stored response, its first payload object, and the chosen daily records.
TRIAGE_CTES = """
responses_parsed AS (
    SELECT indicativo, fecha, solicitado, envelope, payload,
           CASE WHEN json_valid(envelope) AND json_type(envelope) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(envelope, '$.estado') AS INTEGER) END AS estado,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                THEN json_extract(payload, '$[*]') END AS elems
    FROM weather_responses
),
triaged AS (
    SELECT *,
           CASE WHEN len(list_filter(elems, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
                THEN list_filter(elems, lambda x: json_type(x) = 'OBJECT')[1] END AS record,
    FROM responses_parsed
),
triage AS (
    SELECT *,
           CASE WHEN estado = 200 AND record IS NOT NULL THEN 'ok'
                WHEN estado = 200 THEN 'missing'
                WHEN estado IN (400, 429) THEN 'retry'
                WHEN estado = 404 THEN 'missing'
                ELSE 'error' END AS outcome
    FROM triaged
),
chosen AS (
    SELECT indicativo, fecha, arg_max(record, solicitado) AS record
    FROM triage WHERE outcome = 'ok' GROUP BY indicativo, fecha
),
daily AS (
    SELECT indicativo, fecha,
           TRY_CAST(replace(json_extract_string(record, '$.tmax'), ',', '.') AS DOUBLE) AS tmax,
           TRY_CAST(replace(json_extract_string(record, '$.tmed'), ',', '.') AS DOUBLE) AS tmed,
           TRY_CAST(replace(json_extract_string(record, '$.tmin'), ',', '.') AS DOUBLE) AS tmin,
           TRY_CAST(replace(json_extract_string(record, '$.velmedia'), ',', '.') AS DOUBLE) AS velmedia,
           TRY_CAST(replace(json_extract_string(record, '$.prec'), ',', '.') AS DOUBLE) AS prec,
           CASE WHEN regexp_full_match(trim(replace(json_extract_string(record, '$.altitud'), ',', '.')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(json_extract_string(record, '$.altitud')) AS INTEGER) END AS altitud
    FROM chosen
),
mapping AS (SELECT DISTINCT distrito, identificador FROM district_weather_station),
weather_days AS (
    SELECT m.distrito, d.fecha, d.indicativo, d.tmax, d.tmed, d.tmin, d.velmedia, d.prec, d.altitud
    FROM daily d JOIN mapping m ON m.identificador = d.indicativo
)"""

WEATHER_RESPONSE_TRIAGE_SQL = f"WITH {TRIAGE_CTES} SELECT indicativo, fecha, solicitado, estado, outcome FROM triage"

INGEST_WEATHER_RESPONSES_SQL = f"WITH {TRIAGE_CTES} SELECT * FROM daily"

APPEND_WEATHER_JSON_LINES_SQL = f"""WITH {TRIAGE_CTES}
SELECT indicativo, fecha, solicitado, CAST(json(record) AS VARCHAR) AS record FROM triage WHERE outcome = 'ok'"""

WEATHER_DISTRICT_DAYS_SQL = f"WITH {TRIAGE_CTES} SELECT * FROM weather_days"

SELECTED_WEATHER_STATIONS_SQL = """SELECT * FROM weather_stations
WHERE provincia = 'VALMERA' AND contains(nombre, 'VALMERA')"""

WEATHER_REQUEST_GRID_SQL = """SELECT s.indicativo, CAST(d.day AS DATE) AS fecha,
       '/api/valores/climatologicos/diarios/datos/fechaini/' || strftime(d.day, '%Y-%m-%d') || 'T00:00:00UTC/fechafin/'
       || strftime(d.day, '%Y-%m-%d') || 'T23:59:59UTC/estacion/' || s.indicativo || '/' AS path
FROM weather_stations s
CROSS JOIN range(DATE '2012-12-28', DATE '2013-01-11', INTERVAL 1 DAY) AS d(day)
WHERE s.provincia = 'VALMERA' AND contains(s.nombre, 'VALMERA')"""

WEATHER_REQUEST_BACKLOG_SQL = f"""WITH {TRIAGE_CTES},
grid AS ({WEATHER_REQUEST_GRID_SQL}),
history AS (
    SELECT indicativo, fecha, count(*) AS attempts, bool_or(outcome IN ('ok', 'missing')) AS settled,
           arg_max(outcome, solicitado) AS last_outcome
    FROM triage GROUP BY indicativo, fecha
)
SELECT g.indicativo, g.fecha, g.path, coalesce(h.attempts, 0) AS attempts, h.last_outcome
FROM grid g LEFT JOIN history h ON g.indicativo = h.indicativo AND g.fecha = h.fecha
WHERE NOT coalesce(h.settled, false)"""

MERGE_WEATHER_DAYS_SQL = INGEST_WEATHER_RESPONSES_SQL

WEATHER_VALUE_PARSE_FAILURES_SQL = f"""WITH {TRIAGE_CTES},
fields AS (
    SELECT indicativo, fecha, f.field, json_extract_string(record, '$.' || f.field) AS raw
    FROM chosen CROSS JOIN (VALUES ('tmax'), ('tmed'), ('tmin'), ('velmedia'), ('prec')) AS f(field)
)
SELECT indicativo, fecha, field, raw FROM fields WHERE TRY_CAST(replace(raw, ',', '.') AS DOUBLE) IS NULL"""

WEATHER_STATION_MONTH_SUMMARY_SQL = f"""WITH {TRIAGE_CTES}
SELECT indicativo, date_trunc('month', fecha)::DATE AS month, count(*) AS days, avg(tmed) AS mean_tmed,
       max(tmax) AS max_tmax, min(tmin) AS min_tmin, sum(prec) AS total_prec, avg(velmedia) AS mean_velmedia
FROM daily GROUP BY indicativo, date_trunc('month', fecha)::DATE"""

MISSING_WEATHER_DAYS_SQL = f"""WITH {TRIAGE_CTES},
districts AS (
    SELECT distrito FROM traffic_sensors WHERE distrito IS NOT NULL
    UNION SELECT distrito FROM air_stations WHERE distrito IS NOT NULL
    UNION SELECT distrito FROM district_weather_station WHERE distrito IS NOT NULL
),
grid AS (
    SELECT distrito, CAST(d.day AS DATE) AS fecha FROM districts
    CROSS JOIN range(DATE '2012-12-28', DATE '2013-01-11', INTERVAL 1 DAY) AS d(day)
),
latest AS (SELECT indicativo, fecha, arg_max(outcome, solicitado) AS outcome FROM triage GROUP BY indicativo, fecha)
SELECT g.distrito, g.fecha,
       CASE WHEN m.identificador IS NULL THEN 'no_station' ELSE coalesce(l.outcome, 'not_requested') END AS reason
FROM grid g
LEFT JOIN mapping m ON m.distrito = g.distrito
LEFT JOIN latest l ON l.indicativo = m.identificador AND l.fecha = g.fecha
WHERE NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.distrito = g.distrito AND w.fecha = g.fecha)"""

STREAM_WEATHER_LATEST_SQL = f"""WITH {TRIAGE_CTES},
latest AS (SELECT indicativo, fecha, arg_max(outcome, solicitado) AS outcome FROM triage GROUP BY indicativo, fecha)
SELECT l.indicativo, l.fecha, l.outcome, d.tmax, d.tmed, d.tmin, d.velmedia, d.prec
FROM latest l LEFT JOIN daily d ON d.indicativo = l.indicativo AND d.fecha = l.fecha"""
