"""Edge cases of the parsing, matching, imputation and binning rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.functions.columns import (
    assemble_date,
    clamped_class,
    day_range,
    decimal_comma,
    iso_weekday,
    period_month,
    reading_date,
    reading_hour,
)
from airgrid.functions.ols import fit_columns, fit_stats
from airgrid.operators import air, features, traffic, training, weather
from airgrid.sources import air_lines
from airgrid.sources.schemas import AIR_LINES, SOURCE_FILES, TRAFFIC_SENSORS, WEATHER_RESPONSES


def fixed_line(station="28079004", code="08", day="130106", values=None, flags=None) -> str:
    values = values or [10] * 24
    flags = flags or ["V"] * 24
    hours = "".join(f"{v:05d}{f}" for v, f in zip(values, flags))
    return f"{station[:2]}{station[2:5]}{station[5:]}{code}0202{day}{hours}"


def parse(spark, lines, separador="", periodo="ene_2013"):
    files = spark.createDataFrame([("f.txt", "aire", periodo, separador, False, None)], SOURCE_FILES)
    rows = spark.createDataFrame([("f.txt", i + 1, line) for i, line in enumerate(lines)], AIR_LINES)
    return air_lines.day_rows(rows, files)


def readings(spark, lines, **kw):
    return air_lines.hourly_readings(parse(spark, lines, **kw), pollutants=None)


def test_fixed_width_hours_21_and_22_read_their_own_offsets(spark):
    values = list(range(1, 25))
    out = readings(spark, [fixed_line(values=values)]).where(F.col("hora").isin(21, 22)).orderBy("hora").collect()
    assert [(r.hora, r.value) for r in out] == [(21, 21.0), (22, 22.0)]


def test_files_of_2012_do_not_load(spark):
    assert readings(spark, [fixed_line()], periodo="dic_2012").count() == 0
    assert readings(spark, [fixed_line()], periodo="ene_2013").count() == 24


def test_csv_codes_with_and_without_leading_zero_and_header_dropped(spark):
    header = "PROVINCIA,MUNICIPIO,ESTACION,MAGNITUD,TECNICA,PERIODO,ANO,MES,DIA," + ",".join(
        f"H{h:02d},V{h:02d}" for h in range(1, 25)
    )
    body = ",".join("5,V" for _ in range(24))
    lines = [header, f"28,079,004,8,02,02,2013,01,06,{body}", f"28,079,004,08,02,02,2013,01,07,{body}"]
    days = parse(spark, lines, separador=",")
    assert sorted((r.pollutant, str(r.fecha)) for r in days.collect()) == [(8, "2013-01-06"), (8, "2013-01-07")]


def test_masking_of_flags(spark):
    # Flags V, N, empty (short CSV field) and missing (line ends early).
    body = ["42,V", "42,N", "42,", "42"]
    line = "28,079,004,08,02,02,2013,01,06," + ",".join(body)
    out = readings(spark, [line], separador=",").where(F.col("hora") <= 5).orderBy("hora").collect()
    assert [(r.value, r.flag) for r in out] == [(42.0, "V"), (0.0, "N"), (0.0, ""), (42.0, None), (None, None)]


def test_short_fixed_width_line_zeroes_missing_hours(spark):
    line = fixed_line()[:40]
    out = readings(spark, [line]).orderBy("hora").collect()
    assert out[0].value == 10.0 and out[0].flag == "V"
    assert out[-1].value == 0.0 and out[-1].flag == ""


def test_dates_two_digit_year_and_impossible_days(spark):
    df = spark.createDataFrame([("13", "01", "06"), ("2018", "1", "1"), ("13", "02", "30")], "y string, m string, d string")
    got = [r[0] for r in df.select(assemble_date("y", "m", "d")).collect()]
    assert got == [dt.date(2013, 1, 6), dt.date(2018, 1, 1), None]


def test_reading_time_checks(spark):
    rows = [("2013-01-03 10:15:00",), ("2013-01-03T23:00:00",), ("2013-01-32 10:00:00",), ("2013-01-03 24:00:00",),
            ("2013/01/03 10:15",), ("",), (None,), ("2013-1-03 10:00",)]
    df = spark.createDataFrame(rows, "fecha string").select(reading_date("fecha").alias("d"), reading_hour("fecha").alias("h"))
    got = [(r.d is not None and r.h is not None) for r in df.collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_decimal_comma(spark):
    df = spark.createDataFrame([("12,4",), ("-0,5",), ("1.234,5",), ("Ip",), (None,)], "t string")
    assert [r[0] for r in df.select(decimal_comma("t")).collect()] == [12.4, -0.5, None, None, None]


def test_day_range_half_open(spark):
    df = spark.createDataFrame([("2013-01-01", "2013-01-03"), ("2013-01-01", "2013-01-01"), ("2013-01-03", "2013-01-01")],
                               "s string, e string")
    got = [len(r[0]) for r in df.select(day_range(F.col("s").cast("date"), F.col("e").cast("date"))).collect()]
    assert got == [2, 0, 0]


def test_period_month_labels(spark):
    df = spark.createDataFrame([("12-2012",), ("dic_2012",), ("ene_2013",), ("??",)], "p string")
    assert [r[0] for r in df.select(period_month("p")).collect()] == [
        dt.date(2012, 12, 1), dt.date(2012, 12, 1), dt.date(2013, 1, 1), None]


def test_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2013, 1, 6),), (dt.date(2013, 1, 7),)], "d date")
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [7, 1]


def test_daily_max_compares_numbers(spark):
    values = [9, 10] + [1] * 22
    out = air.daily_max_mean(air_lines.with_day_values(parse(spark, [fixed_line(values=values)]))).collect()[0]
    assert out.max_cont == 10.0


def test_daily_mean_counts_masked_hours_as_zero(spark):
    flags = ["V"] * 23 + ["N"]
    out = air.daily_max_mean(air_lines.with_day_values(parse(spark, [fixed_line(values=[24] * 24, flags=flags)]))).collect()[0]
    assert out.avg_cont == 23.0


def test_station_hour_with_only_one_pollutant(spark):
    stations = spark.createDataFrame([("28079004", "x", 1, 600, 0.0, 0.0, None)], "identif string, nombre string, distrito bigint, altitud bigint, latitud double, longitud double, fecha_alta date")
    out = air.station_hours(readings(spark, [fixed_line(code="14")]), stations).where(F.col("hora") == 1).collect()
    assert len(out) == 1 and out[0].o3 == 10.0 and out[0].no2 is None and out[0].distrito == 1


SENSORS_COLS = TRAFFIC_SENSORS


def test_code_wins_over_id_and_ids_are_a_fallback(spark):
    sensors = spark.createDataFrame(
        [(7, "TC7", "a", "URB", 3, 0.0, 0.0), (8, "TC8", "b", "URB", 5, 0.0, 0.0), (9, "TC9", "c", "URB", None, 0.0, 0.0)],
        SENSORS_COLS,
    )
    hours = spark.createDataFrame(
        [("TC7", dt.date(2013, 1, 1), 1, 10.0), ("8", dt.date(2013, 1, 1), 1, 20.0), ("TC9", dt.date(2013, 1, 1), 1, 30.0),
         ("8.0", dt.date(2013, 1, 1), 1, 40.0), ("TC7", dt.date(2013, 1, 1), 2, float("nan"))],
        "identif string, fecha date, hora int, intensidad double",
    )
    located = {(r.identif, r.distrito) for r in traffic.locate(hours, sensors).collect()}
    assert located == {("TC7", 3), ("8", 5)}
    unlocated = {r.identif for r in traffic.unlocated(hours, sensors).collect()}
    assert unlocated == {"TC9", "8.0"}


def test_key_in_two_districts_gives_two_rows(spark):
    sensors = spark.createDataFrame(
        [(7, "TC7", "a", "URB", 3, 0.0, 0.0), (7, "TC7", "a", "URB", 4, 0.0, 0.0), (7, "TC7", "a", "URB", 4, 0.0, 0.0)],
        SENSORS_COLS,
    )
    hours = spark.createDataFrame([("TC7", dt.date(2013, 1, 1), 1, 10.0)], "identif string, fecha date, hora int, intensidad double")
    assert sorted(r.distrito for r in traffic.locate(hours, sensors).collect()) == [3, 4]


def test_nan_reading_makes_the_sensor_hour_nan(spark):
    rows = [("TC1", "2013-01-01 01:00:00", 5.0, "N"), ("TC1", "2013-01-01 01:15:00", float("nan"), "N"),
            ("TC2", "2013-01-01 01:00:00", None, "N"), ("TC3", "2013-01-01 01:00:00", 7.0, " N")]
    df = spark.createDataFrame(rows, "identif string, fecha string, intensidad double, error string")
    got = {r.identif: r.intensidad for r in traffic.sensor_hours(df.withColumn("archivo", F.lit("f"))).collect()}
    assert set(got) == {"TC1", "TC2"}
    assert got["TC1"] != got["TC1"] and got["TC2"] is None


def test_peak_hour_ties_and_unmeasured_hours(spark):
    first, second = dt.date(2013, 1, 5), dt.date(2013, 1, 6)
    rows = [
        ("tie", first, 9, 6.0), ("tie", second, 9, 2.0), ("tie", first, 7, 4.0), ("tie", first, 23, 3.0),
        ("gaps", first, 0, 1.0), ("gaps", second, 0, None), ("gaps", first, 5, float("nan")), ("gaps", second, 6, None),
        ("zero", first, 3, 0.0), ("zero", second, 3, 0.0), ("negative", first, 8, -2.0), ("negative", first, 9, -1.0),
        ("silent", first, 1, None), (None, first, 2, 5.0),
    ]
    peaks = traffic.peak_hour(spark.createDataFrame(rows, "identif string, fecha date, hora int, intensidad double"))
    assert peaks.dtypes == [("identif", "string"), ("peak_hour", "int"), ("mean_intensity", "double"), ("days", "bigint")]
    assert {tuple(r) for r in peaks.collect()} == {("tie", 7, 4.0, 1), ("gaps", 0, 1.0, 1), ("zero", 3, 0.0, 2), ("negative", 9, -1.0, 1), (None, 2, 5.0, 1)}


def test_hours_by_period_of_faulty_readings(spark):
    """The readings are made up, many of them faulty on purpose."""
    nan = float("nan")
    rows = [
        ("TC1", "2013-01-05 09:00:00", 1.0, "N", "a"), ("TC1", "2013-01-05T09:15:00", 2.0, "N", "b"), ("TC1", "2013-01-05T09:15:00", 2.0, "N", "b"),
        ("TC1", "2013-01-05 09:30:00", 4.0, "N", "late"), ("TC1", "2013-01-05 09:45:00", 8.0, "N", "unlisted"),
        ("TC1", "2013-01-05 10:00:00", None, "N", "a"), ("TC1", "2013-01-05 11:00:00", nan, "N", "a"), ("TC1", "2013-01-05 11:00:00", 1.0, "N", "b"),
        ("TC1", "2013-01-05 12:00:00", None, "N", "a"), ("TC1", "2013-01-05 12:00:00", 3.0, "N", "b"), ("TC1", "2013-01-05 24:00:00", 1.0, "N", "a"),
        ("TC1", "2013-01-05 +9:00:00", 1.0, "N", "a"), ("TC1", "2013-02-30 09:00:00", 1.0, "N", "a"), ("TC1", None, 1.0, "N", "a"), ("TC1", "2013-01-05 13:00:00", 1.0, None, "a"),
    ]
    readings = spark.createDataFrame(rows, "identif string, fecha string, intensidad double, error string, archivo string")
    files = spark.createDataFrame([("a", "01-2013"), ("b", "01-2013"), ("late", "02-2013")], "archivo string, periodo string")
    day = dt.date(2013, 1, 5)
    got = sorted((r.periodo, r.identif, r.fecha, r.hora, r.hora_label, str(r.intensidad)) for r in traffic.sensor_hours_by_period(readings, files).collect())
    assert got == [
        ("01-2013", "TC1", day, 9, "09:00", "5.0"), ("01-2013", "TC1", day, 10, "10:00", "None"),
        ("01-2013", "TC1", day, 11, "11:00", "nan"), ("01-2013", "TC1", day, 12, "12:00", "3.0"), ("02-2013", "TC1", day, 9, "09:00", "4.0"),
    ]


def test_label_and_interval_alignment(spark):
    day = dt.date(2013, 1, 6)
    traffic_hours = spark.createDataFrame([(day, h, 1, 100.0) for h in range(24)], "fecha date, hora int, distrito bigint, intensidad_mean double")
    air_hours = spark.createDataFrame([(day, h, 1, 40.0, 40.0) for h in range(1, 25)], "fecha date, hora int, distrito bigint, max_no2 double, mean_no2 double")
    assert features.district_hour_pollution(traffic_hours, air_hours).count() == 23
    assert features.district_hour_pollution(traffic_hours, air_hours, align="interval").count() == 24


def test_triage_outcomes(spark):
    def env(status):
        return '{"estado": %d}' % status
    rows = [
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 1), env(200), '[{"tmax": "1,0"}]'),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 2), env(400), None),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 3), env(429), None),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 4), env(404), None),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 5), env(401), None),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 6), env(200), "[]"),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 7), env(200), '[{"tmax": "1,0"'),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 8), env(200), None),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 9), '{"estado": 2', None),
    ]
    df = spark.createDataFrame(rows, WEATHER_RESPONSES)
    got = [r.outcome for r in weather.triage_report(df).orderBy("solicitado").collect()]
    assert got == ["ok", "retry", "retry", "missing", "error", "missing", "missing", "missing", "error"]


def test_latest_ok_response_wins(spark):
    rows = [
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 1), '{"estado": 200}', '[{"tmax": "1,0", "altitud": "600"}]'),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 3), '{"estado": 200}', '[{"tmax": "3,0", "altitud": "600"}]'),
        ("W", dt.date(2013, 1, 1), dt.datetime(2019, 1, 1, 4), '{"estado": 429}', None),
    ]
    out = weather.daily_weather(spark.createDataFrame(rows, WEATHER_RESPONSES)).collect()
    assert len(out) == 1 and out[0].tmax == 3.0 and out[0].altitud == 600


@pytest.mark.parametrize("width,top,values,expected", [
    (2000, 5, [-1, 1999, 2000, 9999, 10000, None], [0, 0, 1, 4, 5, None]),
    (25, 16, [24, 25, 399, 400, 900], [0, 1, 15, 16, 16]),
])
def test_class_bins(spark, width, top, values, expected):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    assert [r[0] for r in df.select(clamped_class("v", width, top)).collect()] == expected


def _features_row(**kw):
    base = dict(fecha=dt.date(2013, 1, 6), hora=1, dia_semana=7, distrito=1, intensidad=100,
                max_no2=40.0, avg_no2=20, max_o3=50.0, avg_o3=40.0, max_pm25=10.0, avg_pm25=5.0,
                max_nox=70.0, avg_nox=70.0, tmax=1.0, tmed=1.0, tmin=1.0, velmedia=1.0, prec=0.0, altitud=600)
    base.update(kw)
    return base


FEATURE_DDL = ("fecha date, hora int, dia_semana int, distrito bigint, intensidad int, max_no2 double, avg_no2 int, "
               "max_o3 double, avg_o3 double, max_pm25 double, avg_pm25 double, max_nox double, avg_nox double, "
               "tmax double, tmed double, tmin double, velmedia double, prec double, altitud int")


def _train(spark, rows):
    df = spark.createDataFrame([tuple(_features_row(**r).values()) for r in rows], FEATURE_DDL)
    return training.training_rows(df).collect()


def test_ozone_imputation_boundary(spark):
    kept = _train(spark, [dict(avg_o3=None, avg_no2=61), dict(avg_o3=None, avg_no2=62)])
    assert [(r.avg_no2, r.avg_o3) for r in kept] == [(61, 0)]


def test_pm25_imputation_with_limit(spark):
    rows = [dict(avg_pm25=None, avg_no2=n) for n in (14, 15, 100, 101)]
    kept = sorted((r.avg_no2, r.avg_pm25) for r in _train(spark, rows))
    assert kept == [(15, 0), (100, 43), (101, 0)]


def test_plausible_range_on_measured_pm25(spark):
    kept = _train(spark, [dict(max_pm25=110.0), dict(max_pm25=111.0)])
    assert [r.max_pm25 for r in kept] == [110]


def test_ols_reference_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    r = df.agg(fit_stats("y", "x").alias("s")).select(*fit_columns("s")).collect()[0]
    assert r.n == 5 and r.slope == pytest.approx(0.6) and r.intercept == pytest.approx(2.2) and r.r2 == pytest.approx(0.6)


def test_ols_constant_columns(spark):
    const_x = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "x double, y double")
    r = const_x.agg(fit_stats("y", "x").alias("s")).select(*fit_columns("s")).collect()[0]
    assert (r.slope, r.intercept, r.r2, r.abs_r, r.r) == (None, None, None, None, None)
    const_y = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = const_y.agg(fit_stats("y", "x").alias("s")).select(*fit_columns("s")).collect()[0]
    assert (r.slope, r.intercept, r.r2, r.abs_r, r.r) == (0.0, 2.0, 1.0, 1.0, None)


def test_sql_over_views(spark):
    from airgrid.plans.views import sql_over_views

    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "distrito bigint, v double")
    out = sql_over_views(spark, {"t": df}, "SELECT distrito, avg(v) AS m FROM t GROUP BY distrito ORDER BY distrito")
    assert [tuple(r) for r in out.collect()] == [(1, 3.0), (2, 5.0)]
