"""One district hour worked by hand, from raw rows to the exported training row."""

from __future__ import annotations

import datetime as dt

from airgrid.plans import features, training

from conftest import write_tables

# Made-up readings for the test; the worked result is in the assertions below.
TRAFFIC = [
    ("PM1", "2013-01-06 00:15:00", 500.0, "N"),
    ("PM1", "2013-01-06 01:00:00", 1000.0, "N"),
    ("PM1", "2013-01-06 01:15:00", 1500.0, "N"),
    ("PM1", "2013-01-06 01:30:00", 9999.0, "E"),
    ("1002", "2013-01-06 01:00:00", 1501.0, "N"),
    ("PM3", "2013-01-06 01:00:00", float("nan"), "N"),
    ("PM3", "2013-01-06 01:15:00", 10.0, "N"),
    ("PM9", "2013-01-06 01:00:00", 77.0, "N"),
]


def air_line(station: str, code: str, hour1: str) -> str:
    rest = "00010V" * 23
    return f"28079{station}{code}0202130106{hour1}{rest}"


def build(spark, folder):
    readings = [(i, f, "URB", v, 0.0, 0, 0.0, e, 15, "trafico_01-2013.csv") for i, f, v, e in TRAFFIC]
    sensors = [(1001, "PM1", "a", "URB", 1, 0.0, 0.0), (1001, "PM1", "a", "URB", 1, 0.0, 0.0),
               (1002, "PM2", "b", "URB", 1, 0.0, 0.0), (1003, "PM3", "c", "URB", 1, 0.0, 0.0)]
    lines = [air_line("004", "08", "00040V"), air_line("004", "12", "00070V"), air_line("035", "08", "00099N")]
    air_rows = [("calidad_201301.txt", i + 1, line) for i, line in enumerate(lines)]
    stations = [("28079004", "s4", 1, 660, 0.0, 0.0, None), ("28079035", "s35", 1, 670, 0.0, 0.0, None)]
    files = [("trafico_01-2013.csv", "trafico", "01-2013", ";", True, None),
             ("calidad_201301.txt", "aire", "ene_2013", "", False, None)]
    payload = ('[{"fecha":"2013-01-06","indicativo":"W1","altitud":"664","tmax":"12,4","tmed":"7,0",'
               '"tmin":"1,6","velmedia":"2,5","prec":"0,0"}]')
    responses = [("W1", dt.date(2013, 1, 6), dt.datetime(2019, 2, 1, 10), '{"estado": 200}', payload)]
    mapping = [("ZONA, UNO", 1, "W1")]
    return write_tables(spark, folder, {
        "traffic_readings": readings, "traffic_sensors": sensors, "air_lines": air_rows, "air_stations": stations,
        "source_files": files, "weather_responses": responses, "district_weather_station": mapping,
    })


def test_feature_row(spark, scratch_dir):
    folder = build(spark, scratch_dir)
    rows = features.build_feature_table(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.fecha, r.hora, r.dia_semana, r.distrito) == (dt.date(2013, 1, 6), 1, 7, 1)
    assert (r.intensidad, r.max_no2, r.avg_no2, r.max_nox, r.avg_nox) == (2001, 40.0, 20, 70.0, 70.0)
    assert (r.max_o3, r.avg_o3, r.max_pm25, r.avg_pm25) == (None, None, None, None)
    assert (r.tmax, r.tmed, r.tmin, r.velmedia, r.prec, r.altitud) == (12.4, 7.0, 1.6, 2.5, 0.0, 664)


def test_training_row(spark, scratch_dir):
    folder = build(spark, scratch_dir)
    rows = training.build_training_export(spark, folder, target=f"{scratch_dir}/export").collect()
    assert [tuple(r) for r in rows] == [("01:00", 7, 1, 2001, 48, 79, 10, 1, 70, 70, 12.4, 7.0, 1.6, 2.5, 0.0, 664, 1, 1)]
    text = spark.read.text(f"{scratch_dir}/export").collect()
    lines = [t.value for t in text]
    assert "01:00,7,1,2001,48,79,10,1,70,70,12.4,7.0,1.6,2.5,0.0,664,1,1" in lines
    assert lines[0].startswith("hora,dia_semana,distrito,intensidad,")
