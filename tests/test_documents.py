"""Keyed document parsing and file round trips. Documents are made up for the test."""

import json
import os
import tempfile

from busclock import schemas
from busclock.sources.documents import convert_routes, convert_stops, read_keyed_json, read_nested_keyed_json, \
    ROUTE_RECORD, STOP_RECORD
from busclock.sources.feeds import apply_mapping, read_csv_feed
from busclock.sources.sinks import read_csv, write_csv
from tests.helpers import raw_frames


def test_stop_documents(spark):
    docs = ['[{"BUS": {"a": {"lat": 1.5, "lon": "2.5", "name": " Pad, \\"q\\"\\nx "}}}]',
            '{"BUS": {"a": {"lat": "x", "lon": 0, "name": null}, "b": {"lat": 0, "lon": 0}, '
            '"b": {"lat": 3, "lon": 4, "name": "later", "meta": {"k": 1}, "code": "7"}}, "METRO": {"m": {"lat": 1}}}']
    _, _, stops, _ = raw_frames(spark, [], [], docs, [])
    got = {r["stop_id"]: (r["name"], r["lat_stop"], r["lon_stop"]) for r in convert_stops(stops).collect()}
    assert got == {"a": (None, None, 0.0), "b": ("later", 3.0, 4.0)}
    first = convert_stops(stops.where("feed_id = 1")).collect()[0]
    assert first["name"] == ' Pad, "q"\nx ' and first["lon_stop"] == 2.5


def test_route_documents(spark):
    docs = [{"R1": {"name": "x", "seq": ["a", 12, None, ""], "sf": [], "isComplete": True, "distance": 6.03},
             "R2": {"seq": None, "polyIndicesForStops": [0, 4]}}]
    _, _, _, routes = raw_frames(spark, [], [], [], docs)
    got = {r["route_id"]: r for r in convert_routes(routes).collect()}
    assert got["R1"]["seq"] == "a 12 null " and got["R1"]["sf"] == "" and got["R1"]["iscomplete"] == "true"
    assert got["R1"]["distance"] == "6.03" and got["R1"]["o"] is None
    assert got["R2"]["seq"] is None and got["R2"]["polyindicesforstops"] == "0 4"
    assert convert_routes(routes).columns == schemas.ROUTE_COLUMNS


def test_file_scans_and_sinks(spark):
    d = tempfile.mkdtemp(prefix="busclock-doc-")
    with open(os.path.join(d, "routes.json"), "w") as fh:
        json.dump({"R1": {"name": "n", "seq": ["a", "b"]}, "R2": {"name": "m"}}, fh)
    os.makedirs(os.path.join(d, "stops"))
    with open(os.path.join(d, "stops", "s.json"), "w") as fh:
        json.dump([{"BUS": {"s1": {"lat": 1, "lon": 2, "name": "one"}}, "METRO": {}}], fh)
    r = read_keyed_json(spark, os.path.join(d, "routes.json"), ROUTE_RECORD)
    assert sorted(x["route_id"] for x in r.collect()) == ["R1", "R2"]
    s = read_nested_keyed_json(spark, os.path.join(d, "stops"), STOP_RECORD).collect()
    assert [(x["stop_id"], x["name"]) for x in s] == [("s1", "one")]
    stops = spark.createDataFrame([("007", 'a, "b"\nc ', 1.0, None), ("x", "", 2.0, 3.0)], schemas.STOPS)
    write_csv(stops, os.path.join(d, "csv"))
    back = {x["stop_id"]: (x["name"], x["lat_stop"], x["lon_stop"]) for x in read_csv(spark, os.path.join(d, "csv"), schemas.STOPS).collect()}
    assert back["007"] == ('a, "b"\nc ', 1.0, None)
    raw = read_csv_feed(spark, os.path.join(d, "csv"), multiline=True)
    mapped = apply_mapping(raw, [("stop_id", "id", "string"), ("lat_stop", "lat", "double")])
    assert mapped.columns == ["id", "lat"]


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " ", "a,b", 'say "hi"', '"', "line\nbreak", "cr\rlf\r\n", "\\N", "\\", "null", " pad ", "é\u3000", "#x"]
    rows = [(t, i, texts[-i]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n int, b string")
    write_csv(df.repartition(3), f"{tmp_path}/t")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/t", df.schema).collect()), key=lambda r: r[1]) == rows


def test_csv_files_have_a_bounded_number_of_rows(spark, tmp_path):
    write_csv(spark.range(95).coalesce(1), f"{tmp_path}/t", rows_per_file=10)
    files = [name for name in os.listdir(f"{tmp_path}/t") if name.endswith(".csv")]
    assert len(files) == 10
    assert sorted(r["id"] for r in read_csv(spark, f"{tmp_path}/t", spark.range(1).schema).collect()) == list(range(95))
