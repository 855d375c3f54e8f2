"""Decoding stored API responses: fields by header name, ragged records, quarantine reasons."""

from __future__ import annotations

import datetime as dt
import json

from demandmart.schemas import API_PAYLOADS
from demandmart.sources.api import count_records, decode_errors, decode_payloads

T = dt.datetime(2024, 3, 5, 6, 0)
HEADER = ["cell_value", "error_data", "time_slot_id", "seasonally_adj", "category_code", "data_type_code", "time", "us"]


def payloads(spark, bodies):
    return spark.createDataFrame([(i, "2024-02", "US", b, 200, T) for i, b in enumerate(bodies)], API_PAYLOADS)


def test_fields_found_by_name_and_ragged_records(spark):
    reordered = ["time", "data_type_code", "cell_value", "category_code", "seasonally_adj", "error_data", "time_slot_id"]
    # Invented response bodies for the test.
    bodies = [
        json.dumps([HEADER, ["120.5", "no", "0", "no", "448", "SM", "2023-01", "1"],
                    ["-0.4", "no", "2023-02", "no", "448", "SM", "", "1"],
                    ["7", "no", "0", "no"],
                    ["8", "no", "0", "yes", "4481", "SM", "2023-03", "1", "surplus"],
                    [None, None, "0", None, "448", "SM", None, "1"]]),
        json.dumps([reordered, ["2023-05", "IM", "99", "452", "yes", "no", "0"]]),
    ]
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    got = sorted((tuple(r) for r in decode_payloads(payloads(spark, bodies)).collect()), key=key)
    assert got == sorted([
        ("120.5", "no", "2023-01", "no", "448", "SM", "US", T),
        ("-0.4", "no", "2023-02", "no", "448", "SM", "US", T),
        ("7", "no", "0", "no", None, None, "US", T),
        ("8", "no", "2023-03", "yes", "4481", "SM", "US", T),
        (None, None, "0", None, "448", "SM", "US", T),
        ("99", "no", "2023-05", "yes", "452", "IM", "US", T),
    ], key=key)


def test_quarantine_reasons(spark):
    bodies = [None, "<html><body>502 Bad Gateway</body></html>", json.dumps({"error": "unknown variable"}),
              "not json", json.dumps([HEADER]), json.dumps([HEADER, "not a record"]),
              json.dumps([HEADER, ["1", "no", "0", "no", "448", "SM", "2023-01", "1"]])]
    got = {r["payload_id"]: r["reason"] for r in decode_errors(payloads(spark, bodies)).collect()}
    assert got == {0: "null_body", 1: "undecodable", 2: "undecodable", 3: "undecodable", 4: "header_only",
                   5: "undecodable"}
    assert decode_payloads(payloads(spark, bodies)).count() == 1


def test_whole_bodies_and_number_text(spark):
    # Invented response bodies for the test.
    good = '["cell_value","time"],["1","2023-01"]'
    bodies = ["\n\t [" + good + "] \r\n", "[" + good + "] and more", "[" + good + "][]", '[["cell_value","time"],[5.10, "2023-02"],[-1e3,"a, 7, b"]]']
    rows = payloads(spark, bodies)
    assert {r["payload_id"]: r["reason"] for r in decode_errors(rows).collect()} == {1: "undecodable", 2: "undecodable"}
    assert sorted((r.cell_value, r.time_slot_id) for r in decode_payloads(rows).collect()) == [("-1e3", "a, 7, b"), ("1", "2023-01"), ("5.10", "2023-02")]
    assert count_records(rows) == 3


def test_only_strict_json_is_decodable(spark):
    # Invented response bodies for the test.
    row = '["cell_value","time"],["1","2023-01"]'
    refused = ["[['cell_value'],['1']]", '[["cell_value"],[007]]', '[["cell_value"],[NaN]]', '[["cell_value"],[-Infinity]]', f'[{row}],"x":[1]', f'[{row}],"rows":[["cell_value"],["2"]]',
               f"[{row}]]", f"[{row}]}}", f"[{row},]", '[["cell_value"],["1\n"]]', "[" * 100_000, f"[{row},null]", f"\ufeff[{row}]"]
    taken = ['[["cell_value","time"],[5.10,"say \\"x\\", 6.20"]]', '[["cell_value","time"],[true,"\\ud83d"]]', '[["cell_value","time"],[1.0E+2,"\\u00e9\\\\"]]']
    rows = payloads(spark, refused + taken)
    assert {r.payload_id: r.reason for r in decode_errors(rows).collect()} == dict.fromkeys(range(len(refused)), "undecodable")
    assert sorted((r.cell_value, r.time_slot_id) for r in decode_payloads(rows).collect()) == [("1.0E+2", "é\\"), ("5.10", 'say "x", 6.20'), ("true", "?")]
