"""Message validation: every rejection reason and the cleaning rules.

All payloads below are made up for the test, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from docketflow.functions import payload as P

T = '"2024-01-01T00:00:00Z"'
CASES = [
    ('{"Ref":"a","Cuantia":[{"importe":10,"timestamp":%s}],"Estado":[{"estado":"Demanda","timestamp":%s}]}' % (T, T),
     ("a", [10.0], ["Demanda"])),
    ('{"Ref":"a","extra":1}', ("a", [], [])),
    ('{"Ref":"a","Cuantia":{"importe":1},"Estado":null}', ("a", [], [])),
    ('{"Ref":"a","Cuantia":[{"importe":"12.5","timestamp":%s},{"importe":true,"timestamp":%s}]}' % (T, T),
     ("a", [12.5, 1.0], [])),
    ('{"Ref":"a","Cuantia":[{"importe":0,"timestamp":%s},{"importe":-5,"timestamp":%s}]}' % (T, T), ("a", [0.0, -5.0], [])),
    ('{"Ref":"a","Cuantia":[{"importe":null,"timestamp":%s},{"importe":"abc"}]}' % T, ("a", [], [])),
    ('{"Ref":"a","Estado":[{"estado":"","timestamp":"2024-01-01T00:00:00"},{"estado":"Vista"}]}', ("a", [], [""])),
    ('{"Ref":"0"}', ("0", [], [])),
    ('{"Ref":17}', ("17", [], [])),
    ('{"Ref":"a","Ref":"b"}', ("b", [], [])),
    ('  {"Ref":"a"}  ', ("a", [], [])),
    ('{"Ref":"a","Estado":[', "malformed_json"),
    ("{'Ref':'a'}", "malformed_json"),
    ('{"Ref":"a"} x', "malformed_json"),
    ('{"Ref":"a"},0]', "malformed_json"),
    ('', "malformed_json"),
    ('{"Ref":"a","Cuantia":[{"importe":NaN,"timestamp":%s}]}' % T, "malformed_json"),
    ('[{"Ref":"a"}]', "not_object"),
    ('null', "not_object"),
    ('{"ref":"a"}', "missing_ref"),
    ('{"Ref":null}', "missing_ref"),
    ('{"Ref":""}', "missing_ref"),
    ('{"Ref":0}', "missing_ref"),
    ('{"Ref":0.0}', "missing_ref"),
    ('{"Ref":false}', "missing_ref"),
    ('{"Ref":[]}', "missing_ref"),
    ('{"Ref":{}}', "missing_ref"),
    ('{"Ref":["a"]}', "bad_ref"),
    ('{"Ref":{"x":1}}', "bad_ref"),
    ('{"Ref":"a","Estado":["Demanda"]}', "bad_entry"),
    ('{"Ref":"a","Cuantia":[null]}', "bad_entry"),
    ('{"Ref":"a","Cuantia":[{"importe":"abc","timestamp":%s}]}' % T, "bad_amount"),
    ('{"Ref":"a","Estado":[{"estado":"Vista","timestamp":"12:00:00"}]}', "bad_timestamp"),
    ('{"Ref":"a","Cuantia":[{"importe":1,"timestamp":"31/12/2024"}]}', "bad_timestamp"),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(bytearray(p.encode("utf-8")), i) for i, (p, _) in enumerate(CASES)]
    rows.append((bytearray(b"\xff"), len(CASES)))
    rows.append((bytearray('{"Ref":"\xe9"}'.encode("latin-1")), len(CASES) + 1))
    df = spark.createDataFrame(rows, "payload binary, i int")
    return {r.i: r for r in P.validate_messages(spark, df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_case(validated, i):
    want = CASES[i][1]
    row = validated[i]
    if isinstance(want, str):
        assert row.reject_reason == want
    else:
        assert row.reject_reason is None
        assert (row.ref, [c.importe for c in row.cuantia], [e.estado for e in row.estado]) == want


def test_invalid_utf8_is_bad_encoding(validated):
    assert validated[len(CASES)].reject_reason == "bad_encoding"
    assert validated[len(CASES) + 1].reject_reason == "bad_encoding"


def test_offsets_applied_and_zoneless_read_as_utc(spark):
    payload = '{"Ref":"a","Estado":[{"estado":"V","timestamp":"2024-01-01T01:00:00+01:00"},' \
              '{"estado":"W","timestamp":"2024-01-01T00:00:00.123456"}]}'
    df = spark.createDataFrame([(bytearray(payload.encode()),)], "payload binary")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = P.validate_messages(spark, df).selectExpr("transform(estado, x -> unix_micros(x.timestamp)) AS us").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    assert row.us == [int(epoch * 1e6), int(epoch * 1e6) + 123456]
