"""CSV exports give the same tables as Parquet.  All rows are made up for the test."""

import pytest

from kerbside import jobs
from kerbside.sources import schemas

TICKETS = [
    (1, 12.9716, 77.5946123, "2024-01-01 10:00:00", "2024-01-02 00:00:00", "approved", '["NO PARKING","WRONG PARKING"]', "North, East", "A \\ B", " Car ", 'said "no"\nthen\r\nleft \\'),
    (2, 12.97, 77.6, "2024-01-01T10:00:00Z", "2024-01-02 00:00:00", "rejected", "[A, B]", "NA", None, "CAR", "₹500 “é”"),
    (2, 13.0000001, 77.61, "2024-01-01T10:00:00Z", "2024-01-03 00:00:00", " Approved", "\\", '"', "\\\"", "#5", ","),
    (3, 12.97, 77.6, "not-a-date", "2024-01-02 00:00:00", None, None, "x\ty", None, None, "  "),
    (4, None, 77.6, "2024-01-01 10:00:00", "2024-01-02 00:00:00", "approved", None, None, None, None, None),
]


def as_csv(rows, names):
    def field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text

    return "\n".join(",".join(map(field, row)) for row in [names, *rows]) + "\n"


@pytest.fixture
def exports(tmp_path):
    names = [f.name for f in schemas.VIOLATIONS]
    (tmp_path / "violations").mkdir()
    (tmp_path / "violations" / "a.csv").write_bytes(("\ufeff" + as_csv(TICKETS[:2], names)).encode())
    other = [(*reversed(t), "x", "y,\n") for t in TICKETS[2:]]
    (tmp_path / "violations" / "b.csv").write_bytes(as_csv(other, [*reversed(names), "more", "more"]).encode())
    (tmp_path / "incidents").mkdir()
    events = [(7, 12.9, 77.5, "2024-01-01 10:00:00", None, "Potholes, deep", "a\nb"), (8, "x", 77.5, "2024-01-01 10:00:00", None, "", "")]
    (tmp_path / "incidents" / "a.csv").write_bytes(as_csv(events, [f.name for f in schemas.INCIDENTS]).encode())
    return str(tmp_path)


def test_same_tables_as_from_parquet(spark, exports, tmp_path):
    spark.createDataFrame(TICKETS, schemas.VIOLATIONS).write.parquet(str(tmp_path / "tables" / "violations.parquet"))
    got = jobs.ingest_csv_exports(spark, exports, str(tmp_path / "out"))
    expected = jobs.ingest_violations(spark, str(tmp_path / "tables"))
    assert sorted(got.drop("remarks").collect(), key=str) == sorted(expected.collect(), key=str)
    assert {r["id"]: r["remarks"] for r in got.collect()} == {1: TICKETS[0][-1], 2: ",", 3: "  "}
    events = spark.read.parquet(str(tmp_path / "out" / "incidents")).collect()
    assert [(r["id"], r["cause"]) for r in events] == [(7, "Potholes, deep")]
