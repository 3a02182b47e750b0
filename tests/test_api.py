"""Side outputs and helpers around the main jobs.

All rows here are made up for the tests.
"""

from __future__ import annotations
from eventide.plans import lateness
from eventide.sources import sensor_files as SF
from eventide.sources.tables import SCHEMAS


def test_quarantine_and_skipped_report(spark):
    lines = spark.createDataFrame(
        [(1, '"sensor_1",1547718199,35.8'), (2, "id,timestamp,temperature"), (3, ""),
         (4, "sensor_2,1,n/a"), (5, "sensor_3, 2 ,1.5\r")], "line_no long, line string")
    tagged = SF.parse_sensor_lines(lines)
    assert sorted(r["line_no"] for r in SF.quarantined_lines(tagged).collect()) == [2, 3, 4]
    assert sorted(r["line_no"] for r in SF.accepted_readings(tagged).collect()) == [1, 5]
    rep = SF.skipped_report(lines).first()
    assert (rep["lines"], rep["parsed"], rep["skipped"]) == (5, 1, 4)


def test_late_window_main_output(spark, tmp_path):
    rows = [("s", t * 1000, 1.0, i) for i, t in enumerate([1, 9, 5, 12, 3])]
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(
        str(tmp_path / "sensor_readings.parquet"))
    tagged = lateness.late_window_rows(spark, str(tmp_path))
    counts = {r["window_start"].second: r["count"]
              for r in lateness.window_counts_of_on_time(tagged).collect()}
    assert counts == {0: 3, 10: 1}
