"""Streaming jobs: equal to their batch rule, and restartable without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest

from carelake.streaming import clinical as sc
from carelake.streaming.sinks import BatchTable

OBS_COLS = ("observation_id string, patient_id string, encounter_id string, observation_code string, "
            "observation_value string, unit string, effective_time string, abnormal_flag string, "
            "source_file string, landed_at timestamp_ntz")


def _land(spark, folder, batches, schema, first=0):
    """Write each batch from number ``first`` on as its own Parquet file, with increasing modification times."""
    for i, rows in list(enumerate(batches))[first:]:
        part = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"batch{i:03d}.parquet")
        os.replace(os.path.join(part, src), dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
        for f in os.listdir(part):
            os.remove(os.path.join(part, f))
        os.rmdir(part)


def t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m)


# Readings invented for the test: resent ids, late rows and three fast heart rates in one hour.
BATCHES = [
    [("O1", "P1", "E1", "heart_rate", "121", "bpm", "2026-03-01T08:05:00", "True", "f0", t(8, 30)),
     ("O2", "P1", "E1", "heart_rate", "130", "bpm", "2026-03-01T08:10:00", "True", "f0", t(8, 30)),
     ("O2", "P1", "E1", "heart_rate", "90", "bpm", "2026-03-01T08:10:00", "False", "f0", t(8, 40)),
     (" O3", "P1", "E1", "heart_rate", "125", "bpm", "2026-03-01T08:20:00", "True", "f0", t(9, 0)),
     ("O4", None, "E1", "spo2", "97", "%", "2026-03-01T08:20:00", "False", "f0", t(9, 0))],
    [("O3", "P1", "E1", "heart_rate", "60", "bpm", "2026-03-01T08:20:00", "False", "f1", t(10, 0)),
     ("O5", "P2", "E2", "heart_rate", "150", "bpm", "2026-03-01T08:00:00", "True", "f1", t(12, 0)),
     ("O6", "P1", "E1", "heart_rate", "122", "bpm", "2026-03-01T08:59:59", "True", "f1", t(10, 59))],
    [("O7", "P1", "E1", "heart_rate", "140", "bpm", "2026-03-01T08:30:00", "True", "f2", t(11, 30)),
     ("O8", "P3", "E3", "resp_rate", "18", "breaths/min", "2026-03-01T12:00:00", "False", "f2", t(13, 0))],
]


def test_silver_stream_keeps_first_arrival_and_restarts(spark):
    folder = tempfile.mkdtemp(prefix="carelake-stream-")
    _land(spark, folder, BATCHES[:2], OBS_COLS)
    state = sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))
    first = sc.stream_silver_observations(spark, folder, state, max_files_per_trigger=1)
    assert sorted(r.observation_id for r in first.collect()) == ["O1", "O2", "O3", "O5", "O6"]
    again = sc.stream_silver_observations(spark, folder, state, max_files_per_trigger=1)
    rows = {r.observation_id: r for r in again.collect()}
    assert len(rows) == 5
    assert rows["O2"].observation_value == 130.0
    assert rows["O3"].observation_value == 125.0


def test_alerts_come_once_when_their_hour_is_closed(spark):
    folder = tempfile.mkdtemp(prefix="carelake-stream-")
    last = t(9) + dt.timedelta(hours=48)  # the last moment for readings of the hour from 8 to 9
    reading = lambda n, value, landed: (f"O{n}", "P1", "E1", "heart_rate", value, "bpm", "2026-03-01T08:30:00", "True", "f3", landed)
    _land(spark, folder, [*BATCHES, [reading(20, "160", last), reading(21, "170", last + dt.timedelta(seconds=1))]], OBS_COLS)
    state = sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))
    run = lambda **options: [tuple(r) for r in sc.stream_abnormal_heart_rate_alerts(spark, folder, state, max_files_per_trigger=1, **options).collect()]
    assert run() == []
    later = ("O30", "P9", "E1", "spo2", "97", "%", "2026-03-05T08:30:00", "False", "f4", dt.datetime(2026, 3, 5, 9))
    fast = [(f"O{n}", "P2", "E1", "heart_rate", "131", "bpm", "2026-03-05T08:30:00", "True", "f4", dt.datetime(2026, 3, 5, 9)) for n in range(40, 43)]
    _land(spark, folder, [[]] * 4 + [[later, *fast]], OBS_COLS, first=4)
    first = ("P1", t(8), 6, 160.0)
    assert run() == [first] and run() == [first]
    closed = sorted([first, ("P2", dt.datetime(2026, 3, 5, 8), 3, 131.0)])
    assert sorted(run(end_of_input=True)) == closed and sorted(run(end_of_input=True)) == closed


def test_future_readings_close_no_hour_and_alerts_are_counted_without_python(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="carelake-stream-")
    reading = lambda n, taken, landed: (f"O{n}", "P1", "E1", "heart_rate", "130", "bpm", taken, "True", "f0", landed)  # made up for the test
    _land(spark, folder, [[reading(1, "2026-03-01T08:05:00", t(8, 30)), reading(2, "2090-03-01T08:05:00", t(8, 30))],
                          [reading(n, "2026-03-01T08:06:00", t(12)) for n in (3, 4)]], OBS_COLS)
    streams, run = [], sc.run_until_caught_up
    monkeypatch.setattr(sc, "run_until_caught_up", lambda stream, *args: (streams.append(stream), run(stream, *args)))
    state = sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))
    alerts = sc.stream_abnormal_heart_rate_alerts(spark, folder, state, max_files_per_trigger=1, end_of_input=True)
    assert [tuple(r) for r in alerts.collect()] == [("P1", t(8), 3, 130.0)]
    assert not any("Pandas" in stream._jdf.queryExecution().analyzed().toString() for stream in streams)


ENC_COLS = ("encounter_id string, patient_id string, provider_id string, encounter_type string, admit_time string, "
            "discharge_time string, hospital_unit string, source_file string, landed_at timestamp_ntz")


@pytest.mark.parametrize("stays_first", [True, False])
def test_readings_meet_their_stay_in_either_order_and_across_a_restart(spark, stays_first):
    day = lambda n, s=0: dt.datetime(2026, 3, n, 9, 0, s)
    reading = lambda n, stay, landed: (f"O{n}", "P1", stay, "spo2", "97", "%", "2026-03-01T08:30:00", "False", "f0", landed)
    stay = lambda n, unit, landed: (n, "P1", "DR1", "inpatient", "2026-03-01T08:00:00", None, unit, "f0", landed)
    readings = [[reading(1, "E1", day(1)), reading(2, "E2", day(1)), reading(3, "E3", day(2)), reading(4, None, day(2)), reading(1, "E2", day(3))],
                [reading(5, "E1", day(8)), reading(6, "E1", day(8, 1)), reading(7, "E4", day(9))]]
    stays = [[stay("E1", "ICU", day(1)), stay("E1", "ER", day(2)), stay("E4", None, day(3))], [stay("E2", "Lab", day(8)), stay("E3", "Lab", day(9, 1))]]
    folders = {name: tempfile.mkdtemp(prefix="carelake-stream-") for name in ("readings", "stays")}
    state = sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))

    def run(**options):
        return sc.stream_readings_by_unit(spark, folders["readings"], folders["stays"], state, **options)

    _land(spark, folders["readings"], readings[:1], OBS_COLS)
    _land(spark, folders["stays"], stays[:1], ENC_COLS)
    assert [r.observation_id for r in run().collect()] == ["O1"]
    for name, batches, columns in sorted([("readings", readings, OBS_COLS), ("stays", stays, ENC_COLS)], reverse=stays_first):
        _land(spark, folders[name], [[], batches[1]], columns, first=1)
        run()
    found = run(end_of_input=True).collect()
    assert sorted((r.observation_id, r.hospital_unit, r.matched_at) for r in found) == [
        ("O1", "ICU", day(1)), ("O2", "Lab", day(8)), ("O5", "ICU", day(8)), ("O7", None, day(9))]
    assert sorted(r.observation_id for r in sc.readings_without_stay(spark, state).collect()) == ["O3", "O4", "O6"]


def test_first_readings_and_first_stays_are_found_side_by_side(spark, monkeypatch):
    landed, folders = dt.datetime(2026, 3, 1, 9), [tempfile.mkdtemp(prefix="carelake-stream-") for _ in range(2)]
    _land(spark, folders[0], [[("O1", "P1", "E1", "spo2", "97", "%", "2026-03-01T08:30:00", "False", "f0", landed)]], OBS_COLS)
    _land(spark, folders[1], [[("E1", "P1", "DR1", "inpatient", "2026-03-01T08:00:00", None, "ICU", "f0", landed)]], ENC_COLS)
    both, write = threading.Barrier(2, timeout=60), BatchTable.write

    def write_together(table, df, batch_id):
        if table.path.endswith(("/readings", "/stays")):
            both.wait()
        write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", write_together)
    found = sc.stream_readings_by_unit(spark, *folders, sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))).collect()
    assert [(r.observation_id, r.hospital_unit) for r in found] == [("O1", "ICU")]


def test_admission_stream_counts_distinct_on_time(spark):
    cols = ("encounter_id string, patient_id string, provider_id string, encounter_type string, admit_time string, "
            "discharge_time string, hospital_unit string, source_file string, landed_at timestamp_ntz")
    batches = [
        [("E1", "P1", "DR1", "inpatient", "2026-03-01T08:10:00", None, "ICU", "f0", t(9)),
         ("E1", "P1", "DR1", "inpatient", "2026-03-01T08:10:00", "2026-03-01T10:00:00", "ICU", "f0", t(10)),
         ("E2", "P2", "DR1", "inpatient", "2026-03-01T08:50:00", None, "ICU", "f0", t(11))],
        [("E3", "P3", "DR1", "inpatient", "2026-03-01T08:55:00", None, "ICU", "f1", dt.datetime(2026, 3, 2, 10)),
         ("E4", "P4", None, "inpatient", "2026-03-01T08:55:00", None, "ICU", "f1", t(12))],
    ]
    folder = tempfile.mkdtemp(prefix="carelake-stream-")
    _land(spark, folder, batches, cols)
    state = sc.StreamState(tempfile.mkdtemp(prefix="carelake-state-"))
    out = sc.stream_provider_hourly_admissions(spark, folder, state, max_files_per_trigger=1).collect()
    assert [(r.provider_id, r.window_start, r.window_end, r.admissions) for r in out] == [("DR1", t(8), t(9), 2)]
    late = sc.late_admission_rows(spark, state).collect()
    assert [r.encounter_id for r in late] == ["E3"]
