"""Continuous flows: the same rows as the batch jobs, across stops and restarts.

Input lines are made up for the tests and delivered as Parquet files in
several rounds; each round runs the stream to the end of what has arrived,
stops it, and the next round restarts it on the same checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter

from roamflow.plans import flows
from roamflow.plans.observations import clean_observations
from roamflow.sources.tables import RAW_SCHEMA
from roamflow.streaming import audited, folder, hourly, live
from roamflow.streaming import flows as stream_flows
from roamflow.streaming.runner import run_to_end, start_append



def _line(row_no, source, cell, ts, c2, d1="Spain;Italy"):
    return (row_no, source, cell, ts, None, c2, None, "1", "2", d1, None, None, None)


# Made-up lines: two files, a hot cell 2207 with several readings per hour,
# a bad count, a null time and a cell missing from the grid.
LINES = [
    _line(1, "June2022", "2207", "2022-06-01 10:05:00", "0"),
    _line(2, "June2022", "2207", "2022-06-01 10:10:00", "4"),
    _line(3, "June2022", "2207", "2022-06-01 10:59:59", "6"),
    _line(4, "June2022", "0683", "2022-06-01 10:15:00", "2"),
    _line(5, "June2022", "683", "2022-06-01 11:00:00", "x"),
    _line(6, "June2022", "9999", "2022-06-01 11:30:00", "3"),
    _line(7, "June2022", "2207", None, "5"),
    _line(8, "July2022", "2207", "2022-07-01 10:20:00", "7"),
    _line(9, "July2022", "2207", "2022-07-01 10:25:00", "8"),
    _line(10, "July2022", "683", "2022-06-30 23:10:00", "1"),
]
# Delivery rounds, out of file order: line 1 decides its group only at the end.
ROUNDS = [[2, 3, 8], [4, 5, 6, 9], [7, 10, 1]]


def _dims(spark):
    grid = spark.createDataFrame(
        [(2207, "POLYGON((0 0,1 0,1 1,0 0))", "Baixa", "Santa Maria Maior"),
         (683, "POLYGON((1 1,2 1,2 2,1 1))", "Belém", "Belém"),
         (683, "POLYGON((1 1,2 1,2 2,1 1))", "Belem", "Belém")],
        "grelha_id long, wkt string, nome string, freguesia string")
    weather = spark.createDataFrame(
        [("2022-06-01", "Lisboa", 25.0, 0.0), ("2022-07-01T00:00:00", "Lisboa", 30.0, 1.5)],
        "datetime string, name string, temp double, precip double")
    cells = spark.createDataFrame([(2207, "centre"), (683, "west"), (2207, "centre")],
                                  "Grid_ID long, zone string")
    return grid, weather, cells


def _deliver(spark, folder, round_no, row_nos):
    rows = [line for line in LINES if line[0] in row_nos]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/round={round_no}")


def _stream(spark, folder):
    return spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_enriched_stream_restarts_without_loss_or_repeats(spark, scratch):
    grid, weather, _ = _dims(spark)
    arriving, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(arriving)
    for i, round_rows in enumerate(ROUNDS):
        _deliver(spark, arriving, i, round_rows)
        stream = stream_flows.all_hours_flow_stream(_stream(spark, arriving), grid, weather)
        run_to_end(start_append(stream, out, f"{out}-ckpt", available_now=True), 300)
    batch = flows.all_hours_flow(clean_observations(spark.createDataFrame(LINES, RAW_SCHEMA)),
                                 grid, weather)
    assert _rows(spark.read.parquet(out).select(*batch.columns)) == _rows(batch)


def test_hourly_stream_keeps_lowest_row_no_survivor(spark, scratch):
    grid, weather, cells = _dims(spark)
    arriving, log = os.path.join(scratch, "in"), os.path.join(scratch, "log")
    os.makedirs(arriving)
    for i, round_rows in enumerate(ROUNDS):
        _deliver(spark, arriving, i, round_rows)
        query = hourly.start_hourly_sample(_stream(spark, arriving), cells, log, f"{log}-ckpt",
                                           available_now=True)
        run_to_end(query, 300)
    got = hourly.current_hourly_flow(spark, log, grid, weather)
    want = flows.hourly_cell_flow(clean_observations(spark.createDataFrame(LINES, RAW_SCHEMA)),
                                  grid, weather, cells)
    assert _rows(got) == _rows(want)
    # Line 1 (zero roaming) arrived last but decides 2207's 10:00 hour in June:
    # that hour therefore yields nothing, although lines 2 and 3 had terminals.
    june_centre = [r for r in got.collect()
                   if r["source"] == "June2022" and r["Grid_ID"] == 2207 and r["Date_Time"]]
    assert june_centre == []


def test_parked_lines_land_once_their_file_passes(spark, scratch):
    folders = audited.LoadFolders(os.path.join(scratch, "load"))
    lines_in, files_in = os.path.join(scratch, "lines"), os.path.join(scratch, "files")
    os.makedirs(lines_in)
    file_schema = "file_name string, header string"
    _deliver(spark, lines_in, 0, [1, 2])
    run_to_end(audited.start_line_landing(_stream(spark, lines_in), folders, available_now=True), 300)
    assert audited.landed_readings(spark, folders.landed).count() == 0
    spark.createDataFrame([("June2022.csv", "Grid_ID,Datetime,C2,C4,C7,D1")], file_schema) \
        .write.parquet(f"{files_in}/1")
    files = spark.readStream.schema(file_schema).option("recursiveFileLookup", "true").parquet(files_in)
    run_to_end(audited.start_file_audit(files, folders, available_now=True), 300)
    _deliver(spark, lines_in, 1, [3])
    run_to_end(audited.start_line_landing(_stream(spark, lines_in), folders, available_now=True), 300)
    landed = sorted(r["row_no"] for r in audited.landed_readings(spark, folders.landed).collect())
    assert landed == [1, 2, 3]


def test_parked_lines_land_when_their_file_arrives_last(spark, scratch):
    folders = audited.LoadFolders(os.path.join(scratch, "load"))
    lines_in, files_in = os.path.join(scratch, "lines"), os.path.join(scratch, "files")
    os.makedirs(lines_in)
    _deliver(spark, lines_in, 0, [1, 2])
    run_to_end(audited.start_line_landing(_stream(spark, lines_in), folders, available_now=True), 300)
    file_schema = "file_name string, header string"
    spark.createDataFrame([("June2022.csv", "Grid_ID,Datetime,C2,C4,C7,D1")], file_schema).write.parquet(files_in)
    run_to_end(audited.start_file_audit(spark.readStream.schema(file_schema).parquet(files_in), folders, available_now=True), 300)
    for _ in range(2):  # looking again lands nothing twice
        assert sorted(r["row_no"] for r in audited.landed_readings(spark, folders.landed).collect()) == [1, 2]
        audited.land_waiting(spark, folders)


def _write_csv(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_folder_watch_audits_and_lands_new_files_once(spark, scratch):
    deliveries = os.path.join(scratch, "deliveries")
    os.makedirs(deliveries)
    folders = audited.LoadFolders(os.path.join(scratch, "load"))
    # Made-up delivered extracts: a passing file, a reordered one, one missing C2.
    _write_csv(deliveries, "June2022.csv", "Grid_ID,Datetime,C2,C4,C7,D1\n"
               "0683,2022-06-01 10:00:00,3,1,2,Spain\n12,2022-06-01 11:00:00,x,,1,\n")
    _write_csv(deliveries, "resend.csv", "Grid_ID,Datetime,c2,C4,C7\n1,2022-06-01 10:00:00,3,1,1\n")
    run_to_end(folder.watch_extract_folder(spark, deliveries, folders, available_now=True), 300)
    _write_csv(deliveries, "July2022.csv", "Datetime,Grid_ID,C2,C4,C7,D1\n"
               "2022-07-01 09:00:00,7,5,4,3,France\n")
    run_to_end(folder.watch_extract_folder(spark, deliveries, folders, available_now=True), 300)

    audit = {os.path.basename(r["file"]): r["status"] for r in spark.read.parquet(folders.audit).collect()}
    assert audit == {"June2022.csv": "ok", "resend.csv": "missing_columns",
                     "July2022.csv": "layout_mismatch"}
    landed = sorted((r["source_file"], r["row_no"], r["Grid_ID"], r["Roaming_Terminals"])
                    for r in audited.landed_readings(spark, folders.landed).collect())
    assert landed == [("July2022", 1, 7, 5.0), ("June2022", 1, 683, 3.0), ("June2022", 2, 12, None)]
    quarantined = [os.path.basename(r["file"]) for r in spark.read.parquet(folders.quarantine).collect()]
    assert quarantined == ["resend.csv"]


def test_hourly_snapshot_gives_the_same_current_flow(spark, scratch):
    grid, weather, cells = _dims(spark)
    arriving, log = os.path.join(scratch, "in"), os.path.join(scratch, "log")
    snap = os.path.join(scratch, "snapshot-1")
    os.makedirs(arriving)
    for i, round_rows in enumerate(ROUNDS):
        _deliver(spark, arriving, i, round_rows)
        run_to_end(hourly.start_hourly_sample(_stream(spark, arriving), cells, log, f"{log}-ckpt",
                                              available_now=True), 300)
        if i == 1:
            hourly.snapshot_samples(spark, log, snap)
    with_snapshot = hourly.current_hourly_flow(spark, log, grid, weather, snapshot_path=snap)
    assert _rows(with_snapshot) == _rows(hourly.current_hourly_flow(spark, log, grid, weather))


def test_parish_hours_are_published_when_they_close_and_corrected_later(spark, scratch):
    grid = spark.createDataFrame([(7, "", "", "Sé"), (7, "", "", "Sé"), (7, "", "", "Baixa")], "grelha_id long, wkt string, nome string, freguesia string")

    def arrive(batch, *readings):
        # Made-up lines of one day: time, visitors and arrivals.
        lines = [(100 * batch + i, "June2022", "7", f"2022-06-01 {time}:00", None, visitors, None, None, entries, None, None, None, None)
                 for i, (time, visitors, entries) in enumerate(readings)]
        live.add_batch(spark, spark.createDataFrame(lines, RAW_SCHEMA), grid, batch, scratch)
        rows = live.published_hours(spark, scratch).where("Town = 'Sé'").orderBy("hour").collect()
        return [(r["hour"].hour, r["readings"], r["total_roaming"], r["total_entries"]) for r in rows]

    assert arrive(0, ("10:05", "3", "1"), ("10:50", "0", "9"), ("13:00", "2", None)) == []  # not after the delay yet
    assert arrive(1, ("13:01", "5", "x")) == [(10, 1, 3.0, 1.0)]
    for _ in range(2):  # a repeated batch changes nothing
        assert arrive(2, ("10:59", "4", "2"), ("12:00", "1", "1")) == [(10, 2, 7.0, 3.0)]
    assert arrive(3, ("23:00", "1", "1")) == [(10, 2, 7.0, 3.0), (12, 1, 1.0, 1.0), (13, 2, 7.0, None)]
    live.close_all_hours(spark, scratch)
    assert live.published_hours(spark, scratch).count() == 8
