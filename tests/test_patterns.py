"""Jobs on patterns in the readings, on small made-up rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from roamflow.plans import attractions, history, hot_spots, series
from roamflow.plans.observations import clean_observations
from roamflow.sources.tables import RAW_SCHEMA

READING = ("row_no long, source_file string, Grid_ID long, Date_Time timestamp_ntz, Roaming_Terminals double, "
           "Remaining_Roaming_Terminals double, Enter_Roaming_Terminals double, Top_10_Countries string")
DAY = dt.datetime(2022, 6, 6)


def _readings(spark, rows):
    """Rows of cell, hours after ``DAY``, visitors and optionally the country list."""
    return spark.createDataFrame([(i, "June2022", row[0], None if row[1] is None else DAY + dt.timedelta(hours=row[1]), float(row[2]), None, 1.0, row[3] if len(row) > 3 else None)
                                  for i, row in enumerate(rows)], READING)


def test_a_spell_crosses_midnight_and_ends_where_an_hour_is_missing(spark):
    usual = [(7, 24 * day + hour, 2) for day in range(1, 4) for hour in (0, 1, 3, 23)]
    readings = _readings(spark, [*usual, (7, 24 * 5 - 1, 4), (7, 24 * 5, 10), (7, 24 * 5 + 1, 5), (7, 24 * 5 + 3, 4), (7, None, 99)])
    spells = [tuple(r) for r in series.crowding_spells(readings).orderBy("start_hour").collect()]
    assert spells == [(7, DAY + dt.timedelta(hours=119), 3, 10.0, 5.0), (7, DAY + dt.timedelta(hours=123), 1, 4.0, 2.0)]


def test_hourly_values_are_found_without_sorting_the_readings(spark, capsys):
    values = series.hourly_values(_readings(spark, [(7, 1.5, 2), (7, 1.2, 3), (7, 2, 0), (7, 2.5, 4)]))
    assert [(r["Grid_ID"], r["hour"], r["Roaming_Terminals"], r["row_no"]) for r in values.collect()] == [(7, DAY + dt.timedelta(hours=1), 2.0, 0)]
    capsys.readouterr()
    values.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_missing_hours_repeat_the_last_sample(spark):
    readings = _readings(spark, [(7, 22.5, 4), (7, 25, 6), (8, 1, 1), (9, 1, 1)])
    cells = spark.createDataFrame([(7, "a"), (7, "a"), (8, "b")], "Grid_ID long, zone string")
    rows = [(r["Grid_ID"], r["hour"], r["Roaming_Terminals"], r["age_hours"]) for r in series.filled_hourly_series(readings, cells).orderBy("Grid_ID", "hour").collect()]
    assert rows == [(7, DAY + dt.timedelta(hours=22), 4.0, 0), (7, DAY + dt.timedelta(hours=23), 4.0, 1), (7, DAY + dt.timedelta(hours=24), 4.0, 2),
                    (7, DAY + dt.timedelta(hours=25), 6.0, 0), (8, DAY + dt.timedelta(hours=1), 1.0, 0)]


@pytest.mark.parametrize("block", [series.BLOCK_CELLS, 3])
def test_partners_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(series, "BLOCK_CELLS", block)
    rng = random.Random(1)
    values = {cell: {hour: rng.randint(1, 9) for hour in range(60) if rng.random() < 0.7} for cell in range(12)}
    values[12] = {hour: 3 * value for hour, value in values[4].items()}
    values[13] = dict.fromkeys(range(60), 5)
    values[0][5_000_000] = 3  # a wrong date, centuries away
    want = {}
    for cell, own in values.items():
        found = []
        for other, theirs in values.items():
            hours = sorted(own.keys() & theirs.keys())
            a, b = [own[h] for h in hours], [theirs[h] for h in hours]
            if cell != other and len(hours) >= 24 and len(set(a)) > 1 and len(set(b)) > 1:
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 9), other, len(hours)))
        want |= {(cell, rank + 1): (other, hours, -score) for rank, (score, other, hours) in enumerate(sorted(found)[:5])}
    readings = _readings(spark, [(cell, hour, value) for cell, own in values.items() for hour, value in own.items()])
    rows = series.cells_moving_together(readings).collect()
    assert {(r["Grid_ID"], r["rank"]): (r["partner_id"], r["common_hours"], round(r["correlation"], 9)) for r in rows} == want


def test_each_content_is_kept_as_often_as_one_file_holds_it(spark, scratch):
    def line(row_no, source, cell):
        return (row_no, source, cell, "2022-07-01 10:00:00", "x", "3", None, None, "", None, None, None, None)

    files = {"July2022": "aab", "June2022": "abbb", "May2022": "abc"}  # in order of delivery
    numbered = zip(itertools.count(), [(source, cell) for source, cells in files.items() for cell in cells], strict=False)
    raw = spark.createDataFrame([line(i, source, cell) for i, (source, cell) in numbered], RAW_SCHEMA)
    kept = history.write_history(raw, scratch).collect()
    assert sorted(r["row_no"] for r in kept) == [0, 1, 2, 5, 6, 9]
    assert {r["month"] for r in kept} == {dt.date(2022, 7, 1)}
    apart = {r["row_no"]: r["original"] for r in spark.read.parquet(f"{scratch}/redelivered").collect()}
    assert apart == {3: 0, 4: 2, 7: 0, 8: 2}
    assert clean_observations(raw).count() == 10
    # Only lines that another file may hold too are compared in full.
    assert {r["row_no"] for r in history.shared_lines(raw).collect()} == set(range(9))


def test_countries_equal_brute_force(spark):
    rng = random.Random(2)
    lists = [";".join(rng.choices(["Spain", "spain ", "France", "Itália", "Italy", "Peru", ""], [9, 3, 6, 4, 3, 1, 2], k=rng.randint(1, 6))) for _ in range(140)]
    baskets = [{piece.strip().lower() for piece in text.split(";")} - {""} for text in lists]
    baskets = [basket for basket in baskets if basket]
    want = {}
    for size in range(2, 7):
        for chosen in itertools.combinations(sorted(set().union(*baskets)), size):
            count = sum(basket >= set(chosen) for basket in baskets)
            if count * 20 >= len(baskets):
                want[";".join(chosen)] = (count, count / len(baskets))
    rows = attractions.countries_seen_together(_readings(spark, [(1, None, 2, text) for text in lists])).collect()
    assert {r["countries"]: (r["readings"], r["share"]) for r in rows} == want
    assert attractions.countries_seen_together(_readings(spark, [(1, 1, 2, "Spain"), (1, 1, 0, "Spain;France")])).count() == 0


def test_equal_lists_are_not_spread_over_their_readings(spark):
    # So many readings of one list are only quick to count while they stay one row.
    readings = _readings(spark, [(1, None, 2, "Spain;France")]).crossJoin(spark.range(20_000_000)).drop("id")
    assert attractions.countries_seen_together(readings).collect() == [("france;spain", 20_000_000, 1.0)]


def test_effects_of_the_weather_are_found_again():
    rng = np.random.default_rng(3)
    causes = np.column_stack([rng.normal(20, 5, 50), rng.exponential(2, 50), rng.integers(0, 2, 50)])
    found = attractions.least_squares(causes, 100 + causes @ [1.5, -2, 30])
    assert found == pytest.approx([1.5, -2, 30, 1])
    dry = causes * [1, 0, 1]
    assert attractions.least_squares(dry, causes[:, 0]) == [None] * 4
    assert attractions.least_squares(causes[:3], causes[:3, 0]) == [None] * 4
    assert attractions.least_squares(causes, np.full(50, 7.0)) == pytest.approx([0, 0, 0, None])


def test_hot_spots_are_chains_of_busy_neighbours(spark):
    # Made-up cells in a row, each 200 wide; the last ones lie apart.
    lefts = {cell: 200 * cell for cell in range(1, 12)} | {20: 9000, 21: -9000}
    square = "POLYGON (({0} 0, {1} 0, {1} 200.5, {0} 200.5, {0} 0))"
    grid = spark.createDataFrame([(cell, square.format(x, x + 200), "n", "t") for cell, x in lefts.items()] + [(22, "POINT (1 1)", "n", "t"), (1, square.format(200, 400), "m", "t")],
                                 "grelha_id long, wkt string, nome string, freguesia string")
    readings = _readings(spark, [(cell, None, 5) for cell in [*lefts, 22, 99]] + [(20, 1, 1)])
    rows = {r["Grid_ID"]: tuple(r)[2:] for r in hot_spots.visitor_hot_spots(readings, grid, percent=100).collect()}
    assert rows == {cell: (1, 11, 55.0) for cell in range(1, 12)} | {20: (20, 1, 6.0), 21: (21, 1, 5.0)}
    busiest = hot_spots.visitor_hot_spots(readings, grid, percent=10).collect()
    assert sorted(r["Grid_ID"] for r in busiest) == [1, 20]
