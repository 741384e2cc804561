"""The configured two-table merge, against a brute-force left join."""

from __future__ import annotations

from collections import Counter

import pytest

from roamflow.plans.merge import EXTRACT_WEATHER_CONFIG, configured_merge, parse_merge_config


def test_config_names_the_merge_column_and_columns():
    config = parse_merge_config(EXTRACT_WEATHER_CONFIG)
    assert config.merge_column == "date"
    assert config.main_table_columns[:3] == ["row_no", "source_file", "Grid_ID"]
    assert "temp" in config.secondary_table_columns


def test_merge_equals_a_brute_force_left_join(spark):
    main_rows = [(1, "a", "x"), (2, "b", "y"), (3, None, "z"), (4, "c", "w"), (4, "c", "w")]
    sec_rows = [("a", 10.0, "s1"), ("a", 11.0, "s2"), ("b", None, "s3"), (None, 5.0, "s4")]
    main = spark.createDataFrame(main_rows, "id long, k string, name string")
    sec = spark.createDataFrame(sec_rows, "k string, temp double, name string")
    got = configured_merge(main, sec, "k", ["id", "name"], ["temp", "name"])
    assert got.columns == ["k", "id", "name", "temp", "secondary_name"]
    want = Counter()
    for mid, mk, mname in main_rows:
        matches = [(t, n) for sk, t, n in sec_rows if mk is not None and sk == mk]
        for t, n in matches or [(None, None)]:
            want[(mk, mid, mname, t, n)] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


def test_merge_column_must_exist_on_both_sides(spark):
    main = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        configured_merge(main, main, "k")


def test_unknown_columns_fail_and_clashes_ignore_case(spark):
    main = spark.createDataFrame([("a", 1)], "k string, Name int")
    side = spark.createDataFrame([("a", 2)], "k string, name int")
    with pytest.raises(ValueError, match="absent"):
        configured_merge(main, side, "k", ["absent"])
    assert configured_merge(main, side, "k").columns == ["k", "Name", "secondary_name"]
