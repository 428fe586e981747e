"""Test quality gates and reports on deliberately invalid data, since valid data never exercises the failure paths."""

from datetime import date
from pathlib import Path

import pytest

from cratehouse import schemas
from cratehouse.operators import quality
from cratehouse.plans.load import validate_warehouse
from cratehouse.plans.transform import check_quality
from tests.support import make_df, collect_sorted_rows, tracks

DAY = date(2024, 3, 1)


def make_tracks_with_ids(spark, *ids):
    return tracks(spark, *[{"track_id": track_id} for track_id in ids])


def test_null_ids_also_count_as_duplicates(spark):
    checks_df = quality.run_key_checks(
        {
            "bad": make_tracks_with_ids(spark, "a", "a", None),
            "good": make_tracks_with_ids(spark, "a", "A", "a "),
        }
    )
    assert collect_sorted_rows(checks_df) == [
        ("bad", "duplicate_track_id", 2, False),
        ("bad", "null_track_id", 1, False),
        ("good", "duplicate_track_id", 0, True),
        ("good", "null_track_id", 0, True),
    ]


@pytest.mark.parametrize(
    ("ids", "message"), [(("a", "a", None), "1 null"), (("a", "a", "a"), "2 duplicate")]
)
def test_quality_gate_raises_on_first_failure_without_writing_report(
    spark, house, ids, message
):
    with pytest.raises(quality.QualityGateError, match=message):
        quality.validate_track_ids(make_tracks_with_ids(spark, *ids))
    with pytest.raises(quality.QualityGateError, match=message):
        check_quality(house, make_tracks_with_ids(spark, *ids), DAY)
    assert not Path(house.path("reports")).exists()


def test_range_check_accepts_boundary_values_and_nulls_but_rejects_nan(spark):
    df = tracks(
        spark, *[{"energy": value} for value in (0.0, 1.0, None, 1.01, float("nan"))]
    )
    assert collect_sorted_rows(quality.find_contract_violations(df), "track_id") == [
        ("t00003",),
        ("t00004",),
    ]


def test_range_violations_are_reported_with_five_examples(spark, house):
    df = tracks(
        spark,
        *[{"popularity": 101, "energy": 2.0, "valence": -1.0}] * 7,
        {"tempo": 999.0},
    )
    metrics = check_quality(house, df, DAY).first()
    assert (
        metrics.n_rows,
        metrics.bad_popularity,
        metrics.bad_features,
        metrics.invalid_rows,
    ) == (8, 7, 7, 7)
    report = Path(house.path("reports/quality_report/2024-03-01.md")).read_text()
    assert "| invalid_rows | 7 |" in report and report.count("'popularity': 101") == 5


def test_invalid_load_writes_report_before_raising(spark, house):
    rows_by_table = {
        "dim_artist": [{"artist_sk": 1}],
        "fact_track": [
            {"track_sk": "a", "artist_sk": 1, "time_sk": 5},
            {"track_sk": "b", "artist_sk": 99},
            {"track_sk": "b", "artist_sk": 99},
            {"track_sk": "c"},
        ],
    }
    for name, table_schema in schemas.STAR_TABLE_SCHEMAS.items():
        house.gold[name].replace(
            make_df(spark, table_schema, *rows_by_table.get(name, []))
        )
    expected_error = "1 duplicate track keys, 2 orphan artist keys, 1 orphan time keys"
    with pytest.raises(quality.QualityGateError, match=expected_error):
        validate_warehouse(house, DAY)
    report = Path(house.path("reports/load_validation/2024-03-01.md")).read_text()
    assert f"Failed: {expected_error}" in report and "| null_genre_sk | 4 |" in report
