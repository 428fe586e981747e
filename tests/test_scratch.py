"""Jobs delete only their own scratch tables, as soon as those are no longer needed."""

import pytest

from cratehouse.plans.load import build_warehouse
from cratehouse.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    scratch_scope,
)
from cratehouse.sources.inputs import read_input_stream
from cratehouse.streaming.feature_pairs import pair_feature_responses
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings, tracks


def test_scope_deletes_only_its_own_tables_across_threads_on_failure(
    spark, shared_folder
):
    (shared_folder / "notes.txt").touch()
    existing_df = materialize(spark.range(2))
    paths_before = set(shared_folder.iterdir())
    with pytest.raises(InterruptedError), scratch_scope(spark):
        run_concurrently(
            spark, lambda: materialize(existing_df), lambda: materialize(existing_df)
        )
        assert len(set(shared_folder.iterdir()) - paths_before) == 2
        raise InterruptedError
    assert set(shared_folder.iterdir()) == paths_before and collect_sorted_rows(
        existing_df
    ) == [(0,), (1,)]


def test_materialize_result_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark, shared_folder
):
    with scratch_scope(spark):
        result = materialize_result(
            spark, lambda: materialize(materialize(spark.range(3)).filter("id > 0"))
        )
        assert len(list(shared_folder.iterdir())) == 1 and collect_sorted_rows(
            result
        ) == [(1,), (2,)]
    assert not list(shared_folder.iterdir())


def test_load_cleans_up_scratch_tables(spark, house, shared_folder):
    assert (
        build_warehouse(house, tracks(spark, {"genre": "pop", "artist_key": "a"}))[
            "dim_artist"
        ]
        == 1
    )
    assert not list(shared_folder.iterdir())


def test_stream_cleans_up_micro_batch_scratch_tables(
    spark, house, odd_dir, shared_folder
):
    log_streams = [
        read_input_stream(spark, odd_dir, name)
        for name in ("track_resolutions", "feature_responses")
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not pair_feature_responses(house, *log_streams).finish().isEmpty()
    assert not list(shared_folder.iterdir())
