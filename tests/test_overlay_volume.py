"""Check that reading a table after large upserts shuffles the changed keys rather than the whole table."""

import pytest

from cratehouse.operators import key_filters
from cratehouse.runtime import create_local_df
from cratehouse.schemas import INT, TEXT, schema
from cratehouse.sources.tables import KeyedTable
from tests.support import (
    LARGE_DATA_SETTINGS,
    recorded_stages,
    collect_sorted_rows,
    settings,
)

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)


@pytest.mark.parametrize(
    ("filter_words", "most_shuffled"), [(key_filters.FILTER_WORDS, 2000), (2, 12_000)]
)
def test_unchanged_rows_skip_shuffle_and_saturated_filter_drops_no_rows(
    spark, tmp_path, monkeypatch, filter_words, most_shuffled
):
    monkeypatch.setattr(key_filters, "FILTER_WORDS", filter_words)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=("key",))
    expected = {}
    for version, key_range in enumerate([range(10_000), range(-50, 50), range(100)]):
        rows = {f"k{i}": version for i in key_range}
        (table.upsert if version else table.replace)(
            create_local_df(spark, rows.items(), KEY_VALUE_SCHEMA)
        )
        expected |= rows
    with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < most_shuffled
