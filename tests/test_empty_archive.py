"""Every query runs on empty input and still returns a non-empty schema."""

import pytest

from airwarden.plans.catalog import discover_queries
from tests.support import write_archive

# These queries return one row per candidate value, even when no readings match.
FIXED_ROW_COUNTS = {"threshold_sweep": 33, "watermark_delay_sweep": 7}


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_archive(spark, empty_archive, name):
    result = discover_queries()[name](spark, empty_archive)
    assert result.columns
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)
