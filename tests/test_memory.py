"""Tests that long-running computations release the memory used by completed steps."""

import pytest
from py4j.protocol import Py4JError

from lotwise import session
from lotwise.sources.scratch import materialize_and_clean_up
from tests.support.comparing import collect_sorted_tuples


@pytest.mark.parametrize("can_trim", [True, False])
def test_materialize_and_clean_up_trims_native_heap_if_supported(
    spark, monkeypatch, can_trim
):
    trim_calls = []
    original_trim = session._trim_native_heap

    def trim_spy(spark_session):
        trim_calls.append(spark_session)
        if not can_trim:
            raise Py4JError("unknown diagnostic command")
        return original_trim(spark_session)

    monkeypatch.setattr(session, "_trim_native_heap", trim_spy)
    assert collect_sorted_tuples(
        materialize_and_clean_up(spark, lambda: spark.range(3))
    ) == [(0,), (1,), (2,)]
    assert trim_calls == [spark]
