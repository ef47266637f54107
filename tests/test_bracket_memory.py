"""Bracket jobs must not broadcast bracket data, which is small on disk but large in memory."""

import re
from contextlib import contextmanager

import pytest

from tests.support import assert_matches_sql
from tipoff.queries import brackets, brackets_sql, streams, streams_sql


@contextmanager
def no_draw_broadcast(spark):
    """Fail if any query in the block plans a broadcast join on seed, slot or matchup keys."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(count):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(i) for i in range(executions.size())]

    previous_id = max(
        (execution.executionId() for execution in get_latest_executions(1)), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in get_latest_executions(200)
        if execution.executionId() > previous_id
    ]
    join_keys = re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys.*?: (.*)", "\n".join(plans)
    )
    assert (
        plans
        and [key for key in join_keys if re.search("seed|slot|lower_id|pair_id", key)]
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "bracket_accuracy_by_round",
        "paths_to_final",
        "actual_brackets",
        "slot_lookup",
        "bracket_champions",
        "bracket_edges",
        "predict_brackets",
        "resolve_brackets",
        "round_participants",
        "overall_seeds",
        "advancement_probabilities",
    ],
)
def test_batch_queries_do_not_broadcast_brackets(spark, messy, name):
    with no_draw_broadcast(spark):
        result = getattr(brackets, name)(spark, messy)
        assert_matches_sql(result, getattr(brackets_sql, name.upper()), messy)


def test_streaming_query_does_not_broadcast_brackets(spark, messy, monkeypatch):
    monkeypatch.setattr("tipoff.core.keyed_table._MOST_KEYS_BROADCAST", 0)
    with no_draw_broadcast(spark):
        result = streams.stream_live_brackets(spark, messy)
        assert_matches_sql(result, streams_sql.STREAM_LIVE_BRACKETS, messy)
