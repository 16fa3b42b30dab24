"""Physical plans of the main jobs: no pairwise joins, no Python evaluation, pruned scans."""

import pytest

from lurescope.plans import alerts, reports
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [alerts.match_indicators, reports.top_link_hosts]
)
def test_no_pairwise_or_python_operators(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_record_scan_reads_only_needed_fields(spark):
    from lurescope.operators.records import build_records
    from lurescope.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    recs, _ = build_records(t.messages, t.redirects, t.suffix_rules)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "messages" in line][0]
    assert "sizeEstimate" not in scan and "filename" not in scan and "attachmentId" not in scan


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_message_volume,
        reports.link_volume_rollup,
        reports.links_per_message_histogram,
        reports.top_senders_per_mailbox,
        reports.display_name_spoofing,
        reports.first_contact_link_senders,
        reports.approx_distinct_senders_per_day,
    ],
)
def test_reports_without_hosts_read_messages_alone(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "messages.parquet" in plan
    assert "redirect_walks" not in plan and "suffix_rules" not in plan and "redirects.parquet" not in plan


def test_host_reports_leave_out_suffix_rules(spark):
    assert "suffix_rules" not in _plan(reports.top_link_hosts(spark, data_dir("sf0.001")))


def test_near_duplicate_groups_broadcast_nothing(spark):
    from lurescope.llm.simhash import near_duplicate_groups

    docs = spark.createDataFrame([(i, f"some words of text {i // 2}") for i in range(8)], "doc_id long, text string")
    assert "BroadcastHashJoin" not in _plan(near_duplicate_groups(docs))


def test_copies_are_dropped_without_a_broadcast(spark):
    from corpus_pipeline import drop_near_duplicates

    docs = spark.createDataFrame([(i, f"some words of text {i // 2}") for i in range(8)], "doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "")
    assert "BroadcastHashJoin" not in _plan(left)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 6]
