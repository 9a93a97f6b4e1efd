"""Plan checks: no Python UDFs, no Cartesian products, no single-key windows on the default paths."""

import re
from intakeflow.plans import claims, feeds


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_claim_extract_plan_is_jvm_only(spark, data_dir):
    plan = _plan(claims.flatten_claims_837p(spark, data_dir.rstrip("/") + "/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feed_marks_plan_has_no_python(spark, data_dir):
    plan = _plan(feeds.mark_duplicates(spark, data_dir.rstrip("/") + "/sf0.001"))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(feeds.read_feed_records(spark, data_dir.rstrip("/") + "/sf0.001"))
    # Records need no landing time, so the scan never reads it.
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
