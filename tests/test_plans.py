"""Physical plans: pushdown, pruning and no Python in the map path."""

from castwatch.plans import scoring, telemetry

from .conftest import data_dir

AS_OF = "2026-03-02 23:59:50"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_view_reads_only_its_time_range_and_parses_nothing(spark):
    current = telemetry.current_metrics(spark, data_dir("sf0.01"), as_of=AS_OF)
    plan = _plan(current)
    assert {f.split("time_bucket=")[1].split("/")[0] for f in current.inputFiles()} == {"1772495940"}
    assert "PartitionFilters: [isnotnull(time_bucket" in plan and "GreaterThanOrEqual(created_on" in plan
    assert "parseJson" not in plan and "json_document" not in plan


def test_history_reads_no_documents(spark):
    for job in (telemetry.machine_dropouts, telemetry.current_metrics_history, scoring.score_all_readings):
        assert "json_document" not in _plan(job(spark, data_dir("sf0.01")))
