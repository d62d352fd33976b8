"""Physical plans: no Python UDF or cartesian product on the hot path,
filters and column pruning reach the Parquet scans."""

from towerlake.plans import views


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_stays_in_the_jvm(spark, sf001):
    text = plan_text(views.gold(spark, sf001, "2026-03-05"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(views.current_towers(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition_id:int,msg_offset:bigint,payload:string" in text
    assert "msg_key" not in text


def test_day_filter_runs_after_one_parse_and_before_the_shuffle(spark, sf001):
    from towerlake.operators.enrich import calls_on_day

    text = plan_text(calls_on_day(views.calls(spark, sf001), "2026-03-05"))
    scan_stage = text.split("Exchange hashpartitioning")[-1]
    # The filter sits above the generator that emits decoded columns, not inside the
    # projection that parses the JSON, and both run before the de-duplication shuffle.
    assert "Generate inline" in scan_stage and "Filter" in scan_stage
    filter_line = next(line for line in text.splitlines() if "Filter" in line and "call_start" in line)
    assert "from_json" not in filter_line


def test_small_inputs_are_spread_and_large_ones_are_not(spark):
    from towerlake.sources.feeds import spread_small_input

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    many = spark.range(0, 1000, 1, cores * 2)
    assert spread_small_input(one).rdd.getNumPartitions() == cores
    assert spread_small_input(many) is many
