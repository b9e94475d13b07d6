"""Physical plans: pruning, pushdown, partial aggregation, no Python."""

from __future__ import annotations

from tallyframe.plans import queries as Q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    plan = plan_of(Q.file_inventory(spark, f"{data_dir}/sf0.001"))
    assert "Not(EqualTo(is_dir,true))" in plan and "GreaterThan(le" in plan
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "owner" not in read_schema and "permission" not in read_schema


def test_amount_scan_prunes_columns(spark, data_dir):
    plan = plan_of(Q.sum_by_key(spark, f"{data_dir}/sf0.001"))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert read_schema.strip().endswith("struct<line:string>")


def test_counts_aggregate_before_the_shuffle_without_python(spark, data_dir):
    for fn in (Q.documents_word_count, Q.word_count_by_file, Q.sum_by_key, Q.key_totals_by_file):
        plan = plan_of(fn(spark, f"{data_dir}/sf0.001"))
        assert "Python" not in plan, fn.__name__
        assert plan.index("Exchange") < plan.rindex("HashAggregate"), fn.__name__


def test_only_gzip_files_pass_through_python(spark, data_dir):
    plan = plan_of(Q.scan_text_lines(spark, f"{data_dir}/sf0.001"))
    assert plan.count("ArrowEvalPython") == 1


def test_delivery_totals_shuffle_no_lines(spark, data_dir):
    from tallyframe.operators.deliveries import latest_file_totals

    totals, _ = latest_file_totals(spark.read.parquet(f"{data_dir}/sf0.001/amount_inbox.parquet"))
    moved = [row for row in plan_of(totals).splitlines() if "Aggregate" in row or "Exchange" in row]
    assert moved and not any("line#" in row for row in moved)


def test_heavy_hitter_sketches_merge_in_two_levels(spark):
    from tallyframe.operators.counting import heavy_hitters

    items = spark.range(0, 20_000, 1, 16).selectExpr("cast(id % 50 as string) as word")
    plan = plan_of(heavy_hitters(items, merge_groups=4))
    assert "hashpartitioning(__group" in plan and "SinglePartition" in plan
    got = {r.word: r.cnt for r in heavy_hitters(items, merge_groups=4).collect()}
    assert got == {str(i): 400 for i in range(50)}
