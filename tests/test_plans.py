"""Plan shape: taggers evaluated once, no row-at-a-time Python, pruned scans."""

import pytest

from jobsignal.plans import demand, history, salaries


def _plan(df) -> str:
    """The physical plan after a run, so exchanges Spark reuses show as reused."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", [
    demand.category_counts, demand.skill_counts, demand.tag_counts, demand.skill_cooccurrence,
    demand.language_framework_pairs, demand.current_category_counts, history.daily_skill_counts,
    history.weekly_category_trend, history.skill_month_over_month, history.rolling_skill_share,
    history.company_skill_profile,
])
def test_tagging_text_built_once(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert plan.count("lower(concat(coalesce(description") == 1, query.__name__


@pytest.mark.parametrize("query", [
    salaries.salary_buckets, salaries.salary_intervals, demand.category_salary_matrix,
    demand.skill_salary_profile, history.monthly_salary_distribution,
])
def test_no_row_at_a_time_python(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_skill_counts_need_no_python_and_prune_the_scan(spark, sf_small):
    plan = _plan(demand.category_counts(spark, sf_small))
    assert "EvalPython" not in plan
    assert "benefits" not in plan and "how_to_apply" not in plan
