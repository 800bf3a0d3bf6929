import pytest


def test_term_profile_of_skills_equals_skill_profile(spark, data_root):
    from jobsignal.operators import demand as ops
    from jobsignal.plans import inputs
    extracted = inputs.extracted(spark, f"{data_root}/sf0.01", keep=())
    terms = ops.term_salary_profile(extracted, families=("skills",)).drop("family")
    skills = ops.skill_salary_profile(extracted).withColumnRenamed("skill", "term")
    assert sorted(terms.collect()) == sorted(skills.select(*terms.columns).collect())
