"""Learned models reach their quality bar on held-out rows."""

from pyspark.sql import functions as F

from trialscope import jobs


def test_study_type_holdout_accuracy(spark, sf001):
    result = jobs.study_type_holdout_accuracy(spark, sf001).first()
    assert result.n > 0
    assert result.accuracy >= 0.95


def test_imputed_rows_are_the_untyped_trials(spark, sf001):
    imputed = jobs.impute_study_type(spark, sf001)
    untyped = jobs.trials(spark, sf001).where(F.col("study_type").isNull() | (F.col("study_type") == ""))
    assert sorted((r.file_name, r.line_no) for r in imputed.collect()) == \
        sorted((r.file_name, r.line_no) for r in untyped.collect())
    assert {r.predicted_type for r in imputed.collect()} <= {"INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS"}


def test_company_classifier_flags_variants_of_listed_names(spark, sf001):
    from trialscope.plans.current import fold_name
    scored = jobs.classify_pharma_sponsor(spark, sf001).withColumn("folded", fold_name(F.col("sponsor")))
    parents = jobs.parents(spark, sf001).select(fold_name(F.col("parent_company")).alias("folded")).distinct()
    variants = scored.where(~F.col("listed")).join(parents, "folded", "left_semi").collect()
    listed = scored.where(F.col("listed")).collect()
    assert listed and variants
    assert sum(r.company_probability >= 0.5 for r in listed) >= 0.9 * len(listed)
    assert sum(r.flagged for r in variants) >= 0.8 * len(variants)


def test_saved_type_model_scores_like_a_fresh_one(spark, sf001, scratch):
    from trialscope.plans.learning import impute_study_type
    trials = jobs.trials(spark, sf001)
    folder = f"{scratch}/type_model"
    first = sorted(tuple(r) for r in impute_study_type(trials, folder).collect())
    again = sorted(tuple(r) for r in impute_study_type(trials, folder).collect())
    fresh = sorted(tuple(r) for r in impute_study_type(trials).collect())
    assert first == again == fresh
