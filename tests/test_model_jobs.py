"""What must hold for the results of every job that trains or applies a model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelcraft.operators.metrics import exact_auc
from labelcraft.operators.splits import is_train
from labelcraft.plans import credit, credit_review, headlines
from labelcraft.session import LAST_REPORTS


def auc(rows) -> float:
    return exact_auc(rows, [], "label", "probability").first()["auc"]


def check_scores(rows, floor: float) -> None:
    assert rows.where("probability is null or probability < 0 or probability > 1").count() == 0
    assert rows.where("prediction <> cast(probability > 0.5 as double)").count() == 0
    assert auc(rows) >= floor


def test_credit_forest_scores_only_held_out_rows(spark, sf001):
    scored = credit.credit_risk_forest(spark, sf001)
    check_scores(scored, 0.7)
    assert scored.where(is_train("application_id")).count() == 0
    assert LAST_REPORTS["credit_risk_forest"]["held_out_auc"] == pytest.approx(auc(scored))


def test_stored_forest_scores_every_complete_application(spark, sf001):
    scored = credit.credit_batch_score(spark, sf001)
    complete = credit.applications(spark, sf001).dropna(subset=credit.FEATURES)
    assert scored.count() == complete.count() == scored.select("application_id").distinct().count()


def test_importance_and_reasons_name_the_balance_first(spark, sf001):
    rows = credit_review.credit_feature_importance(spark, sf001).orderBy("importance_rank").collect()
    assert [r["importance_rank"] for r in rows] == list(range(1, 21)) and rows[0]["feature"] == "balance"
    assert len({r["base_auc"] for r in rows}) == 1 and rows[0]["base_auc"] >= 0.7
    told = credit_review.credit_refusal_reasons(spark, sf001)
    assert told.where("prediction = 1 and size(reasons) > 0 or size(reasons) > 4 or size(reasons) <> size(gains)").count() == 0
    assert told.where("exists(gains, g -> g <= 0)").count() == 0
    first = told.where("size(reasons) > 0").groupBy(F.col("reasons")[0].alias("first")).count().orderBy(F.desc("count")).first()
    assert first["first"] == "balance"


def test_tuned_and_boosted_models(spark, sf0001):
    tuned = credit.credit_risk_forest_tuned(spark, sf0001)
    assert tuned.select("max_bins", "max_depth", "impurity").distinct().count() == 1
    assert len(LAST_REPORTS["credit_risk_forest_tuned"]["candidates"]) == 18
    boosted = credit.credit_risk_boosted(spark, sf0001, iterations=10)
    for scored in (tuned, boosted):
        check_scores(scored, 0.6)
    assert tuned.select("application_id").exceptAll(boosted.select("application_id")).count() == 0


def test_reloaded_and_staged_models_score_alike(spark, sf0001):
    assert credit.model_store_roundtrip(spark, sf0001).where("probability_before <> probability_after").count() == 0
    assert credit.stage_parity_check(spark, sf0001).where("abs(probability_chained - probability_stages) > 1e-12").count() == 0


def test_sarcasm_model_beats_chance_on_unseen_headlines(spark, sf001, monkeypatch):
    monkeypatch.setattr(headlines, "N_TRAIN", 4000)
    summary = {r["split"]: r for r in headlines.sarcasm_detection(spark, sf001).collect()}
    assert summary["train"]["rows"] == 4000 and summary["validation"]["accuracy"] >= 0.6
    scored = headlines.text_classifier_scores(spark, sf001)
    assert scored.count() == summary["validation"]["rows"] > 500
    check_scores(scored, 0.6)
