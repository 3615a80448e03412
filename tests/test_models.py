"""Learned models beat simple baselines on held-out races."""

from pyspark.sql import functions as F

from pitlane.plans import models
from tests.helpers import data_dir


def test_finish_model_beats_mean_on_held_out_races(spark):
    scored = models.finish_position_model_job(spark, data_dir("sf0.01")).cache()
    assert {r.split for r in scored.select("split").distinct().collect()} == {"train", "test"}
    mean = scored.where("split = 'train'").agg(F.avg("position_order")).first()[0]
    test = scored.where("split = 'test'")
    model_mae, base_mae = test.agg(
        F.avg(F.abs(F.col("predicted_order") - F.col("position_order"))),
        F.avg(F.abs(F.lit(mean) - F.col("position_order"))),
    ).first()
    assert model_mae < base_mae


def test_dnf_model_ranks_held_out_entries(spark):
    scored = models.dnf_risk_model_job(spark, data_dir("sf0.01"))
    test = scored.where("split = 'test'").select("risk", "not_classified").collect()
    pos = [r.risk for r in test if r.not_classified == 1]
    neg = [r.risk for r in test if r.not_classified == 0]
    assert pos and neg
    # Area under the ROC curve by pair counting, made from held-out rows only.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.55
    assert all(0.0 <= r.risk <= 1.0 for r in test)
