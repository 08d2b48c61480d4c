"""Models against held-out rows: do the scores separate, and are they of the right size?"""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplytics.plans import jobs
from shoplytics.sources import load_tables


def test_propensity_separates_buyers_and_is_calibrated(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    buyers = load_tables(spark, folder).orders.select("website_session_id", F.lit(1.0).alias("label")).distinct()
    scored = jobs.conversion_propensity_model(spark, folder).join(buyers, "website_session_id", "left").fillna(0.0, ["label"]).cache()
    assert BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored) >= 0.58
    mean, rate = scored.agg(F.avg("probability"), F.avg("label")).first()
    assert mean == pytest.approx(rate, rel=0.2)
