"""Customer models: segments are nearest-centre assignments; propensity beats chance."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tillsight.operators import models
from tillsight.sources import tables


@pytest.fixture(scope="module")
def purchases(spark):
    return tables.purchases(spark, data_dir("sf0.01"))


def test_every_customer_gets_one_segment(spark, purchases):
    seg = models.customer_segments(purchases, k=4)
    n_customers = purchases.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert seg.count() == n_customers == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_segments_are_nearest_centres(spark, purchases):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F
    feats = models.customer_features(purchases)
    logged = feats.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0)))
                                for c in models.SEGMENT_FEATURES})
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    model = Pipeline(stages=models._assembled([f"log_{c}" for c in models.SEGMENT_FEATURES])
                     + [KMeans(k=4, seed=7, predictionCol="segment")]).fit(logged)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(logged).select("segment", vector_to_array("features").alias("x"))
    for r in scored.collect():
        dists = [sum((a - b) ** 2 for a, b in zip(r["x"], c)) for c in centres]
        assert dists[r["segment"]] == pytest.approx(min(dists))


def test_propensity_held_out_auc(spark, purchases):
    scored = models.subscription_propensity(purchases)
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert {r[0] for r in scored.select("split").distinct().collect()} == {"train", "test"}
    assert models.held_out_auc(scored) > 0.55
