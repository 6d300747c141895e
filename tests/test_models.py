"""Learned reports: their quality on held-back periods, and exact trends."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens import jobs


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    return sample_dir.replace("sf0.001", "sf0.01")


def test_churn_scores_rank_customers(spark, larger_dir):
    scored = jobs.churn_propensity(spark, larger_dir).withColumn("label", F.col("churned").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(scored) >= 0.65


def test_a_fifth_of_customers_hold_half_of_later_revenue(spark, larger_dir):
    rows = sorted(jobs.customer_value_forecast(spark, larger_dir).collect(), key=lambda r: (-r.predicted_revenue, r.user_id))
    top = rows[:-(-len(rows) // 5)]
    assert sum(r.actual_revenue for r in top) >= 0.5 * sum(r.actual_revenue for r in rows)
    assert all(r.predicted_revenue >= 0 for r in rows)


def test_clusters_are_numbered_by_spending(spark, sample_dir):
    means = jobs.rfm_customer_clusters(spark, sample_dir).groupBy("cluster").agg(F.avg("monetary").alias("m")).collect()
    by_cluster = [r.m for r in sorted(means)]
    assert len(by_cluster) == 5 and by_cluster == sorted(by_cluster, reverse=True)


@pytest.mark.parametrize("job", [jobs.churn_propensity, jobs.rfm_customer_clusters, jobs.customer_value_forecast, jobs.monthly_revenue_forecast],
                         ids=lambda job: job.__name__)
def test_without_lines_there_is_nothing_to_learn(spark, sample_dir, tmp_path, job):
    spark.read.parquet(f"{sample_dir}/purchase_lines.parquet").limit(0).write.parquet(f"{tmp_path}/purchase_lines.parquet")
    empty = job(spark, str(tmp_path))
    assert empty.count() == 0 and empty.dtypes == job(spark, sample_dir).dtypes
