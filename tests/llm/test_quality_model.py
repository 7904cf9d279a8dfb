import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from starmart.llm.jobs import quality_scores, read_table
from starmart.llm.quality_model import fit_discriminant, score_quality
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_recall_is_high_for_both_classes(spark, large):
    held_out = (
        quality_scores(spark, large)
        .where("held_out")
        .join(read_table(spark, large, "labels"), "doc_id")
    )
    recalls = (
        held_out.groupBy("quality").agg(avg(expr("int(predicted = quality)"))).collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, medium, tmp_path):
    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    read_table(spark, medium, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, medium).collect()
    )


def test_scores_match_gaussian_posterior_and_separate_concentric_classes(spark):
    rng = np.random.default_rng(0)
    inner = rng.normal(size=(400, 2)) @ [[1, 0.8], [0, 0.5]]
    outer = rng.normal(scale=15, size=(200, 2))
    points = np.vstack([inner, outer])
    labels = [1] * 400 + [0] * 200
    examples = spark.createDataFrame(
        pa.table({"features": points.tolist(), "label": labels})
    )
    model = fit_discriminant(examples, ["x", "y"], pooling=0.01, shrinkage=0.02)
    scores = np.array(
        [row[0] for row in examples.select(model.probability("features")).collect()]
    )

    pooled = (400 * np.cov(inner.T, bias=True) + 200 * np.cov(outer.T, bias=True)) / 600
    densities = []
    for class_points in (inner, outer):
        covariance = 0.98 * (
            0.99 * np.cov(class_points.T, bias=True) + 0.01 * pooled
        ) + np.diag(0.02 * np.diag(pooled) + 1e-6)
        centered = points - class_points.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        densities.append(
            (len(class_points) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[0] / sum(densities), abs=1e-9)
    assert ((scores > 0.5) == labels).mean() > 0.95


def test_edge_case_rows_and_labels_yield_one_score_per_row_based_only_on_text(
    spark, odd_docs
):
    labels = spark.createDataFrame(
        [(6, 1), (6, 1), (8, 1), (11, 0), (4, None), (None, 0), (99, 0), (5, 7)],
        LABELS_SCHEMA,
    )
    scored = score_quality(odd_docs, labels).collect()
    scores = dict(scored)
    assert len(scored) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[6] == scores[7] > scores[11]


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(4, 1), (8, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, odd_docs, no_docs, labels, share
):
    scored = score_quality(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_same_rows(scored.select("score").distinct(), [(share,)])
    assert (
        score_quality(no_docs, spark.createDataFrame(labels, LABELS_SCHEMA)).count()
        == 0
    )
