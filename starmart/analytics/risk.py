"""Predict the probability that an order is cancelled or rejected."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, when

from starmart.operators.combine import union_all
from starmart.operators.conform import inline_rows
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore
from starmart.warehouse.build import Source, WarehouseBuild
from starmart.warehouse.settings import CANCELLED, REJECTED, SHIPPED

RISK_MODEL = TableSpec.of("order_risk_model", "feature string, weight double")

# A total that overflows the warehouse's decimal type is a data entry error and is treated as missing.
_TOTAL = "try_cast(total_due as decimal(10,2))"
# All features have low cardinality, so any number of orders aggregates to a few hundred weighted rows.
_FEATURES = {
    "online": "double(is_online is true)",
    "has_rate": "double(rate_id is not null)",
    "has_seller": "double(seller_id is not null)",
    "has_total": f"double({_TOTAL} is not null)",
    "log_total": f"rint(4 * log1p(greatest({_TOTAL}, 0))) / 4",
}
_INTERCEPT = "intercept"
_RIDGE = 1e-4
# Clip the log-odds so that the sigmoid never rounds to exactly 1.
_LOG_ODDS_LIMIT = 30


def _with_features(headers: DataFrame) -> DataFrame:
    status = col("status")
    failed = when(status.isin(REJECTED, SHIPPED, CANCELLED), status != SHIPPED)
    return headers.withColumns(
        {"failed": failed, **{name: expr(sql) for name, sql in _FEATURES.items()}}
    )


def fit_risk_model(headers: DataFrame) -> DataFrame:
    """Fit a logistic regression on closed orders and return its weights, scanning `headers` only once."""
    spark = headers.sparkSession
    features = list(_FEATURES)
    counts = (
        _with_features(headers)
        .where("failed is not null")
        .groupBy(*features, "failed")
        .count()
    )
    # A pseudo-count of 0.5 per class keeps the weights finite when the data has only one class or is empty.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "id = 1 as failed", "0.5D as count"
    )
    examples = (
        union_all([counts, prior])
        .fillna(0.0)
        .withColumn("label", col("failed").cast("double"))
    )
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(weightCol="count", regParam=_RIDGE).fit(vectors)
    weights = {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients, strict=True)),
    }
    return inline_rows(
        spark,
        RISK_MODEL,
        [{"feature": k, "weight": float(v)} for k, v in weights.items()],
    )


def score_orders(headers: DataFrame, model: DataFrame) -> DataFrame:
    """Score orders with a fitted model, returning `order_id`, `failed` (null for open orders) and `risk`."""
    weights = dict(model.collect())
    log_odds = sum(
        (col(name) * weights[name] for name in _FEATURES), lit(weights[_INTERCEPT])
    )
    clipped = least(greatest(log_odds, lit(-_LOG_ODDS_LIMIT)), lit(_LOG_ODDS_LIMIT))
    return _with_features(headers).select(
        "order_id", "failed", (1 / (1 + exp(-clipped))).alias("risk")
    )


def order_failure_risk(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    score_from: date = date(2014, 1, 1),
) -> DataFrame:
    """Train on orders dated before `score_from`, store the model, and score orders from that date onwards."""
    headers = WarehouseBuild.of(spark, source).extracts.read("order_header")
    is_recent = col("order_date") >= score_from
    model = TableStore(spark, location).replace(
        RISK_MODEL, fit_risk_model(headers.where(~is_recent))
    )
    return score_orders(headers.where(is_recent), model)
