"""Learning rule weights and retraining a model from labelled scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rules import RULE_NAMES

# Seven 0/1 rule signals give at most 2**7 distinct feature vectors.
MAX_PATTERNS = 1 << len(RULE_NAMES)


def signal_patterns(signals: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows grouped by their rule-signal vector, with positive/negative counts.

    The fit below only needs these (at most 128) rows, so the whole table is
    reduced by one partial-aggregating ``groupBy`` on the cluster.
    """
    return signals.groupBy(*RULE_NAMES).agg(
        F.count_if(F.col(label)).alias("pos"),
        F.count_if(~F.coalesce(F.col(label), F.lit(False))).alias("neg"),
    )


def fit_logistic(x: np.ndarray, pos: np.ndarray, neg: np.ndarray, l2: float = 1.0,
                 iterations: int = 100, tol: float = 1e-12) -> tuple[float, np.ndarray]:
    """Newton's method for weighted logistic loss with an L2 penalty on weights.

    Minimises sum(pos*log(1+exp(-z)) + neg*log(1+exp(z))) + l2/2*|w|^2 with
    z = b + x.w; the intercept is not penalised.
    """
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x.astype(float)])
    theta = np.zeros(d + 1)
    reg = np.full(d + 1, l2)
    reg[0] = 0.0
    for _ in range(iterations):
        z = a @ theta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = a.T @ (neg * p - pos * (1.0 - p)) + reg * theta
        h = (pos + neg) * p * (1.0 - p)
        hess = a.T @ (a * h[:, None]) + np.diag(reg) + 1e-12 * np.eye(d + 1)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < tol:
            break
    return float(theta[0]), theta[1:]


def fit_rule_weights(spark: SparkSession, signals: DataFrame, l2: float = 1.0) -> DataFrame:
    """Fit an intercept and one weight per rule signal against the labels."""
    patterns = signal_patterns(signals).limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError("rule signals must be 0/1")
    if patterns:
        x = np.array([[r[n] for n in RULE_NAMES] for r in patterns], dtype=float)
        pos = np.array([r["pos"] for r in patterns], dtype=float)
        neg = np.array([r["neg"] for r in patterns], dtype=float)
        b, w = fit_logistic(x, pos, neg, l2)
    else:
        b, w = 0.0, np.zeros(len(RULE_NAMES))
    rows = [("intercept", b)] + [(n, float(v)) for n, v in zip(RULE_NAMES, w)]
    return spark.createDataFrame(rows, "rule string, weight double")


def retrain_fraud_model(spark: SparkSession, scored: DataFrame, max_iter: int = 50) -> DataFrame:
    """Retrain a logistic model on the current scores and their fraud labels.

    One row per transaction (its latest written score) is featurised from
    the rule reasons it carries, its amount, its amount relative to the
    account's average and its history length; MLlib fits a regularised
    logistic regression across the cluster. Every fifth account, by a hash, takes no part in
    training. Output: one row per model term (coefficients, intercept) plus the AUC on those accounts.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    from .scores_table import merge_scores_table
    from .reports import reason_code

    latest = merge_scores_table(scored)
    codes = F.transform("fraud_reasons", reason_code)
    reason_codes = ("HIGH_AMOUNT", "SPEND_DEVIATION", "HIGH_RISK_COUNTRY", "GEO_VELOCITY",
                    "CROSS_BORDER_RISK", "VELOCITY", "CARD_TESTING")
    feats = latest.select(
        *[F.array_contains(codes, c).cast("double").alias(c.lower()) for c in reason_codes],
        F.log1p(F.col("amount")).alias("log_amount"),
        F.log1p(F.try_divide(F.col("amount"), F.col("avg_amount_lifetime"))).alias("log_amount_ratio"),
        F.log1p(F.col("txn_count_lifetime").cast("double")).alias("log_history"),
        F.col("is_fraud").cast("double").alias("label"),
        (F.pmod(F.xxhash64("account_id"), F.lit(5)) == 0).alias("held_out"),
    ).na.fill(0.0)
    names = [c for c in feats.columns if c not in ("label", "held_out")]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    model = LogisticRegression(maxIter=max_iter, regParam=0.01, elasticNetParam=0.0).fit(data.where("not held_out"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(data.where("held_out")))
    rows = [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    rows += [("intercept", float(model.intercept)), ("held_out_auc", float(auc))]
    return spark.createDataFrame(rows, "term string, value double")
