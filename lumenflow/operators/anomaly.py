"""Per-device multi-sensor anomaly model: mean vector and covariance of (temperature, humidity,
voltage) per device, and the Mahalanobis distance of new readings from their device's normal.

Fitting is one ``groupBy`` of algebraic aggregates (partial aggregation, so a busy device is
summarised in every task); the 3 x 3 inverse is closed-form column arithmetic. Scoring is a join of
readings with the one-row-per-device model and works the same on a stream (stream-static join).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["temperature", "humidity", "voltage"]
# Squared distance above which a reading is flagged: the 99.9% point of a chi-square with 3 degrees
# of freedom, i.e. the tail a Gaussian reading reaches once in a thousand.
CHI2_3DOF_999 = 16.266


def fit_device_model(rd: DataFrame, min_readings: int = 10, rel_ridge: float = 1e-3,
                     abs_ridge: float = 1e-6) -> DataFrame:
    """One row per device with at least ``min_readings`` complete readings: means and the entries
    of the inverse of the (ridge-regularised) covariance matrix."""
    complete = rd.filter(F.greatest(*[F.col(f).isNull() for f in FEATURES]) == F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n_train")]
    aggs += [F.avg(f).alias(f"mean_{f}") for f in FEATURES]
    aggs += [F.var_pop(f).alias(f"var_{f}") for f in FEATURES]
    aggs += [F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in combinations(FEATURES, 2)]
    stats = complete.groupBy("device_id").agg(*aggs).filter(F.col("n_train") >= min_readings)

    t, h, v = FEATURES
    a, d, f = [F.col(f"var_{x}") * (1 + rel_ridge) + abs_ridge for x in FEATURES]
    b, c, e = F.col(f"cov_{t}_{h}"), F.col(f"cov_{t}_{v}"), F.col(f"cov_{h}_{v}")
    det = a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d)
    inverse = {
        "i_tt": (d * f - e * e) / det, "i_th": (c * e - b * f) / det, "i_tv": (b * e - c * d) / det,
        "i_hh": (a * f - c * c) / det, "i_hv": (b * c - a * e) / det, "i_vv": (a * d - b * b) / det,
    }
    return stats.select("device_id", "n_train", *[F.col(f"mean_{x}") for x in FEATURES],
                        *[expr.alias(name) for name, expr in inverse.items()])


def score_readings(rd: DataFrame, model: DataFrame, threshold: float = CHI2_3DOF_999) -> DataFrame:
    """Add ``score`` (Mahalanobis distance) and ``is_anomaly`` to readings; readings of devices
    without a model, or with a missing field, keep NULL scores. The model has one row per device;
    Spark broadcasts it when its stored size is under the broadcast threshold and otherwise joins by
    device (a stream-static join on a stream)."""
    joined = rd.join(model, "device_id", "left")
    x = {k: F.col(f) - F.col(f"mean_{f}") for k, f in zip("thv", FEATURES)}
    d2 = (F.col("i_tt") * x["t"] * x["t"] + F.col("i_hh") * x["h"] * x["h"] + F.col("i_vv") * x["v"] * x["v"]
          + 2 * (F.col("i_th") * x["t"] * x["h"] + F.col("i_tv") * x["t"] * x["v"] + F.col("i_hv") * x["h"] * x["v"]))
    d2 = F.greatest(d2, F.lit(0.0))
    return joined.select(*rd.columns, F.sqrt(d2).alias("score"), (d2 > threshold).alias("is_anomaly"))
