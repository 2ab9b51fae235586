"""The anomaly model flags held-out readings that leave a device's normal behaviour."""

import numpy as np

from lumenflow.operators.anomaly import fit_device_model, score_readings


def test_held_out_anomalies_are_found(spark):
    rng = np.random.default_rng(0)
    rows, labels = [], {}
    msg = 0
    # made-up devices with correlated temperature and humidity
    for d, (t0, h0, v0) in {"d1": (20.0, 60.0, 5.0), "d2": (30.0, 45.0, 4.8), "hot": (25.0, 70.0, 5.2)}.items():
        n = 3000 if d == "hot" else 600
        t = rng.normal(t0, 1.0, n)
        h = h0 - 2.0 * (t - t0) + rng.normal(0, 0.5, n)
        v = rng.normal(v0, 0.02, n)
        for i in range(n):
            msg += 1
            rows.append((msg, d, float(t[i]), float(h[i]), float(v[i]), i < n * 0.7))
    train = [r[:5] for r in rows if r[5]]
    test = [list(r[:5]) for r in rows if not r[5]]
    for r in test[::25]:
        r[3] += 8.0  # humidity that breaks the device's usual relation to temperature
        labels[r[0]] = True
    schema = "msg_id long, device_id string, temperature double, humidity double, voltage double"
    model = fit_device_model(spark.createDataFrame(train, schema))
    scored = score_readings(spark.createDataFrame([tuple(r) for r in test], schema), model).collect()
    flagged = {r.msg_id for r in scored if r.is_anomaly}
    recall = len(flagged & set(labels)) / len(labels)
    precision = len(flagged & set(labels)) / max(len(flagged), 1)
    assert recall >= 0.95 and precision >= 0.8
    assert all(r.score is not None for r in scored)
