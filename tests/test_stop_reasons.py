"""Stop-reason classification: batched scoring of distinct texts with a supplied model."""

import numpy as np

from evidentia.plans.stop_reasons import UNCATEGORISED, classify_texts


def test_threshold_and_fallback(spark):
    # made-up stop reasons for the test
    df = spark.createDataFrame(
        [("r1", "low enrollment"), ("r2", "low enrollment"), ("r3", "sponsor decision"), ("r4", None), ("r5", "weather")],
        "id string, why string",
    )

    def factory():
        def predict(texts):
            return np.array([[3.0 if "enrol" in t else -3.0, 0.0 if "sponsor" in t else -3.0] for t in texts])

        return predict

    got = {r.id: r.categories for r in classify_texts(df, "why", factory, ["Enrollment", "Business"], 0.3, batch_size=2).collect()}
    assert got["r1"] == ["Enrollment"] and got["r2"] == ["Enrollment"]
    assert got["r3"] == ["Business"]
    assert got["r4"] is None
    assert got["r5"] == [UNCATEGORISED]


def test_texts_made_by_exploding_rows_are_not_broadcast(spark):
    df = spark.range(1).selectExpr("explode(sequence(1, 20000)) AS n").selectExpr("concat('reason ', n) AS why")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "100k")
    try:
        got = classify_texts(df, "why", lambda: lambda texts: np.ones((len(texts), 1)), ["Any"]).where("categories = array('Any')").count()
    finally:
        spark.conf.unset(limit)
    assert got == 20_000
