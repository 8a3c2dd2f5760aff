"""Training of the stop-reason classifier on a few made-up texts."""

from evidentia.plans.stop_reason_training import train_stop_reasons
from evidentia.session import work_path

LABELS = ["Money", "People"]


def sample(spark, flip=None):
    # made-up stop reasons
    rows = [(f"study {i}: out of funds", ["Money"]) for i in range(30)] + [(f"study {i}: too few patients", ["People"]) for i in range(30)]
    rows += [(f"study {i}: sunny weather", []) for i in range(30)] + [(None, ["Money"]), ("", None)]
    return spark.createDataFrame([(t, ["People"] if t and t == flip else c) for t, c in rows], "text string, categories array<string>")


def test_model_figures_and_report_texts(spark):
    reports = spark.createDataFrame([("OUT OF FUNDS",), ("out of funds",), ("too few patients",), ("sunny weather",), (None,)], "whyStopped string")
    path = work_path(spark, "stop-reason-test")
    judged = train_stop_reasons(spark, sample(spark), reports, LABELS, path)
    assert judged.count() == 92
    for r in judged.where("text != ''").collect():
        assert r.predicted == (r.categories or ["Uncategorised"])
    assert {(r.category, r.texts, r.precision, r.recall) for r in spark.read.parquet(f"{path}/quality").where("category = 'People'").collect()} == {("People", 30, 1.0, 1.0)}
    given = {r.whyStopped: r.categories for r in spark.read.parquet(f"{path}/stop_reasons").collect()}
    assert given == {"OUT OF FUNDS": ["Money"], "out of funds": ["Money"], "too few patients": ["People"], "sunny weather": ["Uncategorised"]}


def test_own_label_has_no_influence(spark):
    text = "study 3: out of funds"
    reports = spark.createDataFrame([], "whyStopped string")
    judged = train_stop_reasons(spark, sample(spark, flip=text), reports, LABELS, work_path(spark, "stop-reason-test"))
    assert judged.where(judged.text == text).first().predicted == ["Money"]
