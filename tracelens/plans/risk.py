"""A learned eviction-risk score for tasks (older trace).

A *run* starts at a schedule event and ends at the task's next terminal
event (evict, fail, finish, kill or lost); runs still open at the end of the
log have no outcome and only get scored.  A logistic regression on the run's
scheduling class, priority and requests learns the chance that a run ends in
eviction; every task is then scored from its latest known class, priority and
requests.

Runs with identical features and outcome are first grouped into one weighted
row (a partial aggregation); the weighted likelihood, which MLlib normalises
by the total weight, is the same as over the individual runs, so the model is
unchanged while every training iteration reads only the distinct feature
combinations.  The fit is MLlib's distributed logistic regression.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.sequence import with_neighbor

SCHEDULE, EVICT = 1, 2
TERMINAL = (2, 3, 4, 5, 6)
TASK = ["job_id", "task_index"]
N_CLASSES, N_PRIORITIES = 4, 12
MAX_ITERATIONS = 200


def _features(df: DataFrame) -> DataFrame:
    """Encode class and priority as categories and requests as numbers.

    A missing value has a slot of its own, and so have values outside the documented range.
    """
    def slot(column: str, size: int):
        value = F.col(column)
        return F.when(value.isNull(), size).when(value.between(0, size - 1), value).otherwise(size + 1).cast("double")

    return df.withColumns({
        "class_idx": slot("scheduling_class", N_CLASSES),
        "priority_idx": slot("priority", N_PRIORITIES),
        "cpu_x": F.coalesce(F.col("cpu_request"), F.lit(0.0)),
        "memory_x": F.coalesce(F.col("memory_request"), F.lit(0.0)),
        "request_missing": (F.col("cpu_request").isNull() | F.col("memory_request").isNull()).cast("double"),
    })


def task_runs(task_events: DataFrame) -> DataFrame:
    """One row per schedule event with its run's outcome: evicted 1.0, other end 0.0, open NULL."""
    ev = (task_events.filter(F.col("event_type").isin(SCHEDULE, *TERMINAL))
          .select(*TASK, "time", "event_type", "scheduling_class", "priority", "cpu_request",
                  "memory_request"))
    nxt = with_neighbor(ev, TASK, ["time", "event_type"], {"end_type": "event_type"})
    runs = nxt.filter(F.col("event_type") == SCHEDULE)
    label = (F.when(F.col("end_type") == EVICT, 1.0)
             .when(F.col("end_type").isin(*TERMINAL), 0.0))
    return runs.withColumn("evicted", label).drop("end_type")


def _model_stages(reg_param: float) -> Pipeline:
    # categories are fixed (four classes, twelve priorities, two slots each for
    # missing and other values), so the one-hot columns are plain expressions and no pass
    # over the data is spent learning them
    assembler = VectorAssembler(inputCols=[*ONE_HOT, "cpu_x", "memory_x", "request_missing"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="evicted", weightCol="weight", maxIter=MAX_ITERATIONS, tol=1e-6,
                            regParam=reg_param, elasticNetParam=0.0, family="binomial")
    return Pipeline(stages=[assembler, lr])


ONE_HOT = ([f"class_{i}" for i in range(N_CLASSES + 2)]
           + [f"priority_{i}" for i in range(N_PRIORITIES + 2)])


def _one_hot(df: DataFrame) -> DataFrame:
    return df.withColumns({
        **{f"class_{i}": (F.col("class_idx") == i).cast("double") for i in range(N_CLASSES + 2)},
        **{f"priority_{i}": (F.col("priority_idx") == i).cast("double") for i in range(N_PRIORITIES + 2)}})


FEATURES = ["class_idx", "priority_idx", "cpu_x", "memory_x", "request_missing"]


def fit_eviction_model(task_events: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit the eviction model on all completed runs, grouped by identical features and outcome.

    Warns if the fit has not converged after ``MAX_ITERATIONS``.
    """
    runs = _features(task_runs(task_events).filter(F.col("evicted").isNotNull()))
    grouped = runs.groupBy(*FEATURES, "evicted").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    model = _model_stages(reg_param).fit(_one_hot(grouped))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(f"the eviction model did not converge in {MAX_ITERATIONS} iterations", stacklevel=2)
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``eviction_risk``, the modelled chance that a run with these features is evicted."""
    scored = model.transform(_one_hot(_features(rows)))
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("eviction_risk"))


def latest_task_profile(task_events: DataFrame) -> DataFrame:
    """Each task's latest known class, priority and requests (from its last event carrying each)."""
    order = F.struct("time", "event_type")

    def last_known(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)

    return task_events.groupBy(*TASK).agg(last_known("scheduling_class"), last_known("priority"),
                                          last_known("cpu_request"), last_known("memory_request"))

