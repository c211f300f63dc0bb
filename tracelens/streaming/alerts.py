"""Alerts for submitted tasks that nothing happens to, over the arriving event stream.

Tasks are watched in groups, since a call for every single task would cost far
more than its few events.  Each group keeps its tasks' open submissions in the
stream's state, with a timer at the earliest deadline.  Timers run on event
time: they fire once an event at or past the deadline has arrived, from
whatever task.

Events may come in any order and however late, and none is dropped.  An alert
that a late event contradicts is withdrawn, so once the same events have
arrived the alerts are the same, in whatever order and batches they came.  The
alert log only grows, and a restarted stream neither repeats nor loses a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracelens.functions.codes import EVENT_2011
from tracelens.streaming.queries import AFTER_TRACE, HOUR_US

ALERT_LOG = "job_id bigint, task_index int, submitted_at bigint, alert_at bigint, raised boolean"
#: Groups that tasks are dealt to by a hash.  A stream keeps the number it was started with.
TASK_GROUPS = 1024

TASK, SUBMISSION, PERIOD = ["job_id", "task_index"], ["job_id", "task_index", "time"], ["job_id", "task_index", "period"]
#: Stands for a missing id inside the groups, whose tables hold integers only.
NO_ID = -(1 << 31)

#: Per group: submissions waiting, submissions with an alert, and the first and last other event of each
#: task and period, each as the 64-bit integers of a table's rows.
GROUP_STATE = "waiting binary, raised binary, reactions binary"


def _stored(table: pd.DataFrame) -> bytes:
    return table.to_numpy(np.int64).tobytes()


def _restored(stored: bytes, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(stored, np.int64).reshape(-1, len(columns)), columns=columns)


def followed(submissions: pd.DataFrame, reactions: pd.DataFrame, wait: int) -> np.ndarray:
    """Whether each submission has another event of its task within ``wait``.

    ``reactions`` holds the first and last such event of each task and period
    as long as the wait, which is enough to tell.
    """
    asked = submissions.assign(period=submissions["time"] // wait)
    same = asked.merge(reactions, "left", PERIOD)
    after = asked.assign(period=asked["period"] + 1).merge(reactions, "left", PERIOD)
    return ((same["last"] >= same["time"]) | (after["first"] < after["time"] + wait)).to_numpy(bool)


def stuck_task_stream(task_events: DataFrame, wait: int = HOUR_US) -> DataFrame:
    """A log of alerts raised and withdrawn for submissions without any other event for ``wait`` microseconds."""

    def watch(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else (b"", b"", b"")
        waiting, raised = (_restored(s, SUBMISSION) for s in stored[:2])
        reactions = _restored(stored[2], [*PERIOD, "first", "last"])
        for events in batches:
            submitted = events["submitted"].to_numpy(bool)
            waiting = pd.concat([waiting, events.loc[submitted, SUBMISSION]])
            others = events.loc[~submitted, SUBMISSION]
            others = others.assign(period=others["time"] // wait, first=others["time"], last=others["time"])
            reactions = (pd.concat([reactions, others.drop(columns="time")]).groupby(PERIOD, as_index=False)
                         .agg({"first": "min", "last": "max"}))
        latest = state.getCurrentWatermarkMs() - 1
        # An alert that stands is not raised again.
        known = pd.concat([raised.assign(alerted=True), waiting.assign(alerted=False)]).drop_duplicates(SUBMISSION)
        answered, alerted = followed(known, reactions, wait), known["alerted"].to_numpy(bool)
        due = ~alerted & ~answered & (known["time"].to_numpy() + wait <= latest)
        withdrawn = alerted & answered
        waiting, raised = known[~alerted & ~answered & ~due], known[alerted & ~answered | due]

        state.update((_stored(waiting[SUBMISSION]), _stored(raised[SUBMISSION]), _stored(reactions)))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["time"].min()) + wait)
        lines = known[due | withdrawn].rename(columns={"time": "submitted_at"})
        yield lines[[*TASK, "submitted_at"]].assign(alert_at=lines["submitted_at"] + wait, raised=due[due | withdrawn])

    # The clock moves by events of its own, which go no further: the task's events carry no event time,
    # so none of them can be late.  One microsecond of the trace is a millisecond of the clock, its
    # smallest step, and a timer fires when the clock is past it, hence the one added.
    tick = F.explode(F.array(F.lit(None).cast("timestamp"), F.timestamp_millis(F.col("time") + 1)))
    events = (task_events.where((F.col("time") > 0) & (F.col("time") != AFTER_TRACE))
              .select(F.pmod(F.hash(*TASK), F.lit(TASK_GROUPS)).alias("task_group"), *[F.coalesce(c, F.lit(NO_ID)).alias(c) for c in TASK], "time", (F.col("event_type") == EVENT_2011["SUBMIT"]).alias("submitted"),
                      tick.alias("clock"))
              .withWatermark("clock", "0 seconds").where("clock is null and submitted is not null"))
    log = events.groupBy("task_group").applyInPandasWithState(
        watch, ALERT_LOG, GROUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return log.withColumns({c: F.nullif(F.col(c), F.lit(NO_ID)) for c in TASK})


def standing_alerts(log: DataFrame) -> DataFrame:
    """The alerts of a log that have not been withdrawn."""
    alert = ["job_id", "task_index", "submitted_at", "alert_at"]
    return log.groupBy(*alert).agg(F.bool_and("raised").alias("raised")).where("raised").select(*alert)


# Once all events have arrived, the alerts equal this statement.
STUCK_TASK_ALERTS_SQL = """
WITH events AS (SELECT * FROM task_events WHERE time NOT IN (0, 9223372036854775807)),
submissions AS (SELECT DISTINCT job_id, task_index, time FROM events WHERE event_type = 0)
SELECT job_id, task_index, time AS submitted_at, time + 3600000000 AS alert_at FROM submissions s
WHERE time + 3600000000 <= (SELECT max(time) FROM events) AND NOT EXISTS (
  SELECT 1 FROM events e WHERE e.job_id = s.job_id AND e.task_index = s.task_index AND e.event_type <> 0
    AND e.time >= s.time AND e.time < s.time + 3600000000)
"""
