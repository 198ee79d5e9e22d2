"""Delivery confirmations against keyed stream state, in which Spark holds what is due and delivered.

The first micro-batch loads the stored schedules into the state. From then on a batch is judged
from the state alone, however many requests came before it. The state survives a restart with
the checkpoint of the stream.

State is kept by page, a range of PAGE schedule ids, because each access to the store costs far
more than reading a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tiffin.operators.confirmations import schedule_state

PAGE = 1000
OUTCOME = "request_id long, schedule_id long, reason string"


class ConfirmPage(StatefulProcessor):
    """Serves the confirmations of one page as if one at a time in (confirmed_at, request_id) order.

    Requests pass through in parts, so a page may have any number of them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.schedules = handle.getListState("schedules", "schedule_id long, due int, delivered boolean")
        self.confirmed = handle.getListState("confirmed", "schedule_id long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        columns = (initialState[name].tolist() for name in ("schedule_id", "due", "delivered"))
        self.schedules.appendList(list(zip(*columns)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        due, done = {}, {schedule for schedule, in self.confirmed.get()}
        for schedule, day, delivered in self.schedules.get():
            due[schedule] = day
            if delivered:
                done.add(schedule)
        first: dict[int, tuple] = {}
        for part in rows:
            served = []
            for request in part[["at", "request_id", "schedule_id", "day"]].itertuples(index=False, name=None):
                schedule, day = request[2:]
                if schedule not in due:
                    served.append((*request[1:3], "SCHEDULE_NOT_FOUND"))
                elif due[schedule] > day:
                    served.append((*request[1:3], "FUTURE_DELIVERY"))
                elif schedule in done or not day >= due[schedule]:
                    served.append((*request[1:3], "ALREADY_DELIVERED"))
                else:
                    # The earliest valid request wins, and all others come too late.
                    earlier = first.get(schedule, request)
                    first[schedule] = min(earlier, request)
                    if earlier is not request:
                        served.append((*max(earlier, request)[1:3], "ALREADY_DELIVERED"))
            yield _outcomes(served)
        if first:
            self.confirmed.appendList([(schedule,) for schedule in first])
            yield _outcomes([(*request[1:3], None) for request in first.values()])


def _outcomes(served: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(served, columns=["request_id", "schedule_id", "reason"])
    return out.astype({"request_id": "Int64", "schedule_id": "Int64", "reason": object})


def _page() -> Column:
    return F.coalesce(F.floor(F.col("schedule_id") / PAGE), F.lit(-1)).alias("page")


def confirm(requests: DataFrame, schedules: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The outcome of each request of a stream; a request id that was served before is skipped.

    A schedule or a request without a date counts as delivered already.
    """
    never = F.lit(-(1 << 31))
    state = schedule_state(schedules, deliveries).select(
        _page(), "schedule_id", F.coalesce(F.unix_date("delivery_date"), never).alias("due"),
        (F.coalesce("delivered", F.lit(False)) | F.col("delivery_date").isNull()).alias("delivered"))
    fresh = requests.dropDuplicates(["request_id"]).select(
        _page(), "request_id", "schedule_id", F.unix_micros(F.col("confirmed_at").cast("timestamp")).alias("at"),
        F.unix_date(F.to_date("confirmed_at")).alias("day"))
    return fresh.groupBy("page").transformWithStateInPandas(
        ConfirmPage(), OUTCOME, "append", "none", initialState=state.groupBy("page"))
