"""The working-day lookup agrees with numpy's business-day arithmetic."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from leadflow.functions.workdays import next_working_days, nth_within, working_calendar


def test_lookup_matches_busday_offset(spark):
    holidays = [date(2023, 12, 25), date(2023, 12, 26), date(2024, 1, 1), date(2024, 1, 15), date(2024, 3, 29), date(2024, 5, 1)]
    hol = spark.createDataFrame([(d,) for d in holidays] + [(holidays[0],), (None,)], "holiday date")
    start = date(2023, 12, 1)
    anchors = [start + timedelta(days=i) for i in range(200)]
    look = next_working_days(spark.createDataFrame([(d,) for d in anchors], "anchor_date date"), hol, 60, 5)
    got = {
        r["anchor_date"]: (r["d1"], r["d5"])
        for r in look.select(
            "anchor_date",
            nth_within(F.col("days"), F.col("anchor_date"), 1, 30).alias("d1"),
            nth_within(F.col("days"), F.col("anchor_date"), 5, 60).alias("d5"),
        ).collect()
    }
    hd = np.array(holidays, dtype="datetime64[D]")
    for d in anchors:
        base = np.datetime64(d)
        # the n-th business day strictly after d: roll d back to a business day, then offset n
        first = np.busday_offset(base, 1, roll="backward", holidays=hd).astype(object)
        fifth = np.busday_offset(base, 5, roll="backward", holidays=hd).astype(object)
        assert got[d] == (first, fifth), d


def test_calendar_flags(spark):
    hol = spark.createDataFrame([(date(2024, 1, 1),)], "holiday date")
    days = spark.createDataFrame([(date(2024, 1, 1) + timedelta(days=i),) for i in range(7)], "day date")
    flags = {r["day"]: r["is_working"] for r in working_calendar(days, hol).collect()}
    assert [flags[date(2024, 1, i)] for i in range(1, 8)] == [False, True, True, True, True, False, False]
