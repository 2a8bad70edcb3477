"""Alerts on jumps between successive readings of a sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

ALERTS = "partition INT, offset BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE, previous_temperature DOUBLE"
_ARRIVAL = ["broker_time", "partition", "offset"]


def jump_alerts(decoded: DataFrame, limit: float = 10.0) -> DataFrame:
    """One row for each reading whose temperature differs by more than ``limit`` from the sensor's reading before it.

    Readings count in order of arrival (broker time, partition, offset); one with a lower
    timestamp than the current reading is late and ignored, as are readings with a null id or
    timestamp or without a finite temperature.  Differences within 1e-9 of the limit are no
    jump.  State is one reading per sensor, so the cut into batches doesn't matter.
    """

    def update(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values(_ARRIVAL, kind="stable", ignore_index=True)
        times, values = rows["timestamp"].to_numpy(np.int64), rows["temperature"].to_numpy(float)
        if state.exists:
            time, value = state.get
            times, values = np.append(time, times), np.append(value, values)
        current = np.flatnonzero(times == np.maximum.accumulate(times))
        jumps = np.flatnonzero(np.abs(np.diff(values[current])) > limit + 1e-9)
        state.update((int(times[current[-1]]), float(values[current[-1]])))
        found = rows.iloc[current[jumps + 1] - (len(times) - len(rows))]
        yield found.assign(id=key[0], previous_temperature=values[current[jumps]])[
            ["partition", "offset", "id", "timestamp", "temperature", "previous_temperature"]
        ]

    finite = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    usable = decoded.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & finite)
    keyed = usable.select("id", "timestamp", "temperature", *_ARRIVAL).groupBy("id")
    return keyed.applyInPandasWithState(update, ALERTS, "timestamp BIGINT, temperature DOUBLE", "append", GroupStateTimeout.NoTimeout)
