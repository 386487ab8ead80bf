"""Count windows over the trainer topic as a stream.

State per topic partition holds the number of counted messages seen and the
messages of the batch still waiting, never more than one batch plus the
messages that arrived in the current micro-batch.  A batch is emitted once
the message after it has arrived, exactly as the batch job releases it.
Offsets of a partition are assumed to arrive in increasing order across
micro-batches (as a topic partition delivers them).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlake.operators.pairs import BATCH_SIZE, counted_messages

OUTPUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

STATE = T.StructType(
    [
        T.StructField("seen", T.LongType()),
        T.StructField("waiting", T.ArrayType(T.LongType())),
    ]
)


def _release(size: int):
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (partition,) = key
        seen, waiting = 0, []
        if state.exists:
            seen, waiting = state.get
            waiting = list(waiting)
        fresh = sorted(int(o) for pdf in batches for o in pdf["offset"])
        waiting.extend(fresh)
        seen += len(fresh)
        released_before = max(seen - len(fresh) - 1, 0) // size if seen - len(fresh) > 0 else 0
        released_now = (seen - 1) // size if seen > 0 else 0
        first_waiting_rank = released_before * size + 1
        out = []
        for b in range(released_before, released_now):
            lo = (b * size + 1) - first_waiting_rank
            for off in waiting[lo : lo + size]:
                out.append((partition, off, b))
        keep_from = released_now * size + 1 - first_waiting_rank
        state.update((seen, waiting[keep_from:]))
        yield pd.DataFrame(out, columns=["partition", "offset", "batch_id"])

    return fn


def count_window_stream(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Released (partition, offset, batch_id) rows of a streaming DataFrame of messages."""
    counted = counted_messages(messages).select("partition", "offset")
    return counted.groupBy("partition").applyInPandasWithState(
        _release(size), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )


def run_count_windows(messages: DataFrame, out: str, checkpoint: str, size: int = BATCH_SIZE, trigger: dict | None = None) -> StreamingQuery:
    w = (
        count_window_stream(messages, size)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    return (w.trigger(**trigger) if trigger else w).start(out)
