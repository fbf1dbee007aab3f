"""Running aggregates and scoring over message streams.

Sinks are checkpointed so that a restart continues where the last run
stopped, and each sink writes idempotently per micro-batch, so a replayed
batch replaces its own output instead of duplicating it.
"""

from millrace.streaming.sinks import (
    SinkSpec,
    compact_updates,
    read_latest,
    run_bounded,
    start_append,
    start_fan_out,
    start_snapshot,
    start_updates,
)

__all__ = ["SinkSpec", "compact_updates", "read_latest", "run_bounded", "start_append", "start_fan_out", "start_snapshot",
           "start_updates"]
