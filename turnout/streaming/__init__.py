"""Structured Streaming jobs that update tables incrementally.

Each job processes all available data, stops and returns its table. Call it again with the same
``target`` to resume from its checkpoint, including after a failure; without a target it starts from
scratch in a new folder under ``spark.checkpoint.dir``. Results do not depend on arrival order or
batching. There are no watermarks, because rows arrive up to 500 days late and must still count.

Each micro-batch is reduced to its changes, which are merged into a ``MergeStore``. Write volume
therefore scales with the new data rather than with the size of the table.
"""
