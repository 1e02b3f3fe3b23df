"""Structured Streaming readers and sinks.

Native sinks give exactly-once appends.  Sinks that change existing rows run in
``foreachBatch``, which Spark may call again for the same batch after a failure, so each
one is written to give the same table when a batch is replayed: merges are
latest-wins or change-aware and take their times from the data, and per-batch appends
overwrite a folder named after the batch id.
"""
