"""Structured Streaming versions of the loads and monitors.

Landed files are read with the file stream source, which takes each new file
once, oldest first, and remembers what it took in a checkpoint. Loads use
``foreachBatch`` to run the same idempotent keyed upsert as the batch job, so a
micro-batch repeated after a failure changes nothing; flagged rows go to a
file sink, which is exactly-once on its own. All queries run with
``trigger(availableNow=True)``: they take everything that has landed, then stop.
"""
