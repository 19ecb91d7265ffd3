"""Structured Streaming jobs over event deliveries, feed files and the access log.

Sources are file streams (one table file or a landing folder); sinks are
``foreachBatch`` writers that put each micro-batch under a folder named by
its batch id, so a replayed batch overwrites itself and the result stays
exactly-once after a restart from the checkpoint.
"""
