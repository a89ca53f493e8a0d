"""Structured Streaming jobs: running daily points, continuous rate edits and the latest-point feed.

Every sink is a ``foreachBatch`` that publishes one version per micro-batch
(see :mod:`carepoints.sources.publish`). A batch whose version is already
committed is skipped, so replaying it after a restart changes nothing, and
the query checkpoint makes the file source read each input file once.
"""
