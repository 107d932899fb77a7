"""Structured Streaming: continuous loading of upload files and continuously
maintained cleansed sales and reports.

Streams use ``foreachBatch``: every micro-batch runs the same idempotent batch
operations as the batch jobs (a replayed batch overwrites what its failed
attempt wrote), and progress lives in the stream checkpoint. No watermark is
set, because a late or re-sent sale must still revise its day.
"""
