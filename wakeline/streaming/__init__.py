"""Structured Streaming jobs.

Each ``start_*`` function stores its output table and checkpoint under a single ``root`` and returns a
:class:`~wakeline.streaming.runtime.StreamJob`. With a trigger interval such as ``every="30 seconds"``, the job runs
until stopped; otherwise it processes the available data and exits. Restarting with the same root resumes from the
checkpoint.
"""
