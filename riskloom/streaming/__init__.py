"""Structured Streaming jobs that update tables incrementally as files arrive.

Every job takes ``(spark, data_dir, out_dir, pace)`` and returns its table. Rerunning with the same
``out_dir`` resumes from the checkpoint. No watermarks are used, so late data is never dropped and
the result doesn't depend on micro-batch boundaries, arrival order or restarts.
"""
