"""Structured Streaming jobs.

Each job reads new files from a table's folder and incrementally updates its output under ``out_dir``.
By default, a job processes all available data and returns its output. Calling it again with the same
``out_dir`` resumes where it left off. Use `runner.TriggerOptions` to run it continuously instead.

No job uses a watermark, because work can be logged months late and pages arrive out of order.
"""
