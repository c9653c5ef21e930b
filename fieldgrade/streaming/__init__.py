"""Streaming jobs that update results as files arrive.

No job uses a watermark, because uploads can arrive months late and must not be dropped. Each job
is built by a function that returns a ``DataStreamWriter``, so the caller chooses the trigger. A
job restarted with the same output root resumes from its checkpoint.
"""
