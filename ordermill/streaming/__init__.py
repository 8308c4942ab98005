"""Streaming reports that update incrementally as input files arrive.

Each job processes all available data, writes its result under ``output`` and returns it. Rerunning
with the same ``output`` resumes from where the previous run finished or was interrupted. Set ``every``
to a trigger interval (such as ``"1 minute"``) to keep the job running instead.

Records can arrive months late and must still be included, so no job uses a watermark.
"""
