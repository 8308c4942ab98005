"""Default reporting dates shared by several jobs.

Jobs never read the wall clock. The as-of time is always an argument, so a rerun or backfill produces
the same rows as the original run. The CLI passes the current time unless overridden.
These defaults apply to Python callers that omit the argument.
"""

from datetime import datetime

NOW = datetime(2018, 3, 21, 12, 0)
TODAY = NOW.date()
