"""ISO-8601 text to UTC timestamps.

Order-book and export documents write times as ISO text in several styles: ``Z``,
``+00:00``, other offsets, or no zone at all (meaning UTC). Spark's own string to
timestamp conversion accepts all of them; with the session zone pinned to UTC, text
without a zone is read as UTC. Unparsable text becomes NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.trim(c))
