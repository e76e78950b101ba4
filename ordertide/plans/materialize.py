"""Cutting lineage between the stages of a job.

Customer scores need the per-customer table three times (the recency anchor,
the quintile cutoffs and the scoring pass).  Recomputing it each time would
re-read and re-parse the whole feed; storing it once (it is far smaller than
the orders) in the cluster's shared checkpoint folder lets later stages read it
back, only the columns they need, and a lost executor never forces a re-parse
of the feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordertide.session import Scratch

_scratch: dict[str, Scratch] = {}


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back; removed when the process ends."""
    application = df.sparkSession.sparkContext.applicationId
    if application not in _scratch:
        _scratch[application] = Scratch(df.sparkSession, "steps")
    return _scratch[application].keep(df, uuid.uuid4().hex)
