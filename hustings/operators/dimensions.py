"""The two small dimension tables and the broadcast hints they justify.

Broadcasting is limited to these tables because their size is bounded by
their key, not by the data volume: the election table has one row per
election year (``annee`` is its key) and the alias table one row per party
label.  Every other join side is left to the planner and to adaptive
execution, which broadcasts a side only after measuring it below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_like_wildcard


def per_election(elections: DataFrame) -> DataFrame:
    """Broadcast hint for a frame keyed by election year."""
    return F.broadcast(elections)


def per_party_label(aliases: DataFrame) -> DataFrame:
    """Broadcast hint for a frame keyed by party label."""
    return F.broadcast(aliases)


def election_scopes(elections: DataFrame) -> DataFrame:
    """Elections with what the scopes need, computed once per election.

    Columns: annee, first_round, and for each concern N its upper-cased form
    ``concern_N`` and whether it holds a LIKE wildcard ``wild_N``.
    """
    cols = [F.col("annee"), F.col("date_premier_tour").alias("first_round")]
    for n in (1, 2, 3):
        c = F.col(f"preoccupation{n}")
        cols.append(F.upper(c).alias(f"concern_{n}"))
        cols.append(F.coalesce(has_like_wildcard(c), F.lit(False)).alias(f"wild_{n}"))
    return per_election(elections.where(F.col("annee").isNotNull()).select(*cols))
