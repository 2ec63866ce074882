"""Agreement between every two members, counted from the voters of each ballot.

Every vote carries its ballot's voters, one list per choice, to the task of
its own member. There the lists are unfolded and counted per other member, so
the pairs of a member are summed where they arise and never shuffled one by
one. The work is the sum of the ballots' squared sizes: it grows with the
ballots, not with the square of all members who ever voted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribuna.session import ensure_checkpoint_dir


def pair_agreement(votes: DataFrame, member: str = "id_deputado", ballot: str = "id_votacao",
                   choice: str = "tipo_voto", min_shared: int = 1, pairs_per_task: int = 1 << 23) -> DataFrame:
    """Per ordered member pair (a, b), a != b: ballots both voted in and ballots with the same choice.

    ``votes`` holds at most one non-null choice per (member, ballot).
    Returns ``a, b, shared, equal`` for pairs with at least ``min_shared`` shared ballots.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    v = votes.where(F.col(choice).isNotNull() & F.col(member).isNotNull() & F.col(ballot).isNotNull()).select(
        F.col(member).cast("long").alias("a"), F.col(ballot).alias("ballot"), F.col(choice).alias("choice")).checkpoint()
    if min_shared > 1:
        # Whoever voted less often can't share enough ballots with anyone.
        often = v.groupBy("a").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_shared).select("a")
        v = v.join(often, "a", "left_semi")
    squares = v.groupBy("ballot").agg(F.count(F.lit(1)).cast("double").alias("_n")).agg(F.sum(F.col("_n") * F.col("_n")))
    tasks = max(1, math.ceil((squares.first()[0] or 0) / pairs_per_task))
    voters = v.groupBy("ballot", F.col("choice").alias("_choice")).agg(F.collect_list("a").alias("_voters"))
    met = v.join(voters, "ballot").select(
        "a", (F.col("choice") == F.col("_choice")).cast("long").alias("_same"), "_voters")
    # Dealt out by member alone, all counts of a pair meet in one task; the number follows the pairs, not the bytes.
    return (met.repartition(tasks, "a").select("a", "_same", F.explode("_voters").alias("b"))
            .where(F.col("a") != F.col("b")).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("shared"), F.sum("_same").alias("equal"))
            .where(F.col("shared") >= min_shared))
