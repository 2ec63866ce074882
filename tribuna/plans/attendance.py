"""Who was present at each sitting, set against who voted in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_attendance(raw_attendance: DataFrame) -> DataFrame:
    """One row per sitting and member: the presence in the latest load, present winning within it."""
    latest = F.max(F.struct("dt_ingestao", "presente")).alias("latest")
    return raw_attendance.groupBy("id_evento", "id_deputado").agg(latest).select(
        "id_evento", "id_deputado", "latest.presente", "latest.dt_ingestao")


def presence_monitor(attendance: DataFrame, votes: DataFrame, links: DataFrame) -> DataFrame:
    """Per sitting: members present, ballots with votes, voters, voters not present, and members present without a vote.

    ``attendance`` is the current attendance, ``votes`` each member's latest vote per ballot, and ``links`` says which
    ballots were taken in which sittings. Blank votes don't count. Both sets of members are marked in one column each and
    meet by grouping, so members of one set only need no outer join.
    """
    links = links.select("id_evento", F.col("sk_votacao").alias("id_votacao")).distinct()
    cast = votes.where("tipo_voto is not null").select("id_votacao", "id_deputado").join(links, "id_votacao")
    no, yes = F.lit(False), F.lit(True)
    seen = attendance.select("id_evento", "id_deputado", F.coalesce("presente", no).alias("present"), no.alias("voted"))
    members = seen.union(cast.select("id_evento", "id_deputado", no, yes)).groupBy("id_evento", "id_deputado").agg(
        F.bool_or("present").alias("present"), F.bool_or("voted").alias("voted"))
    ballots = cast.select("id_evento", "id_votacao").distinct().select("id_evento", no.alias("present"), no.alias("voted"),
                                                                       F.lit(1).alias("ballot"))
    present, voted = F.col("present"), F.col("voted")
    return members.select("id_evento", "present", "voted", F.lit(0).alias("ballot")).union(ballots).groupBy("id_evento").agg(
        F.count_if(present).alias("qtd_presentes"), F.sum("ballot").alias("qtd_votacoes"),
        F.count_if(voted).alias("qtd_votantes"), F.count_if(voted & ~present).alias("qtd_votantes_ausentes"),
        F.count_if(present & ~voted).alias("qtd_presentes_sem_voto"))
