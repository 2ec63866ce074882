"""Shared wiring for the jobs: landed tables, run time and model builders."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.operators.layout import files_for_size
from tribuna.plans import clean, dimensions, facts
from tribuna.session import ensure_checkpoint_dir, run_time
from tribuna.sinks.warehouse import Warehouse, path_bytes
from tribuna.sources.tables import Landing


class Context:
    """One run over the landed tables in ``tables_dir``.

    ``warehouse`` defaults to one per landing folder, with files in
    ``<spark.checkpoint.dir>/warehouse/<folder digest>`` and databases that end
    in the digest, so stored state (merged tables, the ledger) never mixes two
    landings. The run time stamps every written row and ``as_of`` (a date)
    defaults to its day.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                 when: _dt.datetime | None = None, as_of: _dt.date | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.landing = Landing(spark, tables_dir)
        self._warehouse = self._named = warehouse
        self.when = run_time(when)
        self.as_of = as_of or self.when.date()

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            ensure_checkpoint_dir(self.spark)
            digest = hashlib.sha1(self.landing.folder.encode()).hexdigest()[:16]
            self._warehouse = Warehouse.for_session(self.spark, f"warehouse/{digest}", label=digest)
        return self._warehouse

    @property
    def public(self) -> Warehouse:
        """Where tables are published that others read by their plain catalog names."""
        return self._named or Warehouse.for_session(self.spark, "warehouse/public", ledger=self.warehouse.ledger)

    def table(self, name: str) -> DataFrame:
        return self.landing.table(name)

    def files_for(self, name: str, target_bytes: int = 128 << 20, least: int = 4) -> int:
        """Files that a rewrite of a landed table should have: near ``target_bytes`` each, and a few for ranges to narrow."""
        return max(least, files_for_size(path_bytes(self.spark, self.landing.path(name)), target_bytes))

    # Model builders shared by several jobs.
    def expenses(self) -> DataFrame:
        return clean.clean_expenses(self.table("expense_envelopes"))

    def member_attributes(self) -> DataFrame:
        """Current member attributes without the surrogate key (no checkpoint needed)."""
        cur = dimensions.current_members(self.table("raw_members"))
        return cur.select(F.col("id").alias("id_deputado"), F.lit(None).cast("int").alias("sk_deputado"),
                          F.col("siglaPartido").alias("sigla_partido"), F.col("siglaUf").alias("sigla_uf"))

    def dim_member(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return dimensions.dim_member(self.table("raw_members"), self.when)

    def dim_party(self) -> DataFrame:
        return dimensions.dim_party(self.table("raw_parties"), self.when)

    def fact_expenses(self, keyed: bool = False) -> DataFrame:
        members = self.dim_member() if keyed else self.member_attributes()
        return facts.fact_expenses(self.expenses(), members, self.dim_party(), self.when if keyed else None)

    def fact_events(self) -> DataFrame:
        return facts.fact_events(self.table("raw_events"), self.as_of)

    def fact_ballots(self) -> DataFrame:
        return facts.fact_ballots(self.table("raw_ballots"))

    def inquiry_events(self) -> DataFrame:
        return clean.inquiry_events(self.table("raw_events"))

    def bridge(self, keyed: bool = False) -> DataFrame:
        members = self.dim_member() if keyed else self.member_attributes()
        return facts.bridge_caucus_member(self.table("membership_envelopes"),
                                          dimensions.caucus_titles(self.table("raw_caucuses")),
                                          members, self.dim_party(), self.when if keyed else None)
