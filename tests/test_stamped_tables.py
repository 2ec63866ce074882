"""Tables stamped with the run time, compared with their reference SQL without the stamp columns."""

import datetime as dt

import pytest

from tests.compare import duck_over, rows_of_duck, rows_of_spark
from tribuna.jobs import expenses, model, runs, votes

STAMPS = {"dt_processamento", "dt_criacao_gold", "dt_inicio_vigencia"}
AS_OF = dt.date(2026, 6, 30)

CASES = {
    "clean_expenses": (expenses.clean_expenses, expenses.CLEAN_EXPENSES_SQL),
    "fact_expenses": (expenses.fact_expenses, expenses.FACT_EXPENSES_SQL),
    "dim_member": (model.dim_member, model.DIM_MEMBER_SQL),
    "dim_party": (model.dim_party, model.DIM_PARTY_SQL),
    "dim_body": (model.dim_body, model.DIM_BODY_SQL),
    "dim_caucus": (model.dim_caucus, model.DIM_CAUCUS_SQL),
    "dim_inquiry": (model.dim_inquiry, model.DIM_INQUIRY_SQL),
    "fact_events": (lambda s, d: model.fact_events(s, d, as_of=AS_OF), model.fact_events_sql(AS_OF.isoformat())),
    "fact_ballots": (model.fact_ballots, model.FACT_BALLOTS_SQL),
    "bridge_event_ballot": (model.bridge_event_ballot, model.BRIDGE_EVENT_BALLOT_SQL),
    "bridge_inquiry_event": (model.bridge_inquiry_event, model.BRIDGE_INQUIRY_EVENT_SQL),
    "bridge_caucus_member": (model.bridge_caucus_member, model.BRIDGE_CAUCUS_MEMBER_SQL),
    "clean_entity_events": (model.clean_entity_events, model.CLEAN_ENTITY_EVENTS_SQL),
    "clean_membership_envelopes": (model.clean_membership_envelopes, model.CLEAN_MEMBERSHIP_ENVELOPES_SQL),
    "clean_vote_envelopes": (model.clean_vote_envelopes, model.CLEAN_VOTE_ENVELOPES_SQL),
    "clean_bills": (runs.clean_bills, runs.CLEAN_BILLS_SQL),
    "member_participation_score": (votes.member_participation_score, votes.MEMBER_PARTICIPATION_SCORE_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_over(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_without_stamps(spark, sf001, duck, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    got = got.select(*[c for c in got.columns if c not in STAMPS])
    assert got.columns == duck.sql(sql).columns
    assert rows_of_spark(got) == rows_of_duck(duck, sql)
