"""Each query against its reference SQL, run by DuckDB over the same landed tables."""

import pytest

from tests.compare import duck_over, rows_of_duck, rows_of_spark
from tribuna.jobs import expenses, ledger, votes


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_over(sf001)


def test_similarity_topk_matches_self_join(spark, data_root, ):
    import os
    folder = os.path.join(data_root, "sf0.1")
    got = votes.member_vote_similarity_topk(spark, folder)
    expected = rows_of_duck(duck_over(folder), votes.MEMBER_VOTE_SIMILARITY_TOPK_SQL)
    assert len(expected) > 0 and rows_of_spark(got) == expected
