import pytest

from revlens.plans import summaries as P
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (P.tip_business_summary, P.TIP_BUSINESS_SUMMARY_SQL),
    (P.business_category_share, P.BUSINESS_CATEGORY_SHARE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert assert_same(job(spark, root), duck(root), sql) > 0
