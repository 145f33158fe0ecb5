import pytest

from ledgerwise.plans import daily, daily_sql
from tests.compare import assert_same, duck

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_poll_extract(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n = assert_same(daily.wallet_poll_extract(spark, folder), duck(folder), daily_sql.POLL_EXTRACT_SQL)
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_bootstrap(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n = assert_same(daily.wallet_bootstrap(spark, folder), duck(folder), daily_sql.BOOTSTRAP_SNAPSHOT_SQL)
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_roll_forward(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n = assert_same(
        daily.wallet_roll_forward(spark, folder), duck(folder), daily_sql.ROLL_FORWARD_SNAPSHOT_SQL
    )
    assert n > 0
