import os
import tempfile

from servery.__main__ import available_jobs, main
from tests.conftest import assert_same_rows, data_dir


def test_lists_and_runs_a_job(spark, duck_odd, scratch, capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "customer_spend" in names and "build_payment_ledger" in names
    assert len(available_jobs()) >= 84
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "spend")
    assert main(["customer_spend", data_dir("odd"), out], spark=spark) == 0
    from servery.plans.loyalty import CUSTOMER_SPEND_SQL
    assert_same_rows(spark.read.parquet(out), duck_odd, CUSTOMER_SPEND_SQL)
