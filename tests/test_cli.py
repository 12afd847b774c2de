"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import tempfile

from billrun.__main__ import main
from tests.conftest import store


def test_job_writes_its_result(spark):
    out = tempfile.mkdtemp(prefix="billrun-cli-") + "/result"
    main(["balance_due", store("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0


def test_run_any_scheduled_run_and_finish_it_later(spark):
    from billrun.plans import jobs

    store_folder = tempfile.mkdtemp(prefix="billrun-cli-store-")
    first = jobs.statement_run(spark, store("sf0.001"), "run-202612-raw-trial", store=store_folder)
    rows = first.collect()
    assert len(rows) <= 3 and all(r.recipient == "billing-test@example.com" for r in rows)
    again = jobs.statement_run(spark, store("sf0.001"), "run-202612-raw-trial", store=store_folder)
    assert sorted(map(tuple, again.drop("status_code").collect())) == sorted(
        tuple(r[i] for i in range(len(r)) if first.columns[i] != "status_code")
        for r in rows if r.status != "sent")
    out = tempfile.mkdtemp(prefix="billrun-cli-") + "/outbox"
    main(["outbox", store("sf0.001"), "--arg", "run_id=run-202702-json", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_malformed_job_parameter_is_refused():
    import pytest

    with pytest.raises(SystemExit):
        main(["statement_run", "/nowhere", "--arg", "run_id"])
