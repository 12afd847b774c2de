"""Log times stay as stored in zones with daylight saving, and re-migration adds nothing."""

from __future__ import annotations

import datetime as dt

from billrun import schemas
from billrun.functions.ids import message_id
from billrun.operators import log_reports as L
from billrun.plans import jobs
from tests.conftest import store
from pyspark.sql import functions as F


def test_times_in_the_skipped_hour(spark):
    # log rows made up for the test
    rows = [(dt.datetime(2026, 3, 8, h, m), "INFO", "r", None, "1", None, s, None, "d", "20260307") for h, m, s in ((2, 45, "failed"), (3, 10, "sent"))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = spark.createDataFrame(rows, schemas.DELIVERY_LOG)
        assert {r.line for r in L.format_log_line(log).collect()} == {"2026-03-08 02:45:00,000 - INFO - d", "2026-03-08 03:10:00,000 - INFO - d"}
        assert L.latest_status_per_customer(log).first().status == "sent"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_message_id_ignores_json_settings(spark):
    ids = set()
    for value in ("true", "false"):
        spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", value)
        ids.add(spark.range(1).select(message_id(F.lit("a"), F.lit(None).cast("string"))).first()[0])
    spark.conf.unset("spark.sql.jsonGenerator.ignoreNullFields")
    assert len(ids) == 1


def test_migrating_again_adds_nothing(spark, scratch):
    first = jobs.migrate_legacy_logs(spark, store("sf0.01"), f"{scratch}/h").count()
    assert first > spark.read.parquet(f"{store('sf0.01')}/delivery_log.parquet").count()
    assert jobs.migrate_legacy_logs(spark, store("sf0.01"), f"{scratch}/h").count() == first
