"""Landing is idempotent, and loses no line however damaged."""

import uuid

from pyspark.sql import functions as F

from pvpsettle.plans.common import load_feeds
from pvpsettle.session import checkpoint_root
from pvpsettle.sources import landing


def _scratch(spark) -> str:
    return f"{checkpoint_root(spark)}/pvpsettle-tests/{uuid.uuid4().hex[:12]}"


def test_landing_instructions_twice_adds_nothing(spark, odd):
    out = _scratch(spark)
    feeds = load_feeds(spark, odd)
    first = landing.land_instructions(spark, feeds.instructions, f"{out}/t", f"{out}/q").count()
    quarantined = spark.read.parquet(f"{out}/q").count()
    second = landing.land_instructions(spark, feeds.instructions, f"{out}/t", f"{out}/q").count()
    assert first == second > 0
    assert spark.read.parquet(f"{out}/q").count() == quarantined > 0
    landed = spark.read.parquet(f"{out}/t")
    assert landed.select("instruction_id").distinct().count() == first


def test_landing_responses_twice_adds_nothing(spark, odd):
    out = _scratch(spark)
    feeds = load_feeds(spark, odd)
    first = landing.land_responses(spark, feeds.receipts, feeds.status_reports,
                                   f"{out}/r", f"{out}/q").count()
    second = landing.land_responses(spark, feeds.receipts, feeds.status_reports,
                                    f"{out}/r", f"{out}/q").count()
    assert first == second > 0
    bad = spark.read.parquet(f"{out}/q")
    assert bad.where(F.col("success").isNotNull() & F.col("leg_no").isin(0, 1)).count() == 0


def test_keyless_landing_gives_every_message_its_own_id(spark, odd):
    out = _scratch(spark)
    feeds = load_feeds(spark, odd)
    landed = landing.land_keyless(spark, feeds.instructions, f"{out}/k")
    n = landed.count()
    assert landed.select("settlement_id").distinct().count() == n
    # Ids are stored: a second read sees the same ones.
    again = spark.read.parquet(f"{out}/k")
    assert again.join(landed, "settlement_id").count() == n


# Made-up lines, damaged in different ways.
WHOLE = '{"instruction_id":"A","buy_amount":1234567890123456.78,"received_ts":"2026-03-02T10:00:00.123456Z","trade_ref":" \\"é\\n {} "}'
DAMAGED = ["", "  ", "{", "no json", WHOLE[:-1], f"{WHOLE} {{", f"{WHOLE}x", '{"instruction_id":"B","buy_amount":"much"}', "[1]", "null"]


def test_every_json_line_lands_or_is_kept_unchanged(spark):
    out = _scratch(spark)
    lines = [WHOLE, WHOLE, '{"trade_ref":""}', "{}", *DAMAGED]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{out}/in")
    rows = landing.land_json_instructions(spark, f"{out}/in", f"{out}/t", f"{out}/q").collect()
    landed = [row for row in rows if row.status == landing.LANDED]
    assert sorted(row.line for row in rows if row.status == landing.MALFORMED) == sorted(DAMAGED)
    assert sorted(row.trade_ref or "-" for row in landed) == sorted([' "é\n {} '] * 2 + ["-", "-"])
    assert {row.trade_ref for row in landed if row.instruction_id is None} == {"", None}
    assert all(row[1:-1] == (None,) * 12 and row.line is not None for row in rows if row.status == landing.MALFORMED)
    (whole, again) = [row for row in landed if row.instruction_id]
    assert whole == again and str(whole.buy_amount) == "1234567890123456.78" and whole.received_ts.microsecond == 123456


def test_copies_are_found_among_rows_of_their_own_time(spark):
    out = _scratch(spark)
    rows = spark.range(100).select("id", F.when(F.col("id") > 0, F.timestamp_seconds(F.col("id") * 3600)).alias("sent_ts"))
    for first, last in ((0, 59), (50, 99), (0, 3), (7, 7), (0, 0)):
        landing.append_new(spark, rows.where(F.col("id").between(first, last)), out, ["id"], "sent_ts")
    assert sorted(row.id for row in spark.read.parquet(out).collect()) == list(range(100))
