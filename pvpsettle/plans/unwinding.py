"""Jobs that clean up after failed settlements. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trades, unwinding
from ..session import work_dir
from .common import load_feeds
from .settlement_sql import SETTLEMENT_STAGES

UNWOUND_LEGS_SQL = SETTLEMENT_STAGES + """
, moved AS (
  SELECT *,
         EXISTS (SELECT 1 FROM payment_status_reports p
                 WHERE p.settlement_id = legs.settlement_id AND p.leg_no = legs.leg_no AND p.success) AS paid,
         EXISTS (SELECT 1 FROM reservation_receipts r
                 WHERE r.settlement_id = legs.settlement_id AND r.leg_no = legs.leg_no AND r.success) AS reserved
  FROM legs
)
SELECT settlement_id, leg_no, CASE WHEN paid THEN 'RETURN' ELSE 'RELEASE' END AS action, currency, amount,
       CASE WHEN paid THEN receiving_bic ELSE delivery_bic END AS delivery_bic,
       CASE WHEN paid THEN delivery_bic END AS receiving_bic
FROM moved
WHERE (paid OR reserved) AND settlement_id IN (SELECT settlement_id FROM moved WHERE NOT paid)
"""


def unwind_failed_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the returns and releases that failed trades need to an outbound table."""
    feeds = load_feeds(spark, folder)
    outbound = f"{work_dir(spark, 'unwind_failed_settlements')}/outbound"
    unwinding.unwind(trades.open_settlements(feeds.instructions), feeds.receipts, feeds.status_reports).write.parquet(outbound)
    return spark.read.parquet(outbound)
