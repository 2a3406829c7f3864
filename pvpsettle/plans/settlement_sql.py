"""Reference SQL (DuckDB dialect) for the settlement jobs, used as their tests.

The feeds are views named ``fx_instructions``, ``reservation_receipts`` and
``payment_status_reports``. The fragments below are the shared opening of
every settlement query: settlements, their legs, both stages and outcomes.
"""

COMPLETE = """buy_amount IS NOT NULL AND buy_currency IS NOT NULL
    AND sell_amount IS NOT NULL AND sell_currency IS NOT NULL
    AND trading_delivery_bic IS NOT NULL AND trading_receiving_bic IS NOT NULL
    AND counterparty_delivery_bic IS NOT NULL AND counterparty_receiving_bic IS NOT NULL"""

SETTLEMENT_STAGES = f"""
WITH settlements AS (
  SELECT DISTINCT ON (instruction_id)
         instruction_id AS settlement_id, received_ts AS start_ts, landed_ts,
         buy_amount, buy_currency, sell_amount, sell_currency,
         trading_delivery_bic, trading_receiving_bic,
         counterparty_delivery_bic, counterparty_receiving_bic
  FROM fx_instructions
  WHERE {COMPLETE}
  ORDER BY instruction_id, landed_ts
),
legs AS (
  SELECT settlement_id, start_ts, 0 AS leg_no, sell_currency AS currency, sell_amount AS amount,
         trading_delivery_bic AS delivery_bic, counterparty_receiving_bic AS receiving_bic
  FROM settlements
  UNION ALL
  SELECT settlement_id, start_ts, 1, buy_currency, buy_amount,
         counterparty_delivery_bic, trading_receiving_bic
  FROM settlements
),
reservation_legs AS (
  SELECT l.settlement_id, l.leg_no, l.start_ts AS request_ts,
         min(r.response_ts) FILTER (WHERE r.success) AS ok_ts,
         min(r.response_ts) FILTER (WHERE NOT r.success) AS refused_ts
  FROM legs l
  LEFT JOIN reservation_receipts r
    ON r.settlement_id = l.settlement_id AND r.leg_no = l.leg_no AND r.success IS NOT NULL
   AND r.response_ts BETWEEN l.start_ts AND l.start_ts + INTERVAL 60 SECOND
  GROUP BY l.settlement_id, l.leg_no, l.start_ts
),
ready AS (
  SELECT settlement_id, max(ok_ts) AS ready_ts
  FROM reservation_legs GROUP BY settlement_id HAVING count(ok_ts) = count(*)
),
payment_legs AS (
  SELECT l.settlement_id, l.leg_no, ready.ready_ts AS request_ts,
         min(p.response_ts) FILTER (WHERE p.success) AS ok_ts,
         min(p.response_ts) FILTER (WHERE NOT p.success) AS refused_ts
  FROM legs l
  JOIN ready USING (settlement_id)
  LEFT JOIN payment_status_reports p
    ON p.settlement_id = l.settlement_id AND p.leg_no = l.leg_no AND p.success IS NOT NULL
   AND p.response_ts BETWEEN ready.ready_ts AND ready.ready_ts + INTERVAL 60 SECOND
  GROUP BY l.settlement_id, l.leg_no, ready.ready_ts
),
done AS (
  SELECT settlement_id, max(ok_ts) AS completed_ts
  FROM payment_legs GROUP BY settlement_id HAVING count(ok_ts) = count(*)
),
completed AS (
  SELECT s.*, ready.ready_ts, done.completed_ts,
         (epoch_us(done.completed_ts) - epoch_us(s.start_ts)) // 1000 AS latency_ms
  FROM settlements s JOIN ready USING (settlement_id) JOIN done USING (settlement_id)
),
outcomes AS (
  SELECT s.settlement_id, s.start_ts,
         CASE WHEN ready.ready_ts IS NULL THEN
                CASE WHEN rf.any_refused THEN 'RESERVATION_REFUSED' ELSE 'RESERVATION_TIMEOUT' END
              WHEN done.completed_ts IS NOT NULL THEN 'COMPLETED'
              WHEN pf.any_ok THEN 'PARTIALLY_PAID'
              WHEN pf.any_refused THEN 'PAYMENT_REFUSED'
              ELSE 'PAYMENT_TIMEOUT' END AS outcome,
         ready.ready_ts, done.completed_ts
  FROM settlements s
  LEFT JOIN ready USING (settlement_id)
  LEFT JOIN done USING (settlement_id)
  LEFT JOIN (SELECT settlement_id, bool_or(ok_ts IS NULL AND refused_ts IS NOT NULL) AS any_refused
             FROM reservation_legs GROUP BY settlement_id) rf USING (settlement_id)
  LEFT JOIN (SELECT settlement_id, bool_or(ok_ts IS NOT NULL) AS any_ok,
                    bool_or(ok_ts IS NULL AND refused_ts IS NOT NULL) AS any_refused
             FROM payment_legs GROUP BY settlement_id) pf USING (settlement_id)
)
"""
