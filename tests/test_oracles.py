"""Every query with reference SQL equals that SQL run by DuckDB on the same tables."""

import pytest

from pvpsettle.plans import landing, metrics, quality, reports, routing, settlement, unwinding
from pvpsettle.streaming import backlog, jobs as streams, late

from .oracle import assert_same

BATCH = [
    (settlement.settle_trades_batch, settlement.COMPLETED_SETTLEMENTS_SQL),
    (settlement.settlement_latency, settlement.SETTLEMENT_LATENCIES_SQL),
    (settlement.status_notifications, settlement.STATUS_NOTIFICATIONS_SQL),
    (settlement.message_trace, settlement.MESSAGE_TRACE_SQL),
    (settlement.settlement_outcomes, settlement.SETTLEMENT_OUTCOMES_SQL),
    (settlement.leg_status_report, settlement.LEG_STATUSES_SQL),
    (settlement.one_leg_paid_exposure, settlement.ONE_LEG_PAID_SQL),
    (settlement.payment_exposure_by_agent, settlement.PAYMENT_EXPOSURE_SQL),
    (settlement.unexpected_status_reports, settlement.UNEXPECTED_STATUS_REPORTS_SQL),
    (settlement.match_receipts, settlement.RESERVATION_MATCHES_SQL),
    (settlement.match_status_reports, settlement.PAYMENT_MATCHES_SQL),
    (settlement.reservation_requests, settlement.RESERVATION_REQUESTS_SQL),
    (settlement.payment_instructions, settlement.PAYMENT_INSTRUCTIONS_SQL),
    (settlement.split_obligations, settlement.SPLIT_OBLIGATIONS_SQL),
    (settlement.bridge_trades, settlement.BRIDGED_TRADES_SQL),
    (settlement.reservation_barrier, settlement.RESERVATION_BARRIER_SQL),
    (settlement.payment_barrier, settlement.PAYMENT_BARRIER_SQL),
    (settlement.reservation_barrier_count_rule, settlement.RESERVATION_COUNT_RULE_SQL),
    (settlement.payment_barrier_count_rule, settlement.PAYMENT_COUNT_RULE_SQL),
    (settlement.release_linked_trades, settlement.LINKED_TRADES_SQL),
    (unwinding.unwind_failed_settlements, unwinding.UNWOUND_LEGS_SQL),
    (metrics.latency_stats, metrics.LATENCY_BY_PAIR_SQL),
    (metrics.window_metrics, metrics.WINDOW_METRICS_SQL),
    (metrics.merge_window_stats, metrics.MINUTE_STATS_SQL),
    (metrics.stage_latency_breakdown, metrics.STAGE_LATENCY_SQL),
    (reports.liquidity_demand, reports.LIQUIDITY_DEMAND_SQL),
    (reports.hourly_liquidity_demand, reports.HOURLY_LIQUIDITY_DEMAND_SQL),
    (reports.top_agents_by_demand, reports.TOP_AGENTS_SQL),
    (reports.peak_reserved_liquidity, reports.PEAK_RESERVED_SQL),
    (reports.currency_pair_volume, reports.CURRENCY_PAIR_VOLUME_SQL),
    (reports.daily_settled_by_currency, reports.DAILY_SETTLED_SQL),
    (reports.agent_gross_flows, reports.AGENT_GROSS_FLOWS_SQL),
    (reports.daily_outcome_summary, reports.DAILY_OUTCOMES_SQL),
    (reports.refusal_rates_by_agent, reports.REFUSAL_RATES_SQL),
    (reports.reservation_delay_by_agent, reports.RESERVATION_DELAYS_SQL),
    (reports.instruction_lateness, reports.INSTRUCTION_LATENESS_SQL),
    (reports.pending_settlements, reports.PENDING_SETTLEMENTS_SQL),
    (reports.pending_payments, reports.PENDING_PAYMENTS_SQL),
    (routing.fx_rate_matrix, routing.FX_RATE_MATRIX_SQL),
    (routing.price_trades, routing.PRICED_REQUESTS_SQL),
    (routing.assign_agents, routing.ROUTED_REQUESTS_SQL),
    (routing.instructions_from_requests, routing.INSTRUCTIONS_FROM_REQUESTS_SQL),
    (routing.rejected_trade_requests, routing.REJECTED_REQUESTS_SQL),
    (quality.validate_instructions, quality.VALIDATED_INSTRUCTIONS_SQL),
    (quality.check_trade_rules, quality.TRADE_RULE_BREAKS_SQL),
    (quality.implied_rate_deviation, quality.IMPLIED_RATES_SQL),
    (quality.duplicate_instruction_report, quality.DUPLICATE_INSTRUCTIONS_SQL),
    (quality.duplicate_response_report, quality.DUPLICATE_RESPONSES_SQL),
    (quality.orphan_responses, quality.ORPHAN_RESPONSES_SQL),
    (quality.deadline_breaches, quality.DEADLINE_BREACHES_SQL),
    (quality.echo_mismatch_report, quality.ECHO_MISMATCHES_SQL),
    (quality.identical_trade_groups, quality.IDENTICAL_TRADES_SQL),
    (landing.land_instruction_feed, landing.LANDED_INSTRUCTIONS_SQL),
    (landing.land_response_feeds, landing.LANDED_RESPONSES_SQL),
    (landing.upsert_settlement_ledger, landing.LEDGER_SQL),
]

STREAMING = [
    (streams.settle_trades_stream, streams.STREAMED_COMPLETIONS_SQL),
    (streams.stream_outbound_requests, streams.STREAMED_REQUESTS_SQL),
    (streams.stream_upsert_settlement_ledger, streams.STREAMED_LEDGER_SQL),
    (streams.stream_match_responses, streams.STREAMED_MATCHES_SQL),
    (streams.rate_limited_intake, streams.ADMITTED_SQL),
    (backlog.stream_pending_settlements, backlog.STREAMED_BACKLOG_SQL),
    (late.recover_late_instructions, late.RECOVERED_SQL),
    (streams.stream_reservation_barrier, streams.STREAMED_RESERVATION_BARRIER_SQL),
    (streams.stream_payment_barrier, streams.STREAMED_PAYMENT_BARRIER_SQL),
    (streams.stream_settlement_outcomes, streams.STREAMED_OUTCOMES_SQL),
    (streams.stream_status_notifications, streams.STREAMED_NOTIFICATIONS_SQL),
    (streams.traced_settlement_run, streams.STREAMED_TRACE_SQL),
    (streams.settlement_metrics_run, metrics.WINDOW_METRICS_SQL),
    (streams.resume_settlement_stream, streams.STREAMED_COMPLETIONS_SQL),
    (streams.throttled_instruction_stream, streams.THROTTLED_INSTRUCTIONS_SQL),
    (streams.stream_liquidity_demand, streams.STREAMED_DEMAND_SQL),
    (streams.stream_response_landing, streams.STREAMED_RESPONSES_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", STREAMING, ids=[j.__name__ for j, _ in STREAMING])
def test_streaming_job_matches_batch(spark, sf0001, job, sql):
    assert assert_same(job(spark, sf0001), sf0001, sql) > 0
