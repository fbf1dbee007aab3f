"""Dispatch ``python -m millrace.jobs <job> ...`` to the job's ``main``."""

from __future__ import annotations

import sys

from millrace.jobs import batch, streams

JOBS = {
    "log-errors": batch.log_errors,
    "log-error-lines": batch.log_error_lines,
    "word-count": batch.word_count,
    "word-pairs": batch.word_pairs,
    "anagrams": batch.anagrams,
    "licence-records": batch.licence_records,
    "licence-totals-by-code": batch.licence_totals_by_code,
    "federation-totals": batch.federation_totals,
    "licence-distribution": batch.licence_distribution,
    "licence-register": batch.licence_register,
    "licence-drift": batch.licence_drift,
    "licence-table": batch.licence_table,
    "seller-revenue": batch.seller_revenue,
    "reconcile-sales": batch.reconcile_sales,
    "train-premium": batch.train_premium,
    "score-premium": batch.score_premium,
    "evaluate-premium": batch.evaluate_premium,
    "stream-word-count": streams.word_count,
    "stream-zone-battery": streams.zone_battery,
    "stream-scooter-readings": streams.scooter_readings,
    "stream-scooter-counts": streams.scooter_counts,
    "stream-zone-scooters": streams.zone_scooters,
    "stream-sale-messages": streams.sale_messages,
    "stream-seller-amounts": streams.seller_amounts,
    "stream-premium-scores": streams.premium_scores,
    "stream-log-errors": streams.log_errors,
    "stream-zone-battery-hourly": streams.zone_battery_hourly,
    "stream-scooter-status": streams.scooter_status,
    "stream-low-battery-alerts": streams.low_battery_alerts,
    "stream-seller-revenue": streams.seller_revenue,
    "stream-premium-drift": streams.premium_drift,
}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        print("usage: python -m millrace.jobs <job> [--help]\njobs: " + ", ".join(JOBS))
        return 0 if argv[:1] in (["-h"], ["--help"]) else 2
    JOBS[argv[0]](argv[1:])
    return 0


if __name__ == "__main__":
    sys.exit(main())
