"""Command line: run one job over a folder of landing tables and write its result.

    python -m starmart.cli list
    python -m starmart.cli run ratio_by_lga --source /data/landing --out /data/reports/ratio_by_lga
    python -m starmart.cli build-education --source /data/landing --warehouse /data/warehouse/education
    python -m starmart.cli build-metrics --source /data/landing --warehouse /data/warehouse/metrics
    python -m starmart.cli build-monthly --source /data/landing --warehouse /data/warehouse/monthly --month 2024-03

``--source`` is a folder holding ``education_raw.parquet``, ``education_uploads.parquet``,
``health_raw.parquet`` and ``revenue_raw.parquet``. Jobs that checkpoint need
``spark.checkpoint.dir`` set to a folder every executor can reach (``--checkpoint-dir``).
"""

from __future__ import annotations

import argparse

from starmart.plans import (allocation, analytics, budget, dashboard, education, estimates, metrics, modelling, monthly,
                            reconciliation, restatements, returns, services, versions, warehouse, withdrawals)
from starmart.session import build_session
from starmart.sources import uploads
from starmart.sources.landing import education_raw, education_uploads
from starmart.streaming import jobs as streams

JOBS = {
    "ingest_education_uploads": uploads.ingest_education_uploads,
    "upload_quarantine": uploads.upload_quarantine,
    "upload_file_audit": uploads.upload_file_audit,
    "education_staging": education.education_staging,
    "education_lga_dimension": education.education_lga_dimension,
    "school_dimension": education.school_dimension_table,
    "education_fact": education.education_fact,
    "school_view": education.school_view,
    "headline_kpis": dashboard.headline_kpis,
    "ratio_by_lga": dashboard.ratio_by_lga,
    "ownership_split": dashboard.ownership_split,
    "school_detail": dashboard.school_detail,
    "lga_filter_options": dashboard.lga_filter_options,
    "conformed_lga_dimension": metrics.conformed_lga_dimension,
    "metrics_fact": metrics.metrics_fact,
    "report_top_lgas": metrics.report_top_lgas,
    "report_pupil_teacher": metrics.report_pupil_teacher,
    "report_staff_revenue": metrics.report_staff_revenue,
    "metrics_key_violations": metrics.metrics_key_violations,
    "metrics_orphan_keys": metrics.metrics_orphan_keys,
    "lga_dimension_incremental": metrics.lga_dimension_incremental,
    "lga_source_coverage": metrics.lga_source_coverage,
    "lga_name_standardisation": metrics.lga_name_standardisation,
    "current_school_returns": returns.current_school_returns,
    "conflicting_school_returns": returns.conflicting_school_returns,
    "invalid_school_returns": returns.invalid_school_returns,
    "late_return_files": returns.late_return_files,
    "landing_load_audit": returns.landing_load_audit,
    "school_year_gaps": returns.school_year_gaps,
    "school_dimension_history": returns.school_dimension_history,
    "education_lga_year_summary": analytics.education_lga_year_summary,
    "education_type_ownership_breakdown": analytics.education_type_ownership_breakdown,
    "gender_parity_by_lga": analytics.gender_parity_by_lga,
    "lga_ratio_rank": analytics.lga_ratio_rank,
    "top_schools_per_lga": analytics.top_schools_per_lga,
    "teacher_shortage_schools": analytics.teacher_shortage_schools,
    "classroom_crowding": analytics.classroom_crowding,
    "enrolment_growth_by_school": analytics.enrolment_growth_by_school,
    "ratio_quantiles_by_lga": analytics.ratio_quantiles_by_lga,
    "enrolment_trend_by_school": analytics.enrolment_trend_by_school,
    "lga_enrolment_change": analytics.lga_enrolment_change,
    "school_type_pivot_by_lga": analytics.school_type_pivot_by_lga,
    "teacher_gap_by_lga": analytics.teacher_gap_by_lga,
    "health_staging": services.health_staging,
    "revenue_staging": services.revenue_staging,
    "invalid_revenue_rows": services.invalid_revenue_rows,
    "health_capacity_by_lga": services.health_capacity_by_lga,
    "revenue_monthly_by_lga": services.revenue_monthly_by_lga,
    "revenue_ytd_by_lga": services.revenue_ytd_by_lga,
    "igr_share_by_lga": services.igr_share_by_lga,
    "staff_vs_revenue_by_lga": services.staff_vs_revenue_by_lga,
    "lga_scorecard": services.lga_scorecard,
    "conflicting_health_returns": services.conflicting_health_returns,
    "approx_distinct_schools_per_lga": estimates.approx_distinct_schools_per_lga,
    "approx_ratio_quantiles_by_lga": estimates.approx_ratio_quantiles_by_lga,
    "sampled_return_audit": estimates.sampled_return_audit,
    "fanout_school_names": estimates.fanout_school_names,
    "school_identity_resolution": modelling.school_identity_resolution,
    "enrolment_forecast": modelling.enrolment_forecast,
    "teacher_count_imputation": modelling.teacher_count_imputation,
    "anomalous_return_detection": modelling.anomalous_return_detection,
    "lga_profile_clustering": modelling.lga_profile_clustering,
    "mart_reconciliation": reconciliation.mart_reconciliation,
    "versioned_education_mart": versions.versioned_education_mart,
    "withdraw_landed_files": withdrawals.withdraw_landed_files,
    "restated_lga_figures": restatements.restated_lga_figures,
    "teacher_allocation": allocation.teacher_allocation,
    "revenue_budget_forecast": budget.revenue_budget_forecast,
    "monthly_metrics_mart": monthly.monthly_metrics_mart,
    "stream_upload_ingest": streams.stream_upload_ingest,
    "stream_landing_to_staging": streams.stream_landing_to_staging,
    "stream_current_returns": streams.stream_current_returns,
    "stream_returns_per_lga_year": streams.stream_returns_per_lga_year,
    "windowed_load_volume": streams.windowed_load_volume,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints, if not configured")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True)
    run.add_argument("--out", help="write the result here as Parquet; print 20 rows when omitted")
    for name in ("build-education", "build-metrics", "build-monthly"):
        b = sub.add_parser(name)
        b.add_argument("--source", required=True)
        b.add_argument("--warehouse", required=True)
        if name == "build-education":
            b.add_argument("--delivery", help="a folder of CSV files to land as well")
        if name == "build-monthly":
            b.add_argument("--month", help="load only this month again, such as 2024-03")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session("starmart", master=args.master, conf=conf)
    if args.command == "run":
        result = JOBS[args.job](spark, args.source)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(20, truncate=False)
    elif args.command == "build-education":
        wh = warehouse.EducationWarehouse(spark, args.warehouse)
        if not wh.has_landing():
            wh.seed_landing(education_raw(spark, args.source))
        wh.ingest(education_uploads(spark, args.source))
        if args.delivery:
            wh.ingest_folder(args.delivery)
        wh.rebuild()
        wh.row_counts().show(truncate=False)
    elif args.command == "build-monthly":
        wh = monthly.MonthlyWarehouse(spark, args.warehouse, args.source)
        if args.month:
            wh.reload(args.month)
        else:
            wh.build()
    else:
        wh = warehouse.MetricsWarehouse(spark, args.warehouse)
        wh.build(metrics.landed_sources(spark, args.source))
        wh.row_counts().show(truncate=False)


if __name__ == "__main__":
    main()
