"""Every job of the library by name: each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import checks, daily, flows, forecast, history, network, reports, stations, usage, warehouse

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    out: dict[str, Job] = {
        "stg_subway_hourly": warehouse.run_stg_subway_hourly,
        "stg_bus_hourly": warehouse.run_stg_bus_hourly,
        "stg_daily_ridership": warehouse.run_stg_daily_ridership,
        "stg_bridges_tunnels": warehouse.run_stg_bridges_tunnels,
        "stg_stations": warehouse.run_stg_stations,
        "dim_stations": warehouse.run_dim_stations,
        "dim_calendar": warehouse.run_dim_calendar,
        "int_ridership_daily_by_mode": warehouse.run_int_ridership_daily_by_mode,
        "int_station_daily_totals": warehouse.run_int_station_daily_totals,
        "int_subway_peak_hours": warehouse.run_int_subway_peak_hours,
        "fct_monthly_trends": warehouse.run_fct_monthly_trends,
        "fct_daily_ridership": warehouse.run_fct_daily_ridership,
        "fct_hourly_station_ridership": warehouse.run_fct_hourly_station_ridership,
        "refresh_marts": warehouse.run_refresh_marts,
        "load_latest_subway_hourly": warehouse.run_load_latest_subway_hourly,
        "load_latest_bus_hourly": warehouse.run_load_latest_bus_hourly,
        "load_latest_daily_ridership": warehouse.run_load_latest_daily_ridership,
        "load_latest_bridges_tunnels": warehouse.run_load_latest_bridges_tunnels,
        "load_latest_stations": warehouse.run_load_latest_stations,
        "quality_report": checks.quality_report,
        "land_subway_pages": warehouse.run_land_subway_pages,
        "land_bus_pages": warehouse.run_land_bus_pages,
        "ingest_audit": warehouse.run_ingest_audit,
        "resume_backfill": warehouse.run_resume_backfill,
        "extract_run_report": warehouse.run_extract_run_report,
        "compare_runs_hourly": history.run_compare_runs_hourly,
        "station_snapshot_changes": history.run_station_snapshot_changes,
        "station_history_scd2": history.run_station_history_scd2,
        "merge_subway_hourly_latest": history.run_merge_subway_hourly_latest,
        "incremental_refresh_hourly_mart": history.run_incremental_refresh_hourly_mart,
        "route_connected_components": network.run_route_connected_components,
        "station_hops_from_hub": network.run_station_hops_from_hub,
        "station_pair_distances": network.run_station_pair_distances,
        "nearest_station": network.run_nearest_station,
        "quarantine_bad_hourly_rows": warehouse.run_quarantine_bad_hourly_rows,
        "forecast_daily_ridership": forecast.run_forecast_daily_ridership,
        "daily_refresh": daily.run_daily_refresh,
        "pages_to_hourly_mart": warehouse.pages_to_hourly_mart,
        "publish_raw_versions": warehouse.publish_raw_versions,
        "quality_gate": checks.quality_gate,
        "quality_report_slice": checks.quality_report_slice,
        "station_hours_by_load": usage.station_hours_by_load,
        "trace_landed_rows": usage.trace_landed_rows,
        "active_slots_any_span": usage.active_slots_any_span,
        "station_recovery_ratio": stations.station_recovery_ratio,
        "station_closure_periods": stations.station_closure_periods,
        "conform_station_names": stations.conform_station_names,
        "dashboard_ridership_cube": stations.dashboard_ridership_cube,
        "station_day_types": stations.station_day_types,
        "closure_diversion": flows.closure_diversion,
        "estimate_station_flows": flows.estimate_station_flows,
    }
    for name in ("extract_month_windows", "dedupe_stations_latest", "union_hourly_feeds",
                 "union_raw_by_pattern", "pivot_payment_methods", "unpivot_bridge_classes",
                 "fare_class_values", "normalize_station_columns", "surrogate_keys_hourly",
                 "safe_metrics_station_day", "ridership_histogram", "request_url_breakdown",
                 "bus_route_daily_totals", "bus_route_peak_hours", "borough_hourly_profile",
                 "station_weekday_profile", "top_stations_by_month", "busiest_hour_per_station",
                 "rolling_7day_mode_ridership", "mode_yoy_monthly", "payment_mix_by_borough_month",
                 "daily_vs_hourly_reconciliation", "bridges_weekly_traffic", "bridges_holiday_effect",
                 "station_share_of_borough", "station_hour_grid_fill",
                 "approx_station_hourly_quantiles", "approx_active_station_hours",
                 "bus_route_share_of_day", "station_accessibility_coverage", "bridge_plaza_anomalies",
                 "late_landing_report", "route_hour_load_factor"):
        out[name] = getattr(reports, name)
    for name in checks.CHECKS:
        out[name] = checks.CHECKS[name][0]
    return out
