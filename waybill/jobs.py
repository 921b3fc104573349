"""Registry of the jobs exposed by the CLI, grouped by topic."""

from __future__ import annotations

from waybill.journeys.facilities import (
    approx_parcels_handled,
    facility_peak_occupancy,
    loss_hotspots,
)
from waybill.journeys.parcels import bouncing_parcels, parcel_journeys, stuck_parcels
from waybill.journeys.steps import journey_dwell, store_journey_steps
from waybill.journeys.waiting import (
    breach_attribution,
    facility_dwell_percentiles,
    scan_transitions,
)
from waybill.learning.anomalies import unusual_journeys
from waybill.learning.delivery import (
    predict_remaining_hours,
    predict_sla_breach,
    predict_transit_hours,
    score_open_parcels,
)
from waybill.learning.merchants import assign_merchant_clusters, cluster_merchants
from waybill.learning.volume import forecast_facility_volume
from waybill.loading.bulk import load_scans_monthly, load_shipments_monthly
from waybill.loading.corrections import close_delivered_parcels, repair_date_keys
from waybill.loading.customers import overwrite_customers, validate_landed_customers
from waybill.loading.dimensions import overwrite_dimension
from waybill.loading.repair import remove_double_loads
from waybill.loading.scans import (
    append_landed_scans,
    parse_scan_messages,
    retry_quarantined_scans,
)
from waybill.loading.shipments import (
    refresh_throughput_incremental,
    retry_quarantined_shipments,
    upsert_shipments,
    validate_landed_shipments,
)
from waybill.loading.staging import stage_shipment_files
from waybill.loading.versioned import customer_history, service_level_history
from waybill.lookups.changes import shipment_changes
from waybill.lookups.exceptions import carrier_exceptions
from waybill.lookups.extracts import export_shipments_wide, whole_parcel_sample
from waybill.lookups.facts import (
    customer_recent_shipments,
    read_scan_range,
    scan_history,
)
from waybill.lookups.tracking import (
    parcel_position_at_request,
    track_parcel,
    track_parcels,
    tracking_demand,
)
from waybill.network.moves import facility_rank, fastest_routes, network_components
from waybill.network.odds import delivery_odds_by_state
from waybill.planning.calendar import extend_calendar, weighted_day_plan
from waybill.planning.quotas import weighted_carrier_split
from waybill.planning.timetable import planned_journeys
from waybill.plans.build import build_warehouse, generate_warehouse
from waybill.plans.housekeeping import (
    compact_facts,
    expire_months,
    partition_health,
    retired_folders,
)
from waybill.plans.nightly import nightly_load
from waybill.plans.report_library import run_report_library
from waybill.quality.arrivals import feed_lag, volume_anomalies
from waybill.quality.audit import quality_gate, quality_report
from waybill.quality.checks import (
    date_key_mismatch,
    duplicate_tracking,
    negative_transit,
    orphan_carriers,
    orphan_scans,
    sequence_gaps,
    shipment_scan_agreement,
    status_mismatch,
)
from waybill.quality.constraints import (
    check_violations,
    key_violations,
    reference_violations,
    rule_scorecard,
    unroutable_rows,
)
from waybill.quality.profile import profile_facts, table_sizes
from waybill.reports.ad_hoc import run_sql
from waybill.reports.carriers import (
    approx_transit_percentiles,
    carrier_monthly_trend,
    carrier_sla,
    daily_backlog,
    published_carrier_sla,
    sla_breach_counts,
)
from waybill.reports.facilities import (
    capacity_overload_streaks,
    facility_utilisation,
    peak_season_effect,
    weekly_volume,
)
from waybill.reports.hindsight import spend_by_historic_segment, versioned_sla_breaches
from waybill.reports.lanes import approx_heavy_flows, carrier_choice, lane_performance
from waybill.reports.merchants import (
    customer_cohorts,
    customer_spend_concentration,
    customer_totals,
    revenue_cube,
    top_customers_by_region,
)
from waybill.rollup.reconcile import (
    regional_revenue,
    regional_revenue_from_fact,
    regional_revenue_from_rollup,
    rollup_staleness,
)
from waybill.rollup.throughput import daily_facility_throughput, refresh_throughput
from waybill.streaming.scanner_feed import stream_hourly_scan_load, stream_ingest_scans
from waybill.streaming.shipments import (
    stream_facility_throughput,
    stream_upsert_shipments,
)
from waybill.streaming.tracking import (
    stream_parcel_position,
    stream_parcel_silences,
    stream_sla_alerts,
)
from waybill.synthetic.facts import synthetic_scans

JOBS_BY_TOPIC = {
    "Runs and housekeeping": (
        build_warehouse,
        generate_warehouse,
        nightly_load,
        run_report_library,
        expire_months,
        partition_health,
        compact_facts,
        retired_folders,
    ),
    "Loading": (
        load_shipments_monthly,
        load_scans_monthly,
        stage_shipment_files,
        validate_landed_shipments,
        upsert_shipments,
        retry_quarantined_shipments,
        parse_scan_messages,
        append_landed_scans,
        retry_quarantined_scans,
        validate_landed_customers,
        overwrite_customers,
        overwrite_dimension,
        customer_history,
        service_level_history,
        remove_double_loads,
        repair_date_keys,
        close_delivered_parcels,
    ),
    "Rollup": (
        daily_facility_throughput,
        refresh_throughput,
        refresh_throughput_incremental,
        rollup_staleness,
        regional_revenue,
        regional_revenue_from_rollup,
        regional_revenue_from_fact,
    ),
    "Quality": (
        quality_report,
        quality_gate,
        orphan_carriers,
        orphan_scans,
        negative_transit,
        status_mismatch,
        duplicate_tracking,
        sequence_gaps,
        date_key_mismatch,
        shipment_scan_agreement,
        check_violations,
        reference_violations,
        key_violations,
        rule_scorecard,
        unroutable_rows,
        feed_lag,
        volume_anomalies,
        profile_facts,
        table_sizes,
    ),
    "Reports": (
        carrier_sla,
        published_carrier_sla,
        sla_breach_counts,
        versioned_sla_breaches,
        carrier_monthly_trend,
        daily_backlog,
        approx_transit_percentiles,
        customer_totals,
        top_customers_by_region,
        customer_spend_concentration,
        customer_cohorts,
        spend_by_historic_segment,
        revenue_cube,
        facility_utilisation,
        peak_season_effect,
        capacity_overload_streaks,
        weekly_volume,
        lane_performance,
        carrier_choice,
        approx_heavy_flows,
        run_sql,
    ),
    "Lookups and extracts": (
        track_parcel,
        track_parcels,
        parcel_position_at_request,
        tracking_demand,
        scan_history,
        read_scan_range,
        customer_recent_shipments,
        carrier_exceptions,
        export_shipments_wide,
        whole_parcel_sample,
        shipment_changes,
    ),
    "Journeys": (
        journey_dwell,
        store_journey_steps,
        parcel_journeys,
        bouncing_parcels,
        stuck_parcels,
        scan_transitions,
        facility_dwell_percentiles,
        breach_attribution,
        facility_peak_occupancy,
        loss_hotspots,
        approx_parcels_handled,
    ),
    "Network": (
        facility_rank,
        fastest_routes,
        network_components,
        delivery_odds_by_state,
    ),
    "Planning": (
        extend_calendar,
        weighted_day_plan,
        weighted_carrier_split,
        planned_journeys,
        synthetic_scans,
    ),
    "Learning": (
        predict_transit_hours,
        predict_sla_breach,
        predict_remaining_hours,
        score_open_parcels,
        forecast_facility_volume,
        cluster_merchants,
        assign_merchant_clusters,
        unusual_journeys,
    ),
    "Streaming": (
        stream_ingest_scans,
        stream_hourly_scan_load,
        stream_upsert_shipments,
        stream_facility_throughput,
        stream_parcel_position,
        stream_parcel_silences,
        stream_sla_alerts,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
