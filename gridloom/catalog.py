"""Registry of jobs that can be run by name."""

from __future__ import annotations

from gridloom.plans.analytics.demand import (
    country_peak_loads,
    demand_by_income_class,
    forecast_accuracy,
    load_profile_by_day_type,
)
from gridloom.plans.analytics.generation import (
    daily_zone_energy,
    generation_mix_monthly,
    residual_load,
    wind_power_curve,
)
from gridloom.plans.analytics.prices import (
    capture_prices,
    load_price_quantiles,
    negative_price_episodes,
    price_coupling_groups,
)
from gridloom.plans.analytics.star_report import star_rollup_report
from gridloom.plans.analytics.weather_response import (
    degree_day_demand,
    load_by_weather_condition,
    robust_temperature_slope,
    weather_normalised_load,
)
from gridloom.plans.dimensions.calendar import dim_date_build, observed_time_dimension
from gridloom.plans.dimensions.history import (
    dimension_history_run,
    scd2_change_log,
    scd2_profile_history,
    scd2_zone_merge,
)
from gridloom.plans.dimensions.keys import dimension_key_extension, zone_version_lookup
from gridloom.plans.dimensions.staging import dimension_staging_run
from gridloom.plans.dimensions.zones import (
    dim_profile_versions,
    dim_weather_zone_build,
    dim_zone_versions,
)
from gridloom.plans.facts.assembly import fact_build
from gridloom.plans.facts.energy import (
    energy_derived_metrics,
    energy_rollup,
    generation_wide_export,
    load_forecast_alignment,
    per_capita_load,
)
from gridloom.plans.facts.locations import location_fact_load, weather_band_report
from gridloom.plans.facts.market import fact_merge_run
from gridloom.plans.facts.restatement import fact_restatement_run
from gridloom.plans.facts.weather import (
    country_weather_merge,
    weather_band_lookup,
    weather_enrichment,
)
from gridloom.plans.indicators.coverage import (
    indicator_coverage,
    indicator_period_grid,
    latest_indicator_values,
    profile_quality_summary,
)
from gridloom.plans.indicators.export import indicator_csv_export
from gridloom.plans.indicators.profiles import (
    indicator_integration,
    profile_repair_and_classes,
)
from gridloom.plans.ingest.cubes import (
    cube_cells,
    indicator_ingest,
    indicator_source_choice,
)
from gridloom.plans.ingest.market import (
    market_document_census,
    market_document_rejects,
    market_ingest,
)
from gridloom.plans.ingest.weather import (
    climate_ingest,
    weather_ingest,
    weather_response_rejects,
    weather_schema_evolution,
)
from gridloom.plans.ingest.wide_feed import wide_feed_load
from gridloom.plans.loads.backfill import historical_backfill, short_zone_codes
from gridloom.plans.loads.incremental import (
    fetch_plan,
    incremental_load,
    pending_run_window,
)
from gridloom.plans.loads.profile_star import profile_star_load
from gridloom.plans.loads.rebuild import fact_typed_load, warehouse_rebuild
from gridloom.plans.loads.upserts import revision_load
from gridloom.plans.models.day_ahead_load import day_ahead_load_model
from gridloom.plans.models.high_price import high_price_classifier
from gridloom.plans.models.load_shapes import load_shape_clusters
from gridloom.plans.models.renewable_output import renewable_output_model
from gridloom.plans.quality.deliveries import (
    delivery_audit,
    distinct_reading_estimates,
    document_reconciliation,
)
from gridloom.plans.quality.gaps import series_gaps, weather_gap_fill
from gridloom.plans.quality.integrity import (
    fact_orphan_keys,
    fact_repair,
    fact_validate_repair,
)
from gridloom.plans.quality.nulls import dimension_null_proofing, fact_null_proofing
from gridloom.plans.quality.outliers import clipped_series_baseline, load_anomalies
from gridloom.plans.quality.staging import (
    column_type_profile,
    staging_null_counts,
    staging_summary,
    staging_table_counts,
)
from gridloom.plans.runs.daily import daily_update_run
from gridloom.plans.runs.full import full_warehouse_run
from gridloom.plans.runs.process_log import overlap_guard_audit, process_runs
from gridloom.plans.runs.versioned import versioned_warehouse_run
from gridloom.streaming.alerts import stream_forecast_alerts
from gridloom.streaming.ingest import (
    stream_document_ingest,
    stream_fact_keys,
    stream_reading_ingest,
)
from gridloom.streaming.marks import stream_high_water_marks
from gridloom.streaming.weather import stream_daily_weather, stream_weather_episodes

AREAS = {
    "End-to-end runs": (
        daily_update_run,
        full_warehouse_run,
        versioned_warehouse_run,
        process_runs,
        overlap_guard_audit,
    ),
    "Ingest": (
        indicator_ingest,
        indicator_source_choice,
        cube_cells,
        market_ingest,
        market_document_rejects,
        market_document_census,
        weather_ingest,
        climate_ingest,
        weather_response_rejects,
        weather_schema_evolution,
        wide_feed_load,
    ),
    "Indicators": (
        indicator_period_grid,
        latest_indicator_values,
        indicator_coverage,
        profile_quality_summary,
        indicator_csv_export,
        indicator_integration,
        profile_repair_and_classes,
    ),
    "Dimensions": (
        dim_date_build,
        observed_time_dimension,
        dimension_history_run,
        scd2_zone_merge,
        scd2_change_log,
        scd2_profile_history,
        dimension_key_extension,
        zone_version_lookup,
        dimension_staging_run,
        dim_zone_versions,
        dim_profile_versions,
        dim_weather_zone_build,
    ),
    "Facts": (
        fact_build,
        energy_rollup,
        energy_derived_metrics,
        load_forecast_alignment,
        per_capita_load,
        generation_wide_export,
        location_fact_load,
        weather_band_report,
        fact_merge_run,
        fact_restatement_run,
        weather_enrichment,
        country_weather_merge,
        weather_band_lookup,
    ),
    "Loads": (
        historical_backfill,
        short_zone_codes,
        incremental_load,
        fetch_plan,
        pending_run_window,
        warehouse_rebuild,
        fact_typed_load,
        revision_load,
        profile_star_load,
    ),
    "Quality": (
        delivery_audit,
        document_reconciliation,
        distinct_reading_estimates,
        series_gaps,
        weather_gap_fill,
        fact_orphan_keys,
        fact_repair,
        fact_validate_repair,
        fact_null_proofing,
        dimension_null_proofing,
        load_anomalies,
        clipped_series_baseline,
        column_type_profile,
        staging_null_counts,
        staging_summary,
        staging_table_counts,
    ),
    "Analytics": (
        forecast_accuracy,
        load_profile_by_day_type,
        country_peak_loads,
        demand_by_income_class,
        daily_zone_energy,
        generation_mix_monthly,
        residual_load,
        wind_power_curve,
        capture_prices,
        load_price_quantiles,
        negative_price_episodes,
        price_coupling_groups,
        star_rollup_report,
        degree_day_demand,
        load_by_weather_condition,
        weather_normalised_load,
        robust_temperature_slope,
    ),
    "Models": (
        day_ahead_load_model,
        high_price_classifier,
        load_shape_clusters,
        renewable_output_model,
    ),
    "Streaming": (
        stream_forecast_alerts,
        stream_reading_ingest,
        stream_document_ingest,
        stream_fact_keys,
        stream_high_water_marks,
        stream_daily_weather,
        stream_weather_episodes,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
