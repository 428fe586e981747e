"""Compare every query expressible in SQL with its reference SQL on realistic, edge-case and empty input."""

import pytest

from cratehouse.queries import (
    analysis,
    dashboard,
    extraction,
    increments,
    linkage,
    popularity,
    quality,
    silver,
    streams,
    warehouse,
)
from tests.support import assert_matches_sql

CASES = [
    (extraction.bronze_records, extraction.BRONZE_RECORDS_SQL),
    (extraction.export_csv_sample, extraction.FIRST_RECORDS_SQL),
    (extraction.infer_csv_types, extraction.FIELD_TYPES_SQL),
    (extraction.parse_csv_deliveries, extraction.PARSED_DELIVERIES_SQL),
    (extraction.lookup_worklists, extraction.WORKLISTS_SQL),
    (extraction.track_id_batches, extraction.TRACK_ID_BATCHES_SQL),
    (extraction.lookup_outcomes, extraction.LOOKUP_OUTCOMES_SQL),
    (extraction.extract_artist_origins, extraction.ARTIST_ORIGINS_SQL),
    (extraction.resolve_track_ids, extraction.RESOLVED_ITEMS_SQL),
    (extraction.extract_live_features, extraction.LIVE_FEATURES_SQL),
    (silver.typed_listings, silver.TYPED_LISTINGS_SQL),
    (silver.year_spellings, silver.YEAR_SPELLINGS_SQL),
    (silver.unaccented_names, silver.UNACCENTED_NAMES_SQL),
    (silver.artist_keys, silver.ARTIST_KEYS_SQL),
    (silver.kept_listings, silver.DEDUPLICATED_LISTINGS_SQL),
    (silver.clean_tracks, silver.CLEAN_TRACKS_SQL),
    (silver.artist_origins, silver.ORIGINS_SQL),
    (silver.matched_tracks, silver.MATCHED_TRACKS_SQL),
    (silver.match_coverage, silver.MATCH_COVERAGE_SQL),
    (silver.match_without_lookup, silver.UNMATCHED_TRACKS_SQL),
    (silver.featured_artist_rematch, silver.LEAD_ARTIST_PLACES_SQL),
    (quality.quality_report, quality.QUALITY_METRICS_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.row_contract_violations, quality.CONTRACT_VIOLATIONS_SQL),
    (quality.key_gate, quality.KEY_CHECKS_SQL),
    (quality.layer_reconciliation, quality.LAYER_RECONCILIATION_SQL),
    (quality.duplicate_conflicts, quality.DUPLICATE_CONFLICTS_SQL),
    (quality.ambiguous_artists, quality.AMBIGUOUS_ARTISTS_SQL),
    (quality.lookup_gaps, quality.LOOKUP_GAPS_SQL),
    (warehouse.dim_genre, warehouse.DIM_GENRE_SQL),
    (warehouse.dim_time, warehouse.DIM_TIME_SQL),
    (warehouse.dim_region, warehouse.DIM_REGION_SQL),
    (warehouse.dim_artist, warehouse.DIM_ARTIST_SQL),
    (warehouse.track_numbers, warehouse.TRACK_NUMBERS_SQL),
    (warehouse.popularity_snapshot, warehouse.POPULARITY_SNAPSHOT_SQL),
    (warehouse.build_warehouse, warehouse.TRACK_FACT_SQL),
    (warehouse.validate_load, warehouse.LOAD_METRICS_SQL),
    (warehouse.warehouse_sql, warehouse.GENRES_BY_COUNTRY_AND_DECADE_SQL),
    (warehouse.feature_popularity_pairs, warehouse.POPULARITY_PAIRS_SQL),
    (warehouse.facts_with_genre, warehouse.FACTS_WITH_GENRE_SQL),
    (warehouse.facts_with_country, warehouse.FACTS_WITH_COUNTRY_SQL),
    (dashboard.overview_kpis, dashboard.OVERVIEW_SQL),
    (dashboard.feature_correlation, dashboard.FEATURE_CORRELATION_SQL),
    (dashboard.yearly_trend, dashboard.YEARLY_TREND_SQL),
    (dashboard.country_signature, dashboard.COUNTRY_SIGNATURE_SQL),
    (dashboard.genre_ranking, dashboard.GENRE_RANKING_SQL),
    (dashboard.genre_profile, dashboard.GENRE_PROFILE_SQL),
    (dashboard.genre_heatmap, dashboard.GENRE_HEATMAP_SQL),
    (dashboard.top_tracks, dashboard.TOP_TRACKS_SQL),
    (dashboard.dashboard_cube, dashboard.SUMMARY_CUBE_SQL),
    (analysis.decade_trend, analysis.DECADE_TREND_SQL),
    (analysis.correlation_by_genre, analysis.CORRELATION_BY_GENRE_SQL),
    (analysis.genre_separability, analysis.GENRE_SEPARABILITY_SQL),
    (analysis.genre_distances, analysis.GENRE_DISTANCES_SQL),
    (analysis.origin_coverage_bias, analysis.ORIGIN_COVERAGE_BIAS_SQL),
    (analysis.country_signature_adjusted, analysis.ADJUSTED_COUNTRY_SIGNATURE_SQL),
    (analysis.artist_profiles, analysis.ARTIST_PROFILES_SQL),
    (analysis.heavy_artist_keys, analysis.HEAVY_ARTIST_KEYS_SQL),
    (analysis.live_feature_crosscheck, analysis.LIVE_CROSSCHECK_SQL),
    (analysis.catalog_feature_crosscheck, analysis.CATALOG_CROSSCHECK_SQL),
    (popularity.track_isrc, popularity.RECORDING_CODES_SQL),
    (popularity.popularity_refresh, popularity.REFRESHED_POPULARITY_SQL),
    (popularity.popularity_history, popularity.POPULARITY_HISTORY_SQL),
    (popularity.audience_fact, popularity.AUDIENCE_FACT_SQL),
    (popularity.popularity_vs_audience, popularity.POPULARITY_VS_AUDIENCE_SQL),
    (popularity.consolidate_sources, popularity.CONSOLIDATED_TRACKS_SQL),
    (increments.silver_upsert, increments.MERGED_TRACKS_SQL),
    (increments.warehouse_increment, increments.EXTENDED_FACTS_SQL),
    (increments.stale_dimension_orphans, increments.STALE_KEYS_SQL),
    (increments.artist_lookup_merge, increments.MERGED_ORIGINS_SQL),
    (linkage.artist_identity_clusters, linkage.ARTIST_CLUSTERS_SQL),
    (linkage.recording_clusters, linkage.RECORDING_CLUSTERS_SQL),
    (streams.stream_bronze_ingest, streams.DELIVERED_BRONZE_SQL),
    (streams.stream_quality_gate, streams.FILE_VERDICTS_SQL),
    (streams.stream_silver_tracks, streams.LIVE_TRACKS_SQL),
    (streams.stream_yearly_trend, streams.YEARLY_MEANS_SQL),
    (streams.stream_genre_popularity, streams.DAILY_GENRE_POPULARITY_SQL),
    (streams.stream_feature_pairing, streams.FEATURE_PAIRS_SQL),
]


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, request, inputs, query, sql):
    folder = request.getfixturevalue(inputs)
    assert_matches_sql(query(spark, folder), sql, folder)
