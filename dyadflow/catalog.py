"""Every named query of the library, for the command line and for callers that
look queries up by name.  Each value takes (spark, tables_folder).
"""

from __future__ import annotations

from dyadflow.plans import models, profiles, archive, evaluation, feed, forecast, graph, linkage, logs, quality, relations, sampling, streams

QUERIES = {
    "feed_monthly_counts": feed.feed_monthly_counts,
    "feed_header_tally": feed.feed_header_tally,
    "feed_rejected_lines": feed.feed_rejected_lines,
    "feed_file_inventory": feed.feed_file_inventory,
    "lookup_tables_load": feed.lookup_tables_load,
    "dyad_report": feed.dyad_report,
    "dyad_report_no_descriptions": feed.dyad_report_no_descriptions,
    "dyad_report_unbounded": feed.dyad_report_unbounded,
    "dyad_report_keyed": feed.dyad_report_keyed,
    "archive_monthly_counts": archive.archive_monthly_counts,
    "archive_dyad_report": archive.archive_dyad_report,
    "revision_summary": archive.revision_summary,
    "top_dyads_per_month": archive.top_dyads_per_month,
    "dyad_month_change": archive.dyad_month_change,
    "dyad_rolling_quarter": archive.dyad_rolling_quarter,
    "country_conflict_quartiles": archive.country_conflict_quartiles,
    "region_rollup": archive.region_rollup,
    "root_cube": archive.root_cube,
    "region_crosstab": archive.region_crosstab,
    "root_year_pivot": archive.root_year_pivot,
    "reciprocal_dyads": archive.reciprocal_dyads,
    "one_way_dyads": archive.one_way_dyads,
    "events_without_story": archive.events_without_story,
    "story_event_coverage": archive.story_event_coverage,
    "story_language_pairs": archive.story_language_pairs,
    "publisher_share_by_root": archive.publisher_share_by_root,
    "distinct_targets_exact": archive.distinct_targets_exact,
    "distinct_targets_approx": archive.distinct_targets_approx,
    "frequent_codes": archive.frequent_codes,
    "code_histogram_explicit": archive.code_histogram,
    "geo_grid_counts": archive.geo_grid_counts,
    "event_text_word_count": archive.event_text_word_count,
    "duplicate_deliveries_by_file": archive.duplicate_deliveries_by_file,
    "country_root_profiles": archive.country_root_profiles,
    "column_null_profile": quality.column_null_profile,
    "numeric_describe": quality.numeric_describe,
    "intensity_stats_by_root": quality.intensity_stats_by_root,
    "intensity_score_correlation": quality.intensity_score_correlation,
    "intensity_error_eval": quality.intensity_error_eval,
    "intensity_histogram": quality.intensity_histogram,
    "intensity_density": quality.intensity_density,
    "chi_square_region_root": quality.chi_square_region_root,
    "ks_intensity_normal": quality.ks_intensity_normal,
    "conflict_score_auc": evaluation.conflict_score_auc,
    "coder_consistency_eval": evaluation.coder_consistency_eval,
    "partner_ranking_eval": evaluation.partner_ranking_eval,
    "intensity_quantiles": sampling.intensity_quantiles,
    "intensity_quantile_buckets": sampling.intensity_quantile_buckets,
    "conflict_total_estimate": sampling.conflict_total_estimate,
    "stratified_event_sample": sampling.stratified_event_sample,
    "train_test_split": sampling.train_test_split,
    "root_index_encoding": sampling.root_index_encoding,
    "sector_feature_selection": sampling.sector_feature_selection,
    "actor_affiliation_asof": linkage.actor_affiliation_asof,
    "actor_mismatch_by_country": linkage.actor_mismatch_by_country,
    "events_near_capitals": linkage.events_near_capitals,
    "partner_summary": linkage.partner_summary,
    "conflict_subgraph_top": linkage.conflict_subgraph_top,
    "country_name_variants": linkage.country_name_variants,
    "access_log_summary": logs.access_log_summary,
    "report_query_ranges": logs.report_query_ranges,
    "dyad_pagerank": graph.dyad_pagerank,
    "dyad_pagerank_converged": graph.dyad_pagerank_converged,
    "country_components": graph.country_components,
    "country_triangles": graph.country_triangles,
    "country_hops": graph.country_hops,
    "country_reachability": graph.country_reachability,
    "event_stream_latest_counts": streams.event_stream_latest_counts,
    "stream_running_dyad_totals": streams.stream_running_dyad_totals,
    "stream_daily_root_counts": streams.stream_daily_root_counts,
    "stream_sliding_conflict": streams.stream_sliding_conflict,
    "stream_dyad_first_last": streams.stream_dyad_first_last,
    "stream_actor_sessions": streams.stream_actor_sessions,
    "stream_late_arrivals": streams.stream_late_arrivals,
    "stream_watermark_daily_counts": streams.stream_watermark_daily_counts,
    "stream_publisher_blocklist": streams.stream_publisher_blocklist,
    "stream_score_rank": streams.stream_score_rank,
    "stream_query_metrics": streams.stream_query_metrics,
    "stream_event_story_join": streams.stream_event_story_join,
    "event_feed_union": streams.event_feed_union,
    "publisher_welch_test": streams.publisher_welch_test,
    "country_profile_correlation": profiles.country_profile_correlation,
    "profile_matrix_product": profiles.profile_matrix_product,
    "country_profile_similarity": profiles.country_profile_similarity,
    "profile_gram_covariance": profiles.profile_gram_covariance,
    "profile_svd": profiles.profile_svd,
    "country_profile_scaled": profiles.country_profile_scaled,
    "country_profile_pca": profiles.country_profile_pca,
    "country_kmeans": profiles.country_kmeans,
    "root_text_classifier": models.root_text_classifier,
    "conflict_text_logistic": models.conflict_text_logistic,
    "conflict_tree_model": models.conflict_tree_model,
    "intensity_regression": models.intensity_regression,
    "intensity_isotonic": models.intensity_isotonic,
    "model_tuning": models.model_tuning,
    "event_count_glm": models.event_count_glm,
    "dyad_conflict_survival": models.dyad_conflict_survival,
    "country_power_clusters": models.country_power_clusters,
    "event_location_mixture": models.event_location_mixture,
    "country_code_recommend": models.country_code_recommend,
    "sector_itemsets": models.sector_itemsets,
    "sector_rules": models.sector_rules,
    "dyad_root_sequences": models.dyad_root_sequences,
    "stream_intensity_regression": streams.stream_intensity_regression,
    "stream_location_kmeans": streams.stream_location_kmeans,
    "dyad_report_rejects": feed.dyad_report_rejects,
    "feed_archive_reconciliation": archive.feed_archive_reconciliation,
    "conflict_model_comparison": models.conflict_model_comparison,
    "dyad_cogroup_lists": archive.dyad_cogroup_lists,
    "archive_change_log": archive.archive_change_log,
    "counts_as_known": relations.counts_as_known,
    "dyad_relation_turns": relations.dyad_relation_turns,
    "hostile_response_times": relations.hostile_response_times,
    "dyad_year_panel": relations.dyad_year_panel,
    "conflict_surge_alerts": relations.conflict_surge_alerts,
    "actor_id_backfill": linkage.actor_id_backfill,
    "feed_events_load": feed.feed_events_load,
    "publisher_intensity_effects": models.publisher_intensity_effects,
    "violence_incidents": linkage.violence_incidents,
    "coder_review_sample": sampling.coder_review_sample,
    "report_range_answers": logs.report_range_answers,
    "report_range_actors": logs.report_range_actors,
    "actor_sector_eval": evaluation.actor_sector_eval,
    "dyad_month_basis": profiles.dyad_month_basis,
    "dyad_conflict_forecast": forecast.dyad_conflict_forecast,
}
