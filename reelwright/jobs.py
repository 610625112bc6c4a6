"""Registry of CLI jobs, grouped by topic."""

from reelwright.plans import (
    answers,
    call_audits,
    catalog,
    credits,
    ensembles,
    features,
    importing,
    ingest,
    logits,
    lookups,
    profiles,
    score_files,
    tabular_models,
    text_models,
    titles,
)
from reelwright.streaming import arrivals, calls, labelling, scores

TOPICS = {
    "Predicting": [
        ensembles.classify_end_to_end,
        ensembles.score_titles,
        ensembles.score_with_saved_blend,
        ensembles.choose_best_submission,
        ensembles.stacked_submission,
        text_models.text_model_submission,
        tabular_models.baseline_submission,
        score_files.ensemble_submission,
        tabular_models.score_with_saved_model,
    ],
    "Loading files": [
        importing.import_delivered_files,
        ingest.load_train_shards,
        ingest.shard_shapes,
        ingest.shard_column_types,
        ingest.append_delivered_titles,
        ingest.upsert_train_titles,
        ingest.json_records_scan,
        ingest.json_columns_scan,
        catalog.catalog_csv_roundtrip,
    ],
    "Cleaning titles": [
        titles.typed_titles,
        titles.title_match_keys,
        titles.transliterate_titles,
        credits.clean_titles_with_credits,
        credits.clean_delivered_titles,
        credits.credit_link_audit,
        credits.person_label_rates,
    ],
    "Matching the catalog": [
        catalog.prepare_catalog,
        catalog.catalog_title_search,
        catalog.catalog_genre_tags,
        catalog.attach_catalog_genres,
        catalog.attach_genres_keep_remakes,
        catalog.attach_genres_transliterated,
        catalog.catalog_match_report,
        catalog.distinct_genres,
        catalog.kept_genre_slots,
    ],
    "Enriching": [
        lookups.enrich_lookup,
        lookups.enrich_retry_rounds,
        lookups.expand_lookup_fields,
        lookups.award_keyword_flag,
        answers.render_prompts,
        answers.enrich_plots_awards,
        answers.enrich_with_client,
        answers.enrich_client_restart,
        answers.enrich_resumable,
        answers.missing_plots,
        call_audits.enrichment_coverage,
        call_audits.awards_agreement,
        call_audits.retry_wait_audit,
    ],
    "Profiling": [
        profiles.key_audit,
        profiles.approx_key_audit,
        profiles.repeated_title_ids,
        profiles.null_profile,
        profiles.split_column_stats,
        profiles.approx_column_quantiles,
        profiles.plot_length_histogram,
        profiles.preview_rows,
    ],
    "Building features": [
        features.feature_table,
        features.retag_with_custom_rules,
        features.tree_features,
        features.baseline_features,
        features.year_range_indicators,
        features.impute_and_scale,
        features.impute_and_scale_per_split,
        features.tag_vocabulary,
        features.genre_multi_hot,
        features.tag_drift,
        features.top_correlated_genres,
        features.correlation_matrix,
        text_models.tokenize_plots,
    ],
    "Training": [
        titles.shuffled_split,
        titles.random_split,
        text_models.text_classifier_holdout,
        text_models.text_classifier_replicas,
        text_models.out_of_fold_text_scores,
        text_models.text_learning_curve,
        tabular_models.boosted_trees_holdout,
        tabular_models.random_forest_holdout,
        tabular_models.logistic_weights,
        tabular_models.model_leaderboard,
        tabular_models.model_roundtrip,
        ensembles.stacked_input_correlations,
    ],
    "Evaluating models trained elsewhere": [
        text_models.score_with_exported_encoder,
        logits.logits_to_scores,
        logits.epoch_metrics,
        logits.confusion_matrix,
        logits.classification_report,
        logits.score_file_sink,
        score_files.attach_scores,
        score_files.score_file_audit,
        score_files.ensemble_evaluation,
        score_files.threshold_sweep,
        score_files.model_agreement,
    ],
    "Streaming": [
        arrivals.stream_shard_ingest,
        arrivals.stream_feature_rows,
        labelling.stream_label_files,
        calls.stream_lookup_upsert,
        calls.stream_call_failures,
        scores.stream_plot_scores,
        scores.stream_score_blend,
    ],
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
