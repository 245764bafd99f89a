"""The (plan function, reference SQL) pairs the oracle tests compare."""

from tessera.plans import accounts, customers, heroes, movies, numbers, patients, posts, retail, streams, text

PAIRS = [
    (text.word_frequency, text.WORD_FREQUENCY_SQL),
    (text.text_line_tokens, text.TEXT_TOKENS_SQL),
    (text.top_text_words, text.TOP_TEXT_WORDS_SQL),
    (text.text_token_totals, text.TEXT_TOKEN_TOTALS_SQL),
    (numbers.row_number_statistics, numbers.ROW_NUMBER_STATISTICS_SQL),
    (numbers.number_rows_rendered, numbers.NUMBER_ROWS_RENDERED_SQL),
    (heroes.ingest_record_lines, heroes.INGEST_RECORD_LINES_SQL),
    (heroes.hero_count_and_kills, heroes.HERO_COUNT_AND_KILLS_SQL),
    (heroes.hero_top_kills, heroes.HERO_TOP_KILLS_SQL),
    (posts.post_language_counts, posts.POST_LANGUAGE_COUNTS_SQL),
    (posts.post_top_clients, posts.POST_TOP_CLIENTS_SQL),
    (posts.posts_by_author, posts.POSTS_BY_AUTHOR_SQL),
    (posts.post_nested_fields, posts.POST_NESTED_FIELDS_SQL),
    (posts.author_post_counts, posts.AUTHOR_POST_COUNTS_SQL),
    (posts.language_member_counts, posts.LANGUAGE_MEMBER_COUNTS_SQL),
    (posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    (posts.post_word_frequency, posts.POST_WORD_FREQUENCY_SQL),
    (posts.daily_post_counts, posts.DAILY_POST_COUNTS_SQL),
    (posts.post_redelivery_stats, posts.POST_REDELIVERY_STATS_SQL),
    (posts.client_language_counts, posts.CLIENT_LANGUAGE_COUNTS_SQL),
    (retail.retail_invoice_codes, retail.RETAIL_INVOICE_CODES_SQL),
    (retail.stock_code_descriptions, retail.STOCK_CODE_DESCRIPTIONS_SQL),
    (retail.stock_code_labels, retail.STOCK_CODE_LABELS_SQL),
    (retail.invoice_baskets, retail.INVOICE_BASKETS_SQL),
    (retail.basket_size_histogram, retail.BASKET_SIZE_HISTOGRAM_SQL),
    (retail.top_stock_codes, retail.TOP_STOCK_CODES_SQL),
    (retail.country_invoice_counts, retail.COUNTRY_INVOICE_COUNTS_SQL),
    (retail.customer_activity, retail.CUSTOMER_ACTIVITY_SQL),
    (retail.monthly_invoice_counts, retail.MONTHLY_INVOICE_COUNTS_SQL),
    (retail.description_conflicts, retail.DESCRIPTION_CONFLICTS_SQL),
    (retail.retail_frequent_itemsets, retail.RETAIL_FREQUENT_ITEMSETS_SQL),
    (retail.retail_basket_rules, retail.RETAIL_BASKET_RULES_SQL),
    (retail.labelled_association_rules_top, retail.LABELLED_ASSOCIATION_RULES_TOP_SQL),
    (retail.itemsets_by_country, retail.ITEMSETS_BY_COUNTRY_SQL),
    (retail.sampled_frequent_itemsets, retail.SAMPLED_FREQUENT_ITEMSETS_SQL),
    (patients.patient_column_profile, patients.PATIENT_COLUMN_PROFILE_SQL),
    (patients.ingest_patient_records, patients.INGEST_PATIENT_RECORDS_SQL),
    (patients.patient_label_index, patients.PATIENT_LABEL_INDEX_SQL),
    (patients.patient_feature_vectors, patients.PATIENT_FEATURE_VECTORS_SQL),
    (patients.patient_train_test_split, patients.PATIENT_TRAIN_TEST_SPLIT_SQL),
    (patients.glucose_threshold_accuracy, patients.GLUCOSE_THRESHOLD_ACCURACY_SQL),
    (patients.glucose_roc_area, patients.GLUCOSE_ROC_AREA_SQL),
    (patients.glucose_pr_area, patients.GLUCOSE_PR_AREA_SQL),
    (movies.ingest_rating_lines, movies.INGEST_RATING_LINES_SQL),
    (movies.ingest_own_rating_lines, movies.INGEST_OWN_RATING_LINES_SQL),
    (movies.ingest_movie_catalog, movies.INGEST_MOVIE_CATALOG_SQL),
    (movies.rating_catalog_summary, movies.RATING_CATALOG_SUMMARY_SQL),
    (movies.ratings_with_titles, movies.RATINGS_WITH_TITLES_SQL),
    (movies.ratings_with_personal, movies.RATINGS_WITH_PERSONAL_SQL),
    (movies.rating_train_test_split, movies.RATING_TRAIN_TEST_SPLIT_SQL),
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.user_rating_counts, movies.USER_RATING_COUNTS_SQL),
    (movies.genre_rating_stats, movies.GENRE_RATING_STATS_SQL),
    (movies.movie_mean_rmse, movies.MOVIE_MEAN_RMSE_SQL),
    (movies.ratings_first_rows, movies.RATINGS_FIRST_ROWS_SQL),
    (movies.repeated_rating_lines, movies.REPEATED_RATING_LINES_SQL),
    (movies.ratings_latest, movies.RATINGS_UPSERT_LATEST_SQL),
    (movies.line_validation_summary, movies.LINE_VALIDATION_SUMMARY_SQL),
    (retail.rule_lift_report, retail.RULE_LIFT_REPORT_SQL),
    (retail.customer_cohort_retention, retail.CUSTOMER_COHORT_RETENTION_SQL),
    (streams.stream_word_frequency, text.WORD_FREQUENCY_SQL),
    (streams.stream_client_counts, streams.STREAM_CLIENT_COUNTS_SQL),
    (streams.stream_hourly_post_counts, streams.STREAM_HOURLY_POST_COUNTS_SQL),
    (streams.stream_post_dedup, streams.STREAM_POST_DEDUP_SQL),
    (streams.stream_rating_ingest, movies.INGEST_RATING_LINES_SQL),
    (streams.stream_rating_latest, movies.RATINGS_UPSERT_LATEST_SQL),
    (streams.stream_invoice_baskets, retail.INVOICE_BASKETS_SQL),
    (streams.stream_closed_invoices, streams.STREAM_CLOSED_INVOICES_SQL),
    (movies.similar_movies, movies.SIMILAR_MOVIES_SQL),
    (customers.refund_matching, customers.REFUND_MATCHING_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (posts.weekly_trending_hashtags, posts.WEEKLY_TRENDING_HASHTAGS_SQL),
    (customers.revenue_cube, customers.REVENUE_CUBE_SQL),
    (customers.description_history, customers.DESCRIPTION_HISTORY_SQL),
    (accounts.mention_triangles, accounts.MENTION_TRIANGLES_SQL),
]
