"""Registry of the jobs and queries that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from tallymill.models import (
    cancellation,
    forecast,
    margins,
    recommendations,
    scoring,
    segments,
)
from tallymill.models import completion as completion_model
from tallymill.plans.exports import completion, rankings, reports, serving
from tallymill.plans.exports import views as export_views
from tallymill.plans.ingest import audit, drift, loads, mixed, repair, routing
from tallymill.plans.orders import customer_orders
from tallymill.plans.orders import views as order_views
from tallymill.plans.retail import baskets, batch, customers, sales, sorting, totals
from tallymill.plans.retail import views as retail_views
from tallymill.plans.text import counts, index
from tallymill.plans.text import sketches as text_sketches
from tallymill.plans.text import views as text_views
from tallymill.plans.viewing import (
    audience,
    capacity,
    catalogue,
    costs,
    integrity,
    networks,
    sketches,
)
from tallymill.plans.warehouse import (
    daily_hours,
    deliveries,
    erasure,
    history,
    retail_star,
    wide,
)
from tallymill.streaming import completion as completion_stream
from tallymill.streaming import feeds as feed_streams
from tallymill.streaming import viewings as viewing_streams


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {
        function.__name__.removeprefix("write_"): function for function in functions
    }


# Jobs that take `(spark, source, target)` and write text files to a new directory.
FILE_JOBS = _index_by_name(
    counts.write_word_count,
    counts.write_word_count_raw,
    counts.write_top_k_words,
    counts.write_words_by_frequency,
    totals.write_profit_by_customer,
    totals.write_sales_by_date_state,
    totals.write_sales_by_date_postal_code,
    totals.write_sales_by_date_category,
    totals.write_order_stats,
    batch.run_retail_jobs,
    sorting.write_sort_by_key_desc,
    customer_orders.write_customer_order_comments,
    customer_orders.write_union_tagged_sources,
    rankings.write_top_titles_by_hours,
    rankings.write_cost_per_viewing_hour,
    completion.write_completion_rate_by_genre_country,
    serving.write_viewing_cost_by_hour_of_day,
    reports.write_report_top_titles,
    reports.write_report_cost_per_hour,
    reports.write_report_completion,
    routing.write_route_by_field_count,
    mixed.run_mixed_folder_jobs,
    repair.write_repair_title_lines,
)

# Jobs that take `(spark, source, store_path)`, create or update a store, and return its main result.
STORE_JOBS = _index_by_name(
    loads.load_retail_files,
    loads.load_order_files,
    loads.load_viewing_files,
    deliveries.upsert_titles,
    deliveries.merge_viewing_deliveries,
    history.member_history,
    daily_hours.refresh_daily_title_hours,
    wide.wide_viewings,
    erasure.erase_cancelled_members,
    retail_star.build_retail_star,
    index.build_word_index,
    sketches.approx_monthly_reach,
    feed_streams.stream_word_count,
    feed_streams.stream_sales_by_date_category,
    feed_streams.stream_customer_order_comments,
    viewing_streams.stream_dedup_viewings,
    viewing_streams.stream_top_titles,
    viewing_streams.stream_hourly_viewing_cost,
    viewing_streams.stream_member_sessions,
    completion_stream.stream_completion_rate,
    recommendations.recommend_titles,
    completion_model.predict_completion,
    scoring.score_completion,
    cancellation.predict_cancellation,
    segments.member_taste_segments,
    forecast.forecast_category_sales,
)

# Queries that take `(spark, source)` and return a typed DataFrame.
QUERIES = _index_by_name(
    counts.word_count,
    counts.word_count_raw,
    counts.word_count_unicode,
    counts.top_k_words,
    counts.words_by_frequency,
    counts.top_words_per_file,
    index.look_up_word,
    text_sketches.approx_frequent_words,
    totals.profit_by_customer,
    totals.sales_by_date_state,
    totals.sales_by_date_postal_code,
    totals.sales_by_date_category,
    totals.order_stats,
    sorting.sort_by_key_desc,
    sales.sales_rollup,
    sales.top_products_per_state,
    sales.moving_category_sales,
    sales.shipping_delays,
    customers.customer_value_scores,
    baskets.products_bought_together,
    baskets.frequent_sub_category_sets,
    margins.discount_margin_model,
    customer_orders.customer_order_comments,
    customer_orders.customer_order_summary,
    customer_orders.comment_words_by_segment,
    customer_orders.union_tagged_sources,
    rankings.top_titles_by_hours,
    rankings.cost_per_viewing_hour,
    rankings.cost_summary,
    completion.completion_rate_by_genre_country,
    completion.join_coverage,
    serving.viewing_cost_by_hour_of_day,
    reports.report_top_titles,
    reports.report_cost_per_hour,
    reports.report_completion,
    routing.route_by_field_count,
    audit.input_file_audit,
    repair.repair_title_lines,
    drift.plain_split_profit_drift,
    catalogue.top_titles_per_country,
    catalogue.weekly_title_chart,
    catalogue.hours_by_any_genre,
    catalogue.title_launch_performance,
    catalogue.catalogue_concentration,
    costs.film_cost_ratings,
    costs.original_vs_licensed_cost,
    costs.viewing_cost_by_local_hour,
    costs.hours_by_plan_at_time,
    capacity.peak_concurrent_viewings,
    audience.rolling_active_members,
    audience.cohort_retention,
    audience.first_viewing_per_pair,
    audience.completion_cube,
    audience.member_viewing_profile,
    audience.viewing_abroad,
    audience.plan_changes,
    integrity.unmatched_viewing_keys,
    integrity.delivery_quality,
    integrity.member_data_issues,
    networks.co_viewed_titles,
    networks.title_flow_rank,
    networks.shared_device_groups,
    sketches.approx_viewers_per_title,
    sketches.approx_watch_time_quantiles,
    sketches.approx_genre_audience_overlap,
    recommendations.score_titles,
    cancellation.score_cancellation,
)

# Queries that expose an individual stage of a job.
VIEWS = _index_by_name(
    text_views.corpus_tokens,
    text_views.cleaned_spellings,
    text_views.long_words,
    text_views.vocabulary,
    text_views.common_tokens,
    text_views.top_long_words,
    text_views.tokens_in_byte_order,
    text_views.word_count_output,
    audit.data_lines,
    drift.plain_split_widths,
    retail_views.sale_fields,
    retail_views.order_items,
    retail_views.readable_profits,
    retail_views.profit_by_customer_id,
    retail_views.most_profitable_customers,
    retail_views.least_profitable_customers,
    retail_views.sales_by_state_category,
    retail_views.customer_product_stats,
    retail_views.labelled_state_sales,
    retail_views.labelled_order_stats,
    order_views.order_fields,
    order_views.matching_records,
    export_views.viewing_fields,
    export_views.timed_viewings,
    export_views.film_records,
    export_views.genre_records,
    export_views.title_names,
    export_views.short_title_names,
    export_views.hours_per_title,
    export_views.labelled_hours,
    export_views.watched_titles,
    export_views.named_title_seconds,
    export_views.all_titles_by_hours,
    export_views.film_costs,
    export_views.film_hourly_costs,
    export_views.film_stars,
    export_views.labelled_film_costs,
    export_views.best_and_worst_film,
    export_views.counted_viewings,
    export_views.viewings_with_genre_country,
    export_views.attempt_rates,
    export_views.ranked_attempt_rates,
    export_views.labelled_attempt_rates,
)
