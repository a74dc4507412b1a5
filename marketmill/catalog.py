"""Registry of jobs by name. Each job takes a SparkSession and a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketmill.analytics import baskets, delivery, estimates, payments, sales, shoppers
from marketmill.cleaning import jobs as cleaning
from marketmill.geo import city_matching, logistics, zips
from marketmill.intake import gate, inspection, outbound
from marketmill.models import categories, demand, recommendations, topics
from marketmill.models import delivery as delivery_models
from marketmill.models import reviews as review_models
from marketmill.plans import (
    audited_load,
    enforced_load,
    monthly_fact,
    order_feed,
    quarantine,
)
from marketmill.quality import coverage
from marketmill.quality import raw as raw_quality
from marketmill.quality import warehouse as warehouse_quality
from marketmill.reports import standing, stored, windows
from marketmill.star import order_fact
from marketmill.star import tables as star

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Cleaning": [
        cleaning.clean_customers,
        cleaning.clean_geolocation,
        cleaning.clean_orders,
        cleaning.clean_order_items,
        cleaning.clean_order_items_standalone,
        cleaning.clean_order_payments,
        cleaning.clean_order_reviews,
        cleaning.clean_products,
        cleaning.clean_sellers,
        cleaning.clean_category_translation,
        cleaning.installments_per_order,
        cleaning.product_length_medians,
        quarantine.etl_run_quarantine,
    ],
    "Star schema": [
        star.dim_date,
        star.dim_customers,
        star.dim_customers_without_geolocation,
        star.dim_products,
        star.dim_products_without_translation,
        star.dim_sellers,
        star.fact_order_items,
        star.fact_from_unenriched_items,
        order_fact.fact_orders,
        star.zip_centroids,
        audited_load.warehouse_load,
        audited_load.warehouse_load_database,
        enforced_load.warehouse_enforce_constraints,
        monthly_fact.fact_month_reload,
    ],
    "Standing reports": [
        standing.report_sales_by_category,
        standing.report_delivery_by_seller,
        standing.report_delivery_by_seller_exact,
        standing.report_orders_by_state,
        stored.reports_from_warehouse,
        windows.customer_sales,
        windows.category_delivery_time,
    ],
    "Data quality": [
        raw_quality.rule_report,
        raw_quality.raw_column_profile,
        warehouse_quality.warehouse_primary_key_check,
        warehouse_quality.warehouse_column_check,
        warehouse_quality.warehouse_foreign_key_check,
        coverage.report_coverage,
    ],
    "CSV exchange": [
        gate.export_intake_status,
        gate.export_rule_report,
        inspection.csv_header_check,
        inspection.csv_bad_cells,
        inspection.csv_read_order_items,
        inspection.csv_read_order_reviews,
        outbound.csv_export_order_reviews,
    ],
    "Sales and shoppers": [
        sales.sales_by_month_and_category,
        sales.sales_by_period_and_state,
        sales.order_value_by_category,
        sales.top_products_per_category,
        sales.product_abc_classes,
        baskets.products_bought_together,
        baskets.product_purchase_groups,
        shoppers.shopper_cohort_retention,
        shoppers.shopper_rfm_scores,
        payments.payment_reconciliation,
        payments.payment_mix_by_month,
    ],
    "Delivery": [
        delivery.seller_scorecard,
        delivery.category_delivery_by_day,
        delivery.delivery_by_lane,
        delivery.order_step_times,
        delivery.open_orders_by_day,
        delivery.review_score_by_delay,
        order_feed.order_status_history,
    ],
    "Geography": [
        logistics.freight_by_distance,
        logistics.seller_coverage_by_zip,
        logistics.delivery_hub_sites,
        zips.zip_city_names,
        zips.zip_geometric_medians,
        city_matching.city_name_matching,
        city_matching.delivery_address_cities,
    ],
    "Estimates": [
        estimates.report_orders_by_state_approx,
        estimates.product_length_medians_approx,
        estimates.delivery_percentiles_approx,
        estimates.shopper_reach_approx,
    ],
    "Models": [
        delivery_models.delivery_time_model,
        delivery_models.late_delivery_model,
        review_models.review_complaint_model,
        topics.review_topics,
        topics.survey_topics,
        categories.product_category_model,
        recommendations.product_recommendations,
        demand.category_demand_forecast,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
