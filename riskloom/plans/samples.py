"""Typed sample datasets (business review, people, sales pipeline, web analytics).

Each is an uploaded CSV read by position; money columns are fixed decimals
by default and floating point when ``money=DoubleType()`` is passed, as
some copies of these datasets use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.csv_ingest import CsvColumn as C
from riskloom.sources.csv_ingest import read_typed_csv

STATE = "STATE"

BUSINESS_REVIEW = (
    C("date", "Date", "timestamp", "M/d/yyyy"),
    C("customer_id", "Customer ID"),
    C("customer_name", "Customer Name"),
    C("customer_region", "Customer Region", role=STATE),
    C("segment", "Segment"),
    C("service_line", "Service Line"),
    C("revenue_goal", "Revenue Goal", "money"),
    C("billed_amount", "Billed Amount", "money"),
    C("cost", "Cost", "money"),
    C("channel", "Channel"),
    C("distinct_id", "Distinct ID", "long"),
)

PEOPLE_OVERVIEW = (
    C("date", "Date", "timestamp", "yyyy-MM-dd"),
    C("employee_name", "Employee Name"),
    C("employee_id", "Employee ID"),
    C("tenure", "Tenure", "long"),
    C("monthly_compensation", "Monthly Compensation", "money"),
    C("date_of_birth", "Date of Birth", "timestamp", "yyyy-MM-dd"),
    C("gender", "Gender"),
    C("education", "Education"),
    C("event_type", "Event Type"),
    C("region", "Region", role=STATE),
    C("business_function", "Business Function"),
    C("job_family", "Job Family"),
    C("job_level", "Job Level"),
    C("notes", "Notes"),
    C("is_unique", "isUnique"),
)

SALES_PIPELINE = (
    C("date", "Date", "timestamp", "M/d/yyyy"),
    C("salesperson", "Salesperson"),
    C("lead_name", "Lead Name"),
    C("segment", "Segment"),
    C("region", "Region", role=STATE),
    C("target_close", "Target Close", "timestamp", "M/d/yyyy"),
    C("forecasted_monthly_revenue", "Forecasted Monthly Revenue", "long"),
    C("opportunity_stage", "Opportunity Stage"),
    C("weighted_revenue", "Weighted Revenue", "long"),
    C("is_closed", "Is Closed"),
    C("active_item", "ActiveItem"),
    C("is_latest", "IsLatest", "long"),
)

WEB_ANALYTICS = (
    C("date", "Date", "timestamp", "M/d/yyyy"),
    C("new_visitors_seo", "New visitors SEO", "long"),
    C("new_visitors_cpc", "New visitors CPC", "long"),
    C("new_visitors_social_media", "New visitors Social Media", "long"),
    C("return_visitors", "Return visitors", "long"),
    C("twitter_mentions", "Twitter mentions", "long"),
    C("twitter_followers_adds", "Twitter followers adds", "long"),
    C("twitter_followers_cumulative", "Twitter followers cumulative", "long"),
    C("mailing_list_adds", "Mailing list adds ", "long"),
    C("mailing_list_cumulative", "Mailing list cumulative", "long"),
    C("website_pageviews", "Website Pageviews", "long"),
    C("website_visits", "Website Visits", "long"),
    C("website_unique_visits", "Website Unique Visits", "long"),
    C("mobile_uniques", "Mobile uniques", "long"),
    C("tablet_uniques", "Tablet uniques", "long"),
    C("desktop_uniques", "Desktop uniques", "long"),
    C("free_sign_up", "Free sign up", "long"),
    C("paid_conversion", "Paid conversion", "long"),
    C("events", "Events"),
)


def business_review(spark: SparkSession, path: str, money: T.DataType = T.DecimalType(18, 4)) -> DataFrame:
    """Business review sample: dates, money, customer fields."""
    return read_typed_csv(spark, path, BUSINESS_REVIEW, money)


def people_overview(spark: SparkSession, path: str, money: T.DataType = T.DecimalType(18, 4)) -> DataFrame:
    """People overview sample: two dates, tenure, compensation, employee fields."""
    return read_typed_csv(spark, path, PEOPLE_OVERVIEW, money)


def sales_opportunities(spark: SparkSession, path: str) -> DataFrame:
    """Sales pipeline sample: two dates, integer revenue fields, stage fields."""
    return read_typed_csv(spark, path, SALES_PIPELINE)


def web_analytics(spark: SparkSession, path: str) -> DataFrame:
    """Web and social analytics sample: a date and seventeen integer metrics."""
    return read_typed_csv(spark, path, WEB_ANALYTICS)
