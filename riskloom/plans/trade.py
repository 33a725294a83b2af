"""Trade jobs: release coverage, enriched trade flows and the export score.

Reporters release monthly trade records on their own schedule, so a fall in
exported weight may only mean a reporter has not released yet.  The export
score compares a commodity's quarterly export weight with the prior quarter
and corrects it by the change in released record counts behind those facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of, strict_parse, try_iso
from riskloom.functions.scoring import band, clamp
from riskloom.operators.grids import fill_from_periods
from riskloom.operators.joins import full_join_dimension
from riskloom.operators.tables import small_dimension
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

# 6-digit goods code (as text) -> monitored commodity, for exports.
EXPORT_CODE_MAP: tuple[tuple[str, str], ...] = (
    ("100390", "Barley"), ("271113", "LPG"), ("151419", "Canola"), ("100590", "Corn"),
    ("110220", "Corn"), ("110313", "Corn"), ("110423", "Corn"), ("230210", "Corn"),
    ("230310", "Corn"), ("230330", "Corn"), ("270900", "Crude Oil"),
    ("271114", "Ethylene and Other Gases"), ("271019", "Gasoline"), ("271012", "Diesel"),
    ("271020", "Diesel"), ("271112", "LPG"), ("271119", "Petroleum Gases"),
    ("151411", "Rapeseed"), ("230649", "Rapeseed"), ("100630", "Rice"), ("120110", "Soybeans"),
    ("120190", "Soybeans"), ("120810", "Soybeans"), ("150710", "Soybeans"),
    ("150790", "Soybeans"), ("230400", "Soybeans"), ("230800", "Soybeans"),
    ("170199", "Sugar"), ("151790", "Sunflower Oil"), ("230630", "Sunflower Oil"),
    ("100199", "Wheat"), ("110100", "Wheat"), ("110290", "Oats"), ("110311", "Wheat"),
    ("110319", "Oats"), ("110320", "Wheat"), ("230230", "Wheat"), ("230240", "Wheat"),
    ("271320", "Bitumen"), ("271490", "Bitumen"), ("271500", "Bitumen"), ("271410", "Bitumen"),
    ("252310", "Cement"), ("252321", "Cement"), ("252329", "Cement"), ("252330", "Cement"),
    ("252390", "Cement"), ("720110", "Iron Ore"), ("720120", "Iron Ore"),
    ("720150", "Iron Ore"), ("720211", "Iron Ore"), ("720219", "Iron Ore"),
    ("720221", "Iron Ore"), ("720229", "Iron Ore"), ("720241", "Iron Ore"),
    ("720299", "Iron Ore"), ("720310", "Iron Ore"), ("720390", "Iron Ore"), ("310210", "Urea"),
    ("721590", "Steel"), ("721610", "Steel"), ("721631", "Steel"), ("721632", "Steel"),
    ("721633", "Steel"), ("721691", "Steel"), ("721699", "Steel"), ("722530", "Steel"),
    ("720851", "Steel"), ("720890", "Steel"), ("721420", "Steel"), ("730300", "Steel"),
    ("732510", "Steel"), ("732591", "Steel"), ("732599", "Steel"), ("681011", "Concrete"),
    ("681019", "Concrete"), ("071310", "Legumes"), ("071320", "Legumes"),
    ("071331", "Legumes"), ("071332", "Legumes"), ("071333", "Legumes"), ("071334", "Legumes"),
    ("071335", "Legumes"), ("071339", "Legumes"), ("071340", "Legumes"), ("071350", "Legumes"),
    ("071360", "Legumes"), ("071390", "Legumes"), ("160414", "Tuna"), ("190211", "Pasta"),
    ("190219", "Pasta"), ("190220", "Pasta"), ("190230", "Pasta"), ("190240", "Couscous"),
    ("190110", "Infant Formula"), ("210210", "Yeast"), ("210220", "Yeast"),)
# Crude oil exports also stand for Brent; Jet Fuel has no codes but is reported.
FAN_OUT = {"Crude Oil": ("Brent",)}
UNMAPPED_NAMES = ("Brent", "Jet Fuel")
AVAILABILITY_FLAGS = (
    "isoriginalclassification", "isextendedflowcode", "isextendedpartnercode",
    "isextendedpartner2code", "isextendedcmdcode", "isextendedcustomscode", "isextendedmotcode",
)
FLOW_FLAGS = ("isleaf", "isreported", "isaggregate")


def quarter_of_month(month: Column) -> Column:
    """Calendar quarter 1-4 of a month number; NULL outside 1-12."""
    return F.when((month >= 1) & (month <= 12), F.floor((month - F.lit(1)) / F.lit(3)) + F.lit(1)).cast(
        "long"
    )


def export_names() -> list[str]:
    """Every commodity the export score reports, in map order."""
    names = list(dict.fromkeys(name for _, name in EXPORT_CODE_MAP))
    return names + [n for n in UNMAPPED_NAMES if n not in names]


def reporter_quarter_availability(spark: SparkSession, root: str) -> DataFrame:
    """Released record counts per reporter and calendar quarter."""
    configure_session(spark)
    avail = read_feed(spark, root, "trade_availability")
    refyear = F.substring("period", 1, 4).try_cast("long")
    quarter = quarter_of_month(F.substring("period", 5, 2).try_cast("long"))
    return (
        avail.select(
            "reportercode",
            refyear.alias("refyear"),
            quarter.alias("quarter"),
            (refyear * F.lit(10) + quarter).alias("quarter_num"),
            F.col("totalrecords").cast("double").alias("totalrecords"),
        )
        .groupBy("reportercode", "refyear", "quarter", "quarter_num")
        .agg(F.sum("totalrecords").alias("total_records_quarter"))
    )


def export_status(score: Column) -> Column:
    """Status of the coverage-adjusted export score."""
    return band(
        [(score.isNull(), None), (score <= -40, "Red Node"), (score <= -10, "Red"), (score < 0, "Yellow")],
        "Green",
    )


def _change(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNotNull() & (prev > 0), (cur - prev) / prev * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def export_score(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly export weight per commodity against the prior quarter,
    adjusted for the change in released records.

    Facts are flows with a net weight whose code (as plain decimal text)
    is in the code map; the latest fact quarter is dropped as incomplete.
    Facts are reduced per commodity, reporter and quarter before meeting the
    reporter's quarterly availability, so the join sees one row per
    reporter-quarter instead of one per flow.
    """
    configure_session(spark)
    flows = read_feed(spark, root, "trade_flows").where(F.col("netwgt").isNotNull())
    codes = small_dimension(spark, EXPORT_CODE_MAP, "__code string, __name string")
    mapped = flows.join(codes, flows["cmdcode"].cast("string") == codes["__code"], "inner")
    fan = F.array(F.col("__name"))
    for src, extra in FAN_OUT.items():
        fan = F.when(F.col("__name") == src, F.array(F.lit(src), *[F.lit(e) for e in extra])).otherwise(fan)
    quarter = quarter_of_month(F.col("refmonth"))
    facts = mapped.select(
        F.explode(fan).alias("mapped_commodity_name"),
        "reportercode",
        "refyear",
        quarter.alias("quarter"),
        (F.col("refyear") * F.lit(10) + quarter).alias("quarter_num"),
        "netwgt",
    )
    per_reporter = facts.groupBy(
        "mapped_commodity_name", "reportercode", "refyear", "quarter", "quarter_num"
    ).agg(F.sum("netwgt").alias("netwgt"), F.count("*").alias("rows"))
    avail = reporter_quarter_availability(spark, root).select(
        "reportercode", "quarter_num", "total_records_quarter"
    )
    with_avail = per_reporter.join(avail, ["reportercode", "quarter_num"], "left")
    quarterly = with_avail.groupBy("mapped_commodity_name", "refyear", "quarter", "quarter_num").agg(
        F.sum("netwgt").alias("total_netwgt"),
        F.sum("rows").alias("record_count"),
        F.sum(F.coalesce(F.col("total_records_quarter"), F.lit(0.0)) * F.col("rows")).alias(
            "total_availability_records"
        ),
    )
    # The latest fact quarter is incomplete: drop it.  The window runs over
    # commodity-quarter rows only.
    latest = F.max("quarter_num").over(Window.partitionBy())
    quarterly = quarterly.withColumn("__latest", latest).where(
        F.col("quarter_num") < F.col("__latest")
    ).drop("__latest")
    prev_qnum = F.when(
        F.col("quarter") == 1, (F.col("refyear") - F.lit(1)) * F.lit(10) + F.lit(4)
    ).otherwise(F.col("quarter_num") - F.lit(1))
    by_quarter = Window.partitionBy("mapped_commodity_name").orderBy("quarter_num")
    adjacent = F.lag("quarter_num").over(by_quarter) == prev_qnum
    compared = (
        quarterly.withColumn(
            "prev_total_netwgt", F.when(adjacent, F.lag("total_netwgt").over(by_quarter))
        )
        .withColumn(
            "__prev_avail", F.when(adjacent, F.lag("total_availability_records").over(by_quarter))
        )
        .withColumn("netwgt_qoq_change", _change(F.col("total_netwgt"), F.col("prev_total_netwgt")))
        .withColumn(
            "totalrecords_qoq_change",
            _change(F.col("total_availability_records"), F.col("__prev_avail")),
        )
    )
    measures = [
        "total_netwgt", "prev_total_netwgt", "record_count", "total_availability_records",
        "netwgt_qoq_change", "totalrecords_qoq_change",
    ]
    filled = fill_from_periods(
        compared, ["refyear", "quarter", "quarter_num"], "mapped_commodity_name", export_names(), measures
    ).withColumn(
        "avg_totalrecords_change",
        F.avg("totalrecords_qoq_change").over(Window.partitionBy("mapped_commodity_name")),
    )
    w_chg, a_chg = F.col("netwgt_qoq_change"), F.col("totalrecords_qoq_change")
    avg_chg = F.coalesce(F.col("avg_totalrecords_change"), F.lit(0.0))
    adjusted = F.when(w_chg.isNotNull() & a_chg.isNotNull(), w_chg - (a_chg - avg_chg))
    return filled.select(
        "mapped_commodity_name", "refyear", "quarter", "quarter_num", "total_netwgt",
        "prev_total_netwgt",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("long").alias("record_count"),
        "total_availability_records", "netwgt_qoq_change", "totalrecords_qoq_change",
        avg_chg.alias("avg_totalrecords_change"),
        w_chg.alias("worldwide_exports_score_continuous"),
        adjusted.alias("availability_adjusted_score"),
        clamp(adjusted, -100, 100).alias("availability_adjusted_score_normalized"),
    ).withColumn("status_color", export_status(F.col("availability_adjusted_score_normalized")))


def _flags_as_longs(df: DataFrame, flags) -> dict[str, Column]:
    return {f: F.col(f).cast("long") for f in flags}


def trade_availability_history(spark: SparkSession, root: str) -> DataFrame:
    """Release records with typed period, prior period and release timestamps.

    The period must be a real month (the job fails otherwise); the release
    time is read as ISO-8601, else day/month/year, else year-month-day.
    """
    configure_session(spark)
    avail = read_feed(spark, root, "trade_availability")
    prev_text = F.col("prev_periods").cast("string")
    return avail.withColumns(_flags_as_longs(avail, AVAILABILITY_FLAGS)).withColumns(
        {
            "period_date": strict_parse(
                F.concat(F.col("period"), F.lit("01")), "yyyyMMdd", label="release period"
            ),
            "prev_periods_date": F.when(
                prev_text.isNotNull(),
                strict_parse(F.concat(prev_text, F.lit("01")), "yyyyMMdd", label="prior period"),
            ),
            "lastreleased_ts": F.coalesce(
                try_iso("lastreleased"), first_of("lastreleased", "d/M/yyyy", "yyyy-M-d")
            ),
        }
    )


def commodity_of_code(code: Column) -> Column:
    """Monitored commodity of a numeric goods code, else ``Other``."""
    mapping = F.create_map(*[x for c, n in EXPORT_CODE_MAP for x in (F.lit(int(c)), F.lit(n))])
    return F.coalesce(mapping[code], F.lit("Other"))


def world_exports(spark: SparkSession, root: str) -> DataFrame:
    """Trade flows with the reporter's release record and the crosswalk.

    Flows are left-joined to the release records of the same reporter and
    period, then full-joined to the crosswalk on the goods code as a number.
    Release columns whose names collide with flow columns carry ``avail_``.
    """
    configure_session(spark)
    flows = read_feed(spark, root, "trade_flows")
    avail = read_feed(spark, root, "trade_availability")
    prefixed = {
        "typecode", "freqcode", "period", "reportercode", "reporteriso", "reporterdesc",
        "classificationcode", "classificationsearchcode", "isoriginalclassification",
    }
    avail = avail.select(
        *[
            (F.col(c).cast("long") if c in AVAILABILITY_FLAGS else F.col(c)).alias(
                f"avail_{c}" if c in prefixed else c
            )
            for c in avail.columns
        ]
    )
    flows = flows.withColumns(_flags_as_longs(flows, FLOW_FLAGS)).withColumn(
        "refperiodid", F.col("refperiodid").cast("string")
    )
    enriched = flows.join(
        avail,
        (flows["reportercode"] == avail["avail_reportercode"]) & (flows["period"] == avail["avail_period"]),
        "left",
    )
    crosswalk = read_feed(spark, root, "commodity_crosswalk").select(
        "sub_commodity", "mapped_commodity_name", "comtrade_hs_names", "comtrade_hs_codes"
    )
    joined = full_join_dimension(
        enriched, crosswalk, "cmdcode", "comtrade_hs_codes", fact_keys=flows.select("cmdcode")
    )
    return joined.withColumns(
        {
            "date": first_of("refperiodid", "yyyyMMdd"),
            "commodity": commodity_of_code(F.col("cmdcode")),
        }
    ).select(*enriched.columns, *crosswalk.columns, "date", "commodity")
