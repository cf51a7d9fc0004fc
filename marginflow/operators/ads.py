"""Social ad insights: typing, latest pull per ad-day, lifetime metrics, roll-ups, alerts.

A day is pulled several times with rising figures; the latest pull per
(ad_id, date) is the truth.  Every metric table below is derived from that one
reduced ad-day table, so account, channel, campaign and ad totals agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions import ad_channel, integer_text, money, number_or_zero, round_half_away
from marginflow.functions.parse import MONEY
from marginflow.operators.latest import latest_by

INSIGHT_COLUMNS = [
    "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "channel",
    "date", "spend", "impressions", "clicks", "results", "fetched_at",
]


def ad_insights_ingest(ad_insights: DataFrame) -> DataFrame:
    """Typed ad insight rows, one per landed row; results sum every action value."""
    date = F.when(F.col("date_start").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date_start").try_cast("date"))
    actions = F.coalesce(F.col("actions"), F.array())
    results = F.aggregate(actions, F.lit(0.0), lambda acc, a: acc + number_or_zero(a["value"]))
    return ad_insights.select(
        "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name",
        ad_channel(F.col("campaign_name")).alias("channel"),
        date.alias("date"),
        money("spend").alias("spend"),
        integer_text("impressions").alias("impressions"),
        integer_text("clicks").alias("clicks"),
        results.alias("results"),
        "fetched_at",
    )


def ad_channel_tagging(ad_insights: DataFrame) -> DataFrame:
    """Channel of every distinct (campaign_id, campaign_name)."""
    pairs = ad_insights.select("campaign_id", "campaign_name").distinct()
    return pairs.withColumn("channel", ad_channel(F.col("campaign_name")))


def ad_days(ad_insights: DataFrame, columns: Sequence[str] = INSIGHT_COLUMNS) -> DataFrame:
    """Latest pull per (ad_id, date), typed, from one scan of the raw pulls.

    Only the inputs of ``columns`` are read and shuffled, so a report that
    needs spend alone should name just that.  Days that do not read share the
    null date.
    """
    carried = [c for c in columns if c not in ("ad_id", "date", "fetched_at")]
    return latest_by(ad_insights_ingest(ad_insights), ["ad_id", "date"], "fetched_at", carried).select(*columns)


def _ratios(spend: Column, impressions: Column, clicks: Column, results: Column) -> dict[str, Column]:
    s = spend.cast("double")
    return {
        "ctr": F.when(impressions > 0, round_half_away(F.lit(100.0) * clicks / impressions, 2)).otherwise(0.0),
        "cpc": F.when(clicks > 0, round_half_away(s / clicks, 2)).otherwise(0.0),
        "cpa": F.when(results > 0, round_half_away(s / results, 2)),
    }


def _latest_named(name: str) -> Column:
    """Name on the latest-dated row where it is set (ties to later fetched_at)."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct("date", "fetched_at", F.col(name).alias("v"))))["v"]


def ad_lifetime(days: DataFrame) -> DataFrame:
    """Lifetime metrics per ad; ratios derived after summing its days.

    ``days`` holds one row per (ad_id, date), so counting dated rows counts
    distinct days without a distinct aggregation.
    """
    agg = days.groupBy("ad_id").agg(
        _latest_named("ad_name").alias("ad_name"),
        _latest_named("campaign_name").alias("campaign_name"),
        F.max(F.struct("date", "fetched_at", "adset_id", "campaign_id")).alias("_last"),
        F.min(F.when(F.col("adset_name").isNotNull(), F.struct(
            F.col("date").isNull(), "date", "fetched_at", F.col("adset_name").alias("v")
        )))["v"].alias("adset_name"),
        F.count("date").alias("days"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("results").alias("results"),
    )
    r = _ratios(F.col("spend"), F.col("impressions"), F.col("clicks"), F.col("results"))
    return agg.select(
        "ad_id", "ad_name", F.col("_last.adset_id").alias("adset_id"), "adset_name",
        F.col("_last.campaign_id").alias("campaign_id"), "campaign_name",
        ad_channel(F.col("campaign_name")).alias("channel"),
        "days", "spend", "impressions", "clicks", "results",
        r["ctr"].alias("ctr"), r["cpc"].alias("cpc"), r["cpa"].alias("cpa"),
    )


def ad_hierarchy_rollup(lifetime: DataFrame) -> DataFrame:
    """Campaign and ad set roll-ups of ad lifetime metrics in one grouping-sets pass."""
    campaign = ["campaign_id", "campaign_name", "channel"]
    adset = [*campaign, "adset_id", "adset_name"]
    agg = lifetime.groupingSets([campaign, adset], *adset).agg(
        F.grouping_id(*adset).alias("_gid"),
        F.count(F.lit(1)).alias("ads"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("results").alias("results"),
    )
    r = _ratios(F.col("spend"), F.col("impressions"), F.col("clicks"), F.col("results"))
    level = F.when(F.col("_gid") == 0, F.lit("adset")).otherwise(F.lit("campaign"))
    return agg.select(
        level.alias("level"), *adset, "ads", "spend", "impressions", "clicks", "results",
        r["ctr"].alias("ctr"), r["cpc"].alias("cpc"), r["cpa"].alias("cpa"),
    )


def ad_spend_by_channel(rollup: DataFrame) -> DataFrame:
    """Lifetime spend per channel from campaign-level rows."""
    return rollup.where(F.col("level") == "campaign").groupBy("channel").agg(
        F.sum("spend").cast(MONEY).alias("spend")
    )


def _since_until(days: DataFrame, since=None, until=None) -> DataFrame:
    if since is not None:
        days = days.where(F.col("date") >= F.lit(since).cast("date"))
    if until is not None:
        days = days.where(F.col("date") <= F.lit(until).cast("date"))
    return days


def ad_spend_daily(days: DataFrame, since=None) -> DataFrame:
    """Account spend per day (null dates form one row)."""
    return _since_until(days, since).groupBy("date").agg(F.sum("spend").cast(MONEY).alias("spend"))


def ad_spend_daily_by_channel(days: DataFrame, since=None, until=None) -> DataFrame:
    """Spend per day and channel, channel tagged from each row's own campaign name."""
    kept = _since_until(days, since, until)
    return kept.groupBy("date", "channel").agg(
        round_half_away(F.sum("spend"), 2).cast(MONEY).alias("spend")
    )


def campaign_spend(days: DataFrame, since=None) -> DataFrame:
    """Per campaign: latest name, spend, impressions, clicks, CTR, CPC and the account total."""
    kept = _since_until(days, since)
    per = kept.groupBy("campaign_id").agg(
        _latest_named("campaign_name").alias("campaign_name"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    r = _ratios(F.col("spend"), F.col("impressions"), F.col("clicks"), F.lit(0))
    # The account total is a scalar subquery: computed once, inlined into every row.
    total = kept.select(F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY)).scalar()
    return per.select(
        "campaign_id", "campaign_name", "spend", "impressions", "clicks",
        r["ctr"].alias("ctr"), r["cpc"].alias("cpc"), total.cast(MONEY).alias("total_spend"),
    )


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds; None switches a test off."""

    cpc_max: float | None = 3000.0
    cpa_max: float | None = 100000.0
    ctr_min: float | None = 1.0
    spend_no_result_threshold: float | None = 500000.0

    def any_active(self) -> bool:
        return any(v is not None for v in (self.cpc_max, self.cpa_max, self.ctr_min, self.spend_no_result_threshold))


def _vnd(c: Column) -> Column:
    """Money as text with dot thousands and a đ sign, e.g. 1.234.568đ."""
    return F.concat(F.translate(F.format_number(c.cast("double"), 0), ",", "."), F.lit("đ"))


def violation_columns(rules: AlertRules) -> tuple[Column, Column]:
    """(violations, violation_reasons) arrays for rows with spend, clicks, ... and ratios."""
    spend = F.coalesce(F.col("spend").cast("double"), F.lit(0.0))
    clicks = F.coalesce(F.col("clicks"), F.lit(0))
    impressions = F.coalesce(F.col("impressions"), F.lit(0))
    results = F.coalesce(F.col("results"), F.lit(0.0))
    cpc = F.coalesce(F.col("cpc"), F.lit(0.0))
    ctr = F.coalesce(F.col("ctr"), F.lit(0.0))
    cpa = F.coalesce(F.col("cpa"), F.when(results > 0, spend / results))
    tests: list[tuple[str, Column, Column]] = []
    if rules.cpc_max is not None:
        lim = F.lit(float(rules.cpc_max))
        tests.append(("cpc_max", (clicks > 0) & (cpc > lim),
                      F.concat(F.lit("CPC "), _vnd(cpc), F.lit(" above "), _vnd(lim))))
    if rules.cpa_max is not None:
        lim = F.lit(float(rules.cpa_max))
        tests.append(("cpa_max", F.coalesce(cpa > lim, F.lit(False)),
                      F.concat(F.lit("CPA "), _vnd(F.coalesce(cpa, F.lit(0.0))), F.lit(" above "), _vnd(lim))))
    if rules.ctr_min is not None:
        lim = F.lit(float(rules.ctr_min))
        tests.append(("ctr_min", (impressions > 0) & (ctr < lim),
                      F.format_string("CTR %.2f%% below %.2f%%", ctr, lim)))
    if rules.spend_no_result_threshold is not None:
        lim = F.lit(float(rules.spend_no_result_threshold))
        tests.append(("spend_no_result", (results == 0) & (spend > lim),
                      F.concat(F.lit("Spent "), _vnd(spend), F.lit(" with no results (limit "), _vnd(lim), F.lit(")"))))
    names = F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond, _ in tests]))
    reasons = F.array_compact(F.array(*[F.when(cond, msg) for _, cond, msg in tests]))
    return names, reasons


def rule_violations(rows: DataFrame, rules: AlertRules, columns: list[str]) -> DataFrame:
    """Rows breaking any active rule, with the failed tests and readable reasons in order."""
    if not rules.any_active():
        return rows.select(*columns).withColumns(
            {"violations": F.array().cast("array<string>"), "violation_reasons": F.array().cast("array<string>")}
        ).where(F.lit(False))
    names, reasons = violation_columns(rules)
    flagged = rows.withColumns({"violations": names, "violation_reasons": reasons})
    return flagged.where(F.size("violations") > 0).select(*columns, "violations", "violation_reasons")


AD_ALERT_COLUMNS = ["ad_id", "ad_name", "campaign_name", "spend", "clicks", "impressions", "results", "ctr", "cpc", "cpa"]
ADSET_ALERT_COLUMNS = ["campaign_id", "campaign_name", "channel", "adset_id", "adset_name", "spend", "clicks",
                       "impressions", "results", "ctr", "cpc", "cpa"]


def ad_rule_violations(lifetime: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    return rule_violations(lifetime, rules, AD_ALERT_COLUMNS)


def adset_rule_violations(rollup: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    adsets = rollup.where(F.col("level") == "adset")
    return rule_violations(adsets, rules, ADSET_ALERT_COLUMNS)
