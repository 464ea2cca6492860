"""Entry points for running the reports on a directory of helpdesk tables."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.helpdesk import Helpdesk
from deskpulse.reports import dashboard, insights, satisfaction


def kpi_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support KPIs for the latest and previous weeks."""
    return dashboard.kpi_banner(Helpdesk(spark, data_dir).fact)


def kpi_banner_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound support KPIs for the latest and previous weeks."""
    return dashboard.kpi_banner_inbound(Helpdesk(spark, data_dir).fact)


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-response and CSAT metrics per agent."""
    helpdesk = Helpdesk(spark, data_dir)
    return dashboard.agent_scorecard(helpdesk.fact, helpdesk.roster)


def kpi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each agent's five-minute response rate and positive CSAT rate as good, mid or low."""
    return dashboard.with_bands(agent_scorecard(spark, data_dir))


def recent_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support conversations by weekday and hour over the latest four weeks of data."""
    return dashboard.recent_heatmap(Helpdesk(spark, data_dir).fact)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly support volume, first-response metrics and CSAT."""
    return dashboard.weekly_trend(Helpdesk(spark, data_dir).fact)


def weekly_trend_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly trend for inbound conversations."""
    return dashboard.weekly_trend_inbound(Helpdesk(spark, data_dir).fact)


def frt_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of first-response times."""
    return dashboard.frt_distribution(Helpdesk(spark, data_dir).fact)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most frequent support tags."""
    return dashboard.top_tags(Helpdesk(spark, data_dir).fact)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard KPIs for every combination of week, agent and priority."""
    return dashboard.kpi_cube(Helpdesk(spark, data_dir).fact)


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time support volume by weekday and hour."""
    return insights.heatmap_matrix(Helpdesk(spark, data_dir).fact)


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations and messages per agent, including inactive agents."""
    helpdesk = Helpdesk(spark, data_dir)
    return insights.agent_workload(helpdesk.messages, helpdesk.roster)


def tag_share(spark: SparkSession, data_dir: str, tag: str = "billing") -> DataFrame:
    """Return the given tag's share of support volume."""
    return insights.tag_share(Helpdesk(spark, data_dir).fact, tag)


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-response and CSAT metrics per weekday."""
    return insights.weekday_performance(Helpdesk(spark, data_dir).fact)


def csat_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of inbound support conversations that were rated."""
    return satisfaction.csat_response_rate(Helpdesk(spark, data_dir).fact)


def csat_by_frt_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution per first-response bucket."""
    return satisfaction.csat_by_frt_bucket(Helpdesk(spark, data_dir).fact)


def frt_csat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation between first-response time and rating."""
    return satisfaction.frt_csat_correlation(Helpdesk(spark, data_dir).fact)


def worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest one-star conversations for team review."""
    return satisfaction.worst_rated(Helpdesk(spark, data_dir).fact)


def low_csat_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest negatively rated conversations per tag for product team review."""
    return satisfaction.low_csat_by_tag(Helpdesk(spark, data_dir).fact)


def csat_response_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSAT reweighted to correct for non-response bias across first-response buckets."""
    return satisfaction.csat_response_bias(Helpdesk(spark, data_dir).fact)


def sla_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CSAT within and beyond each candidate first-response SLA threshold."""
    return satisfaction.sla_threshold_curve(Helpdesk(spark, data_dir).fact)
