"""Entry points that run each analysis on a directory of helpdesk tables."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskpulse.analysis import (
    agents,
    backlog,
    customers,
    estimates,
    fatigue,
    flow,
    history,
    journeys,
    topics,
    working_hours,
)
from deskpulse.helpdesk import Helpdesk
from deskpulse.settings import STUDY_SETTINGS, Settings


def reply_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer wait times for every human reply, not only the first."""
    return flow.reply_waits(Helpdesk(spark, data_dir).parts)


def assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's assignment intervals with assignee, start and end time."""
    return flow.assignment_spells(Helpdesk(spark, data_dir).parts)


def closure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether conversations stay closed or the customer returns, by who closed them."""
    return flow.closure_outcomes(Helpdesk(spark, data_dir).parts)


def backlog_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = STUDY_SETTINGS
) -> DataFrame:
    """Compute the size and age of the open backlog at each hour."""
    return backlog.backlog_hourly(
        Helpdesk(spark, data_dir).fact, settings.first_day, settings.as_of
    )


def resolution_survival(
    spark: SparkSession, data_dir: str, settings: Settings = STUDY_SETTINGS
) -> DataFrame:
    """Compute the survival curve: the share of conversations still unresolved after each hour."""
    cutoff = datetime.combine(settings.as_of + timedelta(days=1), time())
    return backlog.resolution_survival(Helpdesk(spark, data_dir).fact, cutoff)


def business_hours_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-response times in business hours, excluding nights and weekends."""
    return working_hours.business_hours_response(Helpdesk(spark, data_dir).responses)


def conversation_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's history of states, assignees and priorities."""
    return history.conversation_state_history(
        Helpdesk(spark, data_dir).raw_conversations
    )


def time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long conversations remain open or snoozed before their next change."""
    return history.time_in_state(conversation_state_history(spark, data_dir))


def weekly_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving and corrected rows changed weekly KPIs after they were reported."""
    helpdesk = Helpdesk(spark, data_dir)
    return history.weekly_kpi_restatement(
        helpdesk.raw_conversations, helpdesk.raw_events, helpdesk.roster
    )


def agent_weekly_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = STUDY_SETTINGS
) -> DataFrame:
    """Compare agents with their peers and with their own previous week."""
    helpdesk = Helpdesk(spark, data_dir)
    return agents.agent_weekly_comparison(
        helpdesk.roster,
        helpdesk.messages,
        helpdesk.fact,
        settings.first_day,
        settings.as_of,
    )


def agent_adjusted_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's CSAT with the value expected from their conversation mix."""
    helpdesk = Helpdesk(spark, data_dir)
    return agents.agent_adjusted_csat(helpdesk.fact, helpdesk.roster)


def staffing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand with active agents by hour of the week to identify understaffing."""
    helpdesk = Helpdesk(spark, data_dir)
    return agents.staffing_coverage(helpdesk.fact, helpdesk.messages, helpdesk.roster)


def agent_peak_load(
    spark: SparkSession, data_dir: str, settings: Settings = STUDY_SETTINGS
) -> DataFrame:
    """Compute each agent's peak number of concurrently assigned conversations."""
    helpdesk = Helpdesk(spark, data_dir)
    assignments = flow.assignment_spells(helpdesk.parts)
    return agents.agent_peak_load(
        assignments, helpdesk.roster, settings.first_day, settings.as_of
    )


def handoff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversation handoffs by source and target assignee."""
    helpdesk = Helpdesk(spark, data_dir)
    return agents.handoff_matrix(
        flow.assignment_spells(helpdesk.parts), helpdesk.conversations
    )


def handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assignees by how likely handoff chains are to lead to them."""
    return agents.handoff_rank(assignment_spells(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five conversations per agent and week for quality review."""
    return agents.review_sample(Helpdesk(spark, data_dir).fact)


def conversation_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each conversation to its customer and account."""
    helpdesk = Helpdesk(spark, data_dir)
    return customers.conversation_accounts(helpdesk.requests, helpdesk.users)


def csat_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service quality and revenue from dissatisfied customers by segment."""
    helpdesk = Helpdesk(spark, data_dir)
    return customers.csat_by_segment(helpdesk.requester_fact, helpdesk.users)


def account_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = STUDY_SETTINGS
) -> DataFrame:
    """List accounts that need follow-up from their account manager this week."""
    helpdesk = Helpdesk(spark, data_dir)
    return customers.account_watchlist(
        helpdesk.requests, helpdesk.users, settings.as_of
    )


def contact_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly support demand by customer cohort."""
    return customers.contact_cohorts(Helpdesk(spark, data_dir).requests)


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up support volume and revenue across each account hierarchy."""
    helpdesk = Helpdesk(spark, data_dir)
    return customers.account_hierarchy_rollup(
        helpdesk.requests, helpdesk.users, helpdesk.table("crm_accounts")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that belong to the same person and count that person's conversations."""
    helpdesk = Helpdesk(spark, data_dir)
    return customers.customer_identity_clusters(
        helpdesk.requests, helpdesk.table("crm_contacts")
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify repeat contacts and whether they share a tag with the previous conversation."""
    return journeys.repeat_contacts(Helpdesk(spark, data_dir).requests)


def last_feature_before_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's last product usage event shortly before each conversation."""
    helpdesk = Helpdesk(spark, data_dir)
    return journeys.last_feature_before_contact(
        helpdesk.requests, helpdesk.table("product_usage")
    )


def feature_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support contact rate per product feature and outcome."""
    helpdesk = Helpdesk(spark, data_dir)
    return journeys.feature_contact_rate(
        helpdesk.requests, helpdesk.table("product_usage")
    )


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support effort and satisfaction metrics per tag."""
    return topics.tag_performance(Helpdesk(spark, data_dir).fact)


def tag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in each tag's daily conversation count."""
    return topics.tag_spikes(Helpdesk(spark, data_dir).conversations)


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that are spelling variants of another tag and should be merged."""
    return topics.tag_variants(Helpdesk(spark, data_dir).conversations)


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that frequently co-occur."""
    return topics.frequent_tag_sets(Helpdesk(spark, data_dir).fact)


def remark_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that distinguish negative CSAT remarks from positive ones."""
    return topics.remark_terms(Helpdesk(spark, data_dir).conversations)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles for typical and tail wait times."""
    return estimates.approx_duration_percentiles(Helpdesk(spark, data_dir).fact)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers contacting support per day and four-week window."""
    return estimates.approx_active_customers(Helpdesk(spark, data_dir).parts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect conversations and authors with a disproportionate share of events."""
    return estimates.approx_heavy_hitters(Helpdesk(spark, data_dir).raw_events)


def csat_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each agent's mean rating."""
    helpdesk = Helpdesk(spark, data_dir)
    return estimates.csat_bootstrap_intervals(helpdesk.conversations, helpdesk.roster)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each conversation version's state and assignee with the events up to that version."""
    helpdesk = Helpdesk(spark, data_dir)
    return history.export_reconciliation(helpdesk.raw_conversations, helpdesk.parts)


def workload_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how response speed and ratings vary with an agent's cumulative weekly message count."""
    helpdesk = Helpdesk(spark, data_dir)
    return fatigue.workload_fatigue(helpdesk.fact, helpdesk.messages, helpdesk.roster)
