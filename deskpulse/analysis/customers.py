"""Customer-level support metrics by account, segment, account hierarchy and resolved identity.

``requests`` holds the staged conversations with their ``user_id``, and ``users`` holds the
``user_accounts`` rows; see ``deskpulse.models.requesters``.
"""

from datetime import date

from pyspark.sql import DataFrame

from deskpulse.functions.measures import percent, ratio
from deskpulse.functions.sql import exprs, literal
from deskpulse.functions.times import day_of, month_start
from deskpulse.models.marts import IS_INBOUND_SUPPORT, IS_NEGATIVE
from deskpulse.models.requesters import with_accounts
from deskpulse.operators.graphs import connected_components, find_roots
from deskpulse.operators.lookup import lookup
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import union_all

_MIN_PHONE_DIGITS = 8


def conversation_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each conversation's requester with their account's segment, revenue and tenure at the time."""
    return with_accounts(
        requests.select("conversation_id", "user_id", "created_at"), users
    ).selectExpr(
        "conversation_id",
        "user_id",
        "contact_id",
        "account_id",
        "segment",
        "mrr_cents",
        f"CAST(datediff({day_of('created_at')}, signed_on) AS BIGINT) AS tenure_days",
    )


def csat_by_segment(requester_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate response speed, CSAT and MRR at risk from negative ratings by segment and tenure in years."""
    inbound = requester_fact.where(IS_INBOUND_SUPPORT).select(
        "conversation_id",
        "user_id",
        "conversation_created_date",
        "is_replied_under_5min",
        "csat_rating",
        "is_csat_negative",
    )
    tenure_days = "datediff(conversation_created_date, signed_on)"
    tenure_years = f"IF({tenure_days} < 0, 0, {tenure_days}) div 365 AS tenure_years"
    account_totals = (
        with_accounts(inbound, users)
        .groupBy(*exprs("segment", tenure_years, "account_id"))
        .agg(
            *exprs(
                "count(*) AS volume",
                "count_if(is_replied_under_5min) AS fast",
                "count(csat_rating) AS rated",
                "sum(csat_rating) AS stars",
                "max(mrr_cents) FILTER (WHERE is_csat_negative) AS at_risk",
            )
        )
    )
    return account_totals.groupBy("segment", "tenure_years").agg(
        *exprs(
            "sum(volume) AS volume",
            "count(account_id) AS nb_accounts",
            f"{percent('sum(fast)', 'sum(volume)')} AS pct_under_5min",
            "sum(rated) AS n_csat",
            f"{ratio('sum(stars)', 'sum(rated)')} AS avg_csat",
            "zeroifnull(sum(at_risk)) AS mrr_at_risk_cents",
        )
    )


def account_watchlist(
    requests: DataFrame, users: DataFrame, as_of: date, window_days: int = 28
) -> DataFrame:
    """Return accounts at risk of churn, comparing the ``window_days`` up to ``as_of`` with the prior period.

    An account is listed if it gave more negative ratings than in the prior period, or if it opened at least
    three conversations and at least twice as many as in the prior period.
    """
    age_days = f"datediff({literal(as_of)}, {day_of('created_at')})"
    lookback_requests = requests.where(
        f"{age_days} BETWEEN 0 AND {2 * window_days - 1:d}"
    ).selectExpr(
        "conversation_id",
        "user_id",
        f"{age_days} < {window_days:d} AS is_recent",
        f"{IS_NEGATIVE} AS is_negative",
    )
    measures = exprs(
        "count_if(is_recent) AS nb_recent",
        "count_if(NOT is_recent) AS nb_before",
        "count_if(is_negative AND is_recent) AS nb_recent_negative",
        "count_if(is_negative AND NOT is_recent) AS nb_negative_before",
    )
    return (
        with_accounts(lookback_requests, users)
        .where("account_id IS NOT NULL")
        .groupBy("account_id", "segment", "mrr_cents")
        .agg(*measures)
        .where(
            "nb_recent_negative > nb_negative_before OR nb_recent >= greatest(3, 2 * nb_before)"
        )
    )


def contact_cohorts(requests: DataFrame) -> DataFrame:
    """Group customers into cohorts by month of first contact and count those active in each month since."""
    monthly_activity = (
        requests.groupBy(*exprs("user_id", f"{month_start('created_at')} AS month"))
        .agg(*exprs("count(*) AS conversations"))
        .dropna()
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
    )
    month_offset = (
        "12L * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_groups = monthly_activity.groupBy(
        *exprs("cohort_month", f"{month_offset} AS months_later")
    )
    pct_of_cohort = percent(
        "nb_customers", "max(nb_customers) OVER (PARTITION BY cohort_month)"
    )
    cohort_counts = cohort_groups.agg(
        *exprs("count(*) AS nb_customers", "sum(conversations) AS nb_conversations")
    )
    return cohort_counts.selectExpr("*", f"{pct_of_cohort} AS pct_of_cohort")


def _conversations_per_user(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_id").agg(*exprs("count(*) AS conversations"))


def account_hierarchy_rollup(
    requests: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each account's root account, with conversation counts and MRR rolled up across the hierarchy."""
    roots = find_roots(
        accounts.selectExpr("account_id AS node", "parent_account_id AS parent")
    )
    conversation_counts = (
        _conversations_per_user(requests)
        .join(users, "user_id")
        .groupBy("account_id")
        .agg(*exprs("sum(conversations) AS conversations"))
    )
    enriched_accounts = materialize(
        roots.withColumnsRenamed({"node": "account_id", "root": "root_account_id"})
        .join(accounts.select("account_id", "mrr_cents"), "account_id")
        .join(conversation_counts, "account_id", "left")
    )
    group_totals = enriched_accounts.groupBy("root_account_id").agg(
        *exprs(
            "count(*) AS group_accounts",
            "zeroifnull(sum(conversations)) AS group_conversations",
            "zeroifnull(sum(mrr_cents)) AS group_mrr_cents",
        )
    )
    return lookup(
        enriched_accounts, group_totals, "root_account_id", ["account_id"]
    ).selectExpr(
        "account_id",
        "root_account_id",
        "depth",
        "reaches_loop",
        "zeroifnull(conversations) AS nb_conversations",
        "group_accounts",
        "group_conversations",
        "group_mrr_cents",
    )


def resolve_persons(contacts: DataFrame) -> DataFrame:
    """Assign one ``person_id`` to contacts linked directly or transitively by user id, email or phone.

    Contacts sharing an identifier are linked to their lowest ``contact_id`` rather than pairwise, so a
    switchboard number shared by a million contacts produces only a million edges.
    """
    phone_digits = "regexp_replace(phone, '[^0-9]', '')"
    normalized_email = "translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    identifiers_expr = f"""stack(3,
        IF(user_id <> '', 'user:' || user_id, NULL),
        IF(contains(email, '@'), 'email:' || {normalized_email}, NULL),
        IF(length({phone_digits}) >= {_MIN_PHONE_DIGITS}, 'phone:' || {phone_digits}, NULL)
    )"""
    contact_identifiers = contacts.selectExpr(
        "contact_id AS a", f"{identifiers_expr} AS identifier"
    ).dropna()
    min_contact_ids = contact_identifiers.groupBy("identifier").agg(
        *exprs("min(a) AS b", "count(*) AS claimants")
    )
    edges = lookup(
        contact_identifiers, min_contact_ids.where("claimants > 1"), "identifier", ["a"]
    )
    components = connected_components(edges).withColumnRenamed("node", "contact_id")
    return contacts.join(components, "contact_id", "left").selectExpr(
        "contact_id", "user_id", "coalesce(component, contact_id) AS person_id"
    )


def customer_identity_clusters(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each contact's ``person_id`` with that person's contact and conversation counts across user ids."""
    persons = materialize(resolve_persons(contacts))
    user_to_person = (
        persons.where("user_id <> ''")
        .groupBy("user_id")
        .agg(*exprs("min(person_id) AS person_id"))
    )
    conversation_counts = user_to_person.join(
        _conversations_per_user(requests), "user_id"
    )
    person_totals = (
        union_all([persons, conversation_counts])
        .groupBy("person_id")
        .agg(
            *exprs(
                "count(contact_id) AS nb_contacts",
                "zeroifnull(sum(conversations)) AS nb_conversations",
            )
        )
    )
    return lookup(
        persons.drop("user_id"), materialize(person_totals), "person_id", ["contact_id"]
    ).select("contact_id", "person_id", "nb_contacts", "nb_conversations")
