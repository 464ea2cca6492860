"""Topic analysis: tag metrics, co-occurrence and spikes, and term frequencies in CSAT remarks."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product, trim

from deskpulse.functions.measures import distinct_tags, percent, ratio
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import day_of
from deskpulse.models.marts import (
    IS_INBOUND_SUPPORT,
    IS_NEGATIVE,
    IS_POSITIVE,
    IS_SUPPORT,
)
from deskpulse.operators.lookup import lookup
from deskpulse.operators.medians import aggregate_with_median
from deskpulse.operators.terms import normalize_text, with_terms
from deskpulse.sources.scratch import materialize


def tag_performance(fact: DataFrame) -> DataFrame:
    """Compute effort, response speed, resolution time and negative CSAT per tag for inbound support."""
    tagged = fact.where(IS_INBOUND_SUPPORT).selectExpr(
        "*", f"explode({distinct_tags()}) AS tag_name"
    )
    aggregations = {
        "nb_conversations": "count(*)",
        "replies": "sum(nb_admin_messages)",
        "one_touch": "count_if(is_one_touch)",
        "fast": "count_if(is_replied_under_5min)",
        "n_csat": "count_if(has_csat)",
        "negative": "count_if(is_csat_negative)",
    }
    return aggregate_with_median(
        tagged, ["tag_name"], "resolution_minutes", aggregations
    ).selectExpr(
        "tag_name",
        "nb_conversations",
        f"{ratio('replies', 'nb_conversations')} AS avg_admin_messages",
        f"{percent('one_touch', 'nb_conversations')} AS pct_one_touch",
        f"{percent('fast', 'nb_conversations')} AS pct_under_5min",
        "median AS median_resolution_min",
        "n_csat",
        f"{percent('negative', 'n_csat')} AS pct_csat_negative",
    )


def tag_spikes(
    conversations: DataFrame, weeks: int = 4, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Return daily counts per tag, flagging those that reach ``min_count`` and ``factor`` times the baseline.

    The baseline is the mean for the same weekday over the previous ``weeks`` weeks. Until that much
    history is available, it is null and no spike is flagged.
    """
    dated = conversations.where("created_at IS NOT NULL").selectExpr(
        f"{day_of('created_at')} AS date_day", "tag_names"
    )
    daily_counts = (
        dated.selectExpr(f"explode({distinct_tags()}) AS tag_name", "date_day")
        .groupBy("tag_name", "date_day")
        .agg(*exprs("count(*) AS nb_conversations"))
        .withColumn("first_day", dated.selectExpr("min(date_day)").scalar())
    )
    weekday_window = (
        "PARTITION BY tag_name, weekday(date_day) ORDER BY unix_date(date_day) "
        f"RANGE BETWEEN {7 * weeks:d} PRECEDING AND 1 PRECEDING"
    )
    baseline = f"zeroifnull(sum(nb_conversations) OVER ({weekday_window})) / {weeks:d}"
    with_baseline = daily_counts.selectExpr(
        "* EXCEPT (first_day)",
        f"IF(datediff(date_day, first_day) >= {7 * weeks:d}, {baseline}, NULL) AS baseline",
    )
    is_spike = f"nb_conversations >= {min_count:d} AND nb_conversations >= {factor:d} * baseline"
    return with_baseline.selectExpr("*", f"({is_spike}) IS TRUE AS is_spike")


def tag_variants(conversations: DataFrame) -> DataFrame:
    """Find tags that differ from a more frequent tag only in case, surrounding spaces or Unicode form.

    Reports match tags exactly, so each variant causes its topic to be undercounted.
    """
    tag_counts = materialize(
        conversations.selectExpr(f"explode({distinct_tags()}) AS tag_name")
        .groupBy("tag_name")
        .agg(*exprs("count(*) AS nb_conversations"))
        .withColumn("topic", trim(normalize_text("tag_name")))
    )
    canonical_tags = tag_counts.groupBy("topic").agg(
        *exprs(
            "min_by(tag_name, struct(-nb_conversations, tag_name)) AS usual_name",
            "max(nb_conversations) AS nb_with_usual_name",
        )
    )
    return (
        lookup(tag_counts, canonical_tags, "topic", ["tag_name"])
        .where("tag_name <> usual_name")
        .drop("topic")
    )


def frequent_tag_sets(
    fact: DataFrame, min_count: int = 3, min_percent: float = 0.5
) -> DataFrame:
    """Mine frequent tag sets of any size from support conversations and compute their lift.

    Lift is the ratio of a set's observed frequency to its expected frequency if its tags were independent.
    """
    tag_sets = fact.where(IS_SUPPORT).selectExpr(f"{distinct_tags()} AS items")
    baskets = materialize(tag_sets).where("size(items) > 0")
    n_baskets = max(baskets.count(), 1)
    min_support_count = max(min_count, ceil(n_baskets * min_percent / 100))
    # FP-growth converts minSupport from a fraction to a count; subtract 0.5 to avoid floating-point error.
    fp_growth = FPGrowth(minSupport=min((min_support_count - 0.5) / n_baskets, 1.0))
    itemsets = fp_growth.fit(baskets).freqItemsets.where(f"freq >= {min_support_count}")
    itemsets = materialize(
        itemsets.selectExpr("sort_array(items) AS tag_set", "freq AS nb_conversations")
    )

    tag_frequencies = itemsets.where("size(tag_set) = 1").selectExpr(
        "tag_set[0] AS tag_name", f"nb_conversations / {n_baskets} AS share"
    )
    return (
        itemsets.selectExpr("*", "explode(tag_set) AS tag_name")
        .join(tag_frequencies, "tag_name")
        .groupBy("tag_set", "nb_conversations")
        .agg(product("share").alias("expected_share"))
        .selectExpr(
            "tag_set",
            "CAST(size(tag_set) AS BIGINT) AS set_size",
            "nb_conversations",
            f"nb_conversations / {n_baskets} / expected_share AS lift",
        )
    )


def remark_terms(conversations: DataFrame, min_remarks: int = 2) -> DataFrame:
    """Return the terms in CSAT remarks with their smoothed lift in negative versus positive remarks."""
    remarks = materialize(conversations.select("csat_remark", "csat_rating")).dropna()
    class_ratio = remarks.selectExpr(
        f"(count_if({IS_POSITIVE}) + 2) / (count_if({IS_NEGATIVE}) + 2)"
    ).scalar()
    counts = exprs(
        "count(*) AS nb_remarks",
        f"count_if({IS_NEGATIVE}) AS nb_negative",
        f"count_if({IS_POSITIVE}) AS nb_positive",
    )
    return (
        with_terms(remarks, "csat_remark")
        .selectExpr("explode(array_distinct(terms)) AS term", "csat_rating")
        .groupBy("term")
        .agg(*counts)
        .where(f"nb_remarks >= {min_remarks:d}")
        .withColumn(
            "negative_lift", expr("(nb_negative + 1) / (nb_positive + 1)") * class_ratio
        )
    )
