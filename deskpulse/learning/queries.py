"""Entry points for running the statistical models on a directory of helpdesk tables.

Models are trained on conversations created before a cutoff; later ones are held out for evaluation.
Trained models are saved to ``model_path``, or to shared scratch space by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal
from deskpulse.helpdesk import Helpdesk
from deskpulse.learning import forecast, profiles, ratings, remarks
from deskpulse.models.requesters import with_accounts
from deskpulse.sources.scratch import materialize, new_folder

TRAINING_CUTOFF = date(2022, 2, 1)
FORECAST_ORIGIN = date(2022, 2, 28)


def negative_csat_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the negative-rating model, then score inbound support conversations from the cutoff onward."""
    helpdesk = Helpdesk(spark, data_dir)
    conversations = materialize(
        ratings.build_risk_inputs(helpdesk.requester_fact, helpdesk.users)
    )
    model = ratings.RiskModel.train(
        conversations.where(f"conversation_created_date < {literal(cutoff)}")
    )
    model.save(model_path or new_folder(spark, "model"))
    scored = model.score(
        conversations.where(f"conversation_created_date >= {literal(cutoff)}")
    )
    return scored.select("conversation_id", "risk", "is_csat_negative")


def negative_rating_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios of a negative rating for response time, tags and priority."""
    return ratings.negative_rating_odds(Helpdesk(spark, data_dir).fact)


def remark_theme_classifier(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the theme model, then classify remarks as bug, usability question, feature request or other."""
    helpdesk = Helpdesk(spark, data_dir)
    labelled = materialize(
        remarks.labelled_remarks(
            helpdesk.conversations, helpdesk.table("remark_labels")
        )
    )
    is_training = f"label IS NOT NULL AND (created_at < {literal(cutoff)}) IS TRUE"
    labelled = labelled.selectExpr("*", f"{is_training} AS is_training")
    model = remarks.ThemeModel.train(labelled.where("is_training"))
    model.save(model_path or new_folder(spark, "model"))
    return model.classify(labelled).select(
        "conversation_id", "label", "is_training", "theme"
    )


def remark_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring topics in remarks and assign each remark its dominant topic."""
    return remarks.cluster_remarks(Helpdesk(spark, data_dir).conversations)


def account_support_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five profiles by support usage and negative ratings."""
    helpdesk = Helpdesk(spark, data_dir)
    usage = helpdesk.requester_fact.select(
        "conversation_id", "user_id", "nb_admin_messages", "is_csat_negative"
    )
    return profiles.account_support_profiles(with_accounts(usage, helpdesk.users))


def volume_forecast(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast support conversation volume for thirteen weeks from ``origin``, overall and per tag."""
    return forecast.volume_forecast(Helpdesk(spark, data_dir).fact, origin)
