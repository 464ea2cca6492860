"""Supervised theme classification and unsupervised clustering of CSAT remarks.

Neither model holds its vocabulary in memory, so vocabulary size does not need to be capped.
"""

from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.sql import exprs, literal
from deskpulse.learning.saved import strip_training_summary
from deskpulse.operators.lookup import lookup
from deskpulse.operators.ranking import top_per_group
from deskpulse.operators.terms import with_terms
from deskpulse.sources.scratch import materialize

REMARK_LANGUAGES = ("english", "french", "spanish")

# Unigrams and bigrams. Boundary padding guarantees at least one token, even for a remark with no words.
_TOKENS = "terms || zip_with(array('^') || terms, terms || array('$'), (word, next) -> word || ' ' || next)"
_SMOOTHING = 0.5
# Log probabilities are summed as integer multiples of this unit, so scores do not depend on summation order.
_LOG_UNIT = 1e-9


def _select_non_empty_remarks(conversations: DataFrame) -> DataFrame:
    return conversations.select("conversation_id", "created_at", "csat_remark").where(
        "csat_remark <> ''"
    )


def labelled_remarks(conversations: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every non-empty remark with its latest manual ``label``, or null if it is unlabelled."""
    latest = top_per_group(
        labels.dropna(subset="theme"),
        ["conversation_id"],
        ["labeled_at DESC", "theme"],
        1,
    )
    latest_labels = latest.selectExpr("conversation_id", "theme AS label")
    return _select_non_empty_remarks(conversations).join(
        latest_labels, "conversation_id", "left"
    )


def _tokens(remarks: DataFrame, key_column: str) -> DataFrame:
    """Explode each remark into one row per distinct ``token``, keeping ``key_column``."""
    return with_terms(remarks, "csat_remark").selectExpr(
        key_column, f"explode(array_distinct({_TOKENS})) AS token"
    )


@dataclass(frozen=True)
class ThemeModel:
    """Naive Bayes classifier over unigrams and bigrams. Training aggregates token counts; inference joins to them.

    Attributes:
        themes: One row per ``label``, with its ``n_remarks`` and ``n_tokens``.
        counts: One row per ``token``, with a ``remarks`` map from label to document frequency.
    """

    themes: DataFrame
    counts: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        """Train on rows with a ``csat_remark`` and a non-null ``label``."""
        token_counts = materialize(
            _tokens(examples, "label").groupBy("token", "label").count()
        )
        label_counts = examples.groupBy("label").agg(*exprs("count(*) AS n_remarks"))
        themes = label_counts.join(
            token_counts.groupBy("label").agg(*exprs("sum(count) AS n_tokens")), "label"
        )
        count_map_expr = (
            "map_from_entries(collect_list(struct(label, count))) AS remarks"
        )
        return cls(
            materialize(themes),
            materialize(token_counts.groupBy("token").agg(*exprs(count_map_expr))),
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        reader = SparkSession.active().read
        return cls(reader.parquet(f"{path}/themes"), reader.parquet(f"{path}/counts"))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.counts.write.parquet(f"{path}/counts")
        self.themes.write.parquet(f"{path}/themes")

    def classify(self, remarks: DataFrame) -> DataFrame:
        """Add the predicted ``theme`` for each ``csat_remark``, or null if the training set was empty."""
        themes = self.themes.collect()
        vocab_size = self.counts.count()
        if not themes:
            return remarks.selectExpr("*", "CAST(NULL AS STRING) AS theme")

        def build_score_expr(label: str, n_remarks: int, n_tokens: int) -> str:
            smoothed = f"zeroifnull(remarks[{literal(label)}]) + {literal(_SMOOTHING)}"
            log_prob = f"bigint(ln(({smoothed}) / {literal(n_tokens + _SMOOTHING * vocab_size)}) / {literal(_LOG_UNIT)})"
            score = f"{round(log(n_remarks) / _LOG_UNIT)} + sum(IF(remarks IS NULL, 0, {log_prob}))"
            return f"struct({score} AS score, {literal(label)} AS label)"

        keyed_remarks = remarks.selectExpr(
            "*", "unhex(md5(coalesce(csat_remark, ''))) AS _remark"
        )
        distinct_remarks = keyed_remarks.select(
            "_remark", "csat_remark"
        ).dropDuplicates(["_remark"])
        tokens_with_counts = lookup(
            _tokens(distinct_remarks, "_remark"), self.counts, "token", ["_remark"]
        )
        argmax_expr = f"array_max(array({', '.join(build_score_expr(*theme) for theme in themes)})).label AS theme"
        predictions = materialize(
            tokens_with_counts.groupBy("_remark").agg(*exprs(argmax_expr))
        )
        return lookup(keyed_remarks, predictions, "_remark", remarks.columns).select(
            *remarks.columns, "theme"
        )


def cluster_remarks(
    conversations: DataFrame,
    n_subjects: int = 12,
    n_words: int = 8,
    n_features: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Cluster remarks into subjects using k-means with cosine distance on their TF-IDF vectors.

    Words are hashed into ``n_features`` buckets, so each cluster's top words are recovered afterwards from
    word counts. Term frequencies are binary, so a single very long remark cannot form its own cluster.

    Returns one row per non-empty remark with its cluster (``subject``) and that cluster's ``typical_words``.
    Both are null for a remark that shares no words with any other remark after stop word removal.
    """
    stop_words = [
        word
        for language in REMARK_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="terms", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    remarks = remover.transform(
        with_terms(_select_non_empty_remarks(conversations), "csat_remark")
    )
    remarks = materialize(
        remarks.selectExpr("conversation_id", "array_distinct(words) AS words")
    )

    remark_words = remarks.selectExpr("conversation_id", "explode(words) AS word")
    doc_freqs = materialize(
        remark_words.groupBy("word")
        .agg(*exprs("count(*) AS in_all"))
        .where("in_all > 1")
    )
    shared_words = lookup(remark_words, doc_freqs, "word", ["conversation_id"]).where(
        "in_all IS NOT NULL"
    )
    corpus = materialize(
        shared_words.groupBy("conversation_id").agg(
            *exprs("collect_list(word) AS words")
        )
    )
    if corpus.isEmpty():
        return remarks.selectExpr(
            "conversation_id",
            "int(NULL) AS subject",
            "NULL::ARRAY<STRING> AS typical_words",
        )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=n_features, binary=True
    )
    # Add an empty document so that a word present in every remark still has a positive IDF.
    padded_corpus = corpus.select("words").union(
        corpus.sparkSession.sql("SELECT array()")
    )
    idf = IDF(inputCol="present", outputCol="features").fit(
        hashing_tf.transform(padded_corpus)
    )
    vectors = idf.transform(hashing_tf.transform(corpus)).sortWithinPartitions(
        "conversation_id"
    )
    model = strip_training_summary(
        KMeans(k=n_subjects, distanceMeasure="cosine", solver="row", seed=seed).fit(
            vectors
        )
    )
    clustered = materialize(
        model.transform(vectors).selectExpr(
            "conversation_id", "words", "prediction AS subject"
        )
    )

    top_words = materialize(_top_words_per_cluster(clustered, doc_freqs, n_words))
    subjects = remarks.select("conversation_id").join(
        clustered.drop("words"), "conversation_id", "left"
    )
    with_top_words = lookup(subjects, top_words, "subject", ["conversation_id"])
    return with_top_words.select("conversation_id", "subject", "typical_words")


def _top_words_per_cluster(
    clustered: DataFrame, doc_freqs: DataFrame, n_words: int
) -> DataFrame:
    """Return each cluster's top ``n_words`` words, favouring those frequent in the cluster and rare elsewhere."""
    counts = (
        clustered.selectExpr("subject", "explode(words) AS word")
        .groupBy("subject", "word")
        .count()
    )
    order_by = ["count / in_all * count DESC", "word"]
    ranked = top_per_group(
        counts.join(doc_freqs, "word"), ["subject"], order_by, n_words
    )
    return ranked.groupBy("subject").agg(
        *exprs("sort_array(collect_list(struct(rank, word))).word AS typical_words")
    )
