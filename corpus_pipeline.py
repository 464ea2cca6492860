"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last returns the retained rows with all input columns.

All stages treat null text as empty and return empty output for empty input. They also drop rows with a null
``doc_id``, because those rows could not be traced from the packed sequences back to their source.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from deskpulse.llm.cluster import workspace
from deskpulse.llm.decontamination import find_contamination
from deskpulse.llm.jaccard_join import near_duplicates
from deskpulse.llm.packing import pack
from deskpulse.llm.queries import read_corpus_table
from deskpulse.llm.repeated_phrases import remove_repeated_passages
from deskpulse.llm.toxicity import fit_toxicity
from deskpulse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``.

    Rows are classified independently, so duplicates are either all kept or all dropped.
    """
    model = fit_toxicity(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return model.keep_clean(docs.where("doc_id IS NOT NULL"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the lowest ``doc_id``, with ties broken by ``text`` descending."""
    canonical_ids = (
        near_duplicates(docs, count_links=False)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    rank_col = _unique_column_name()
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").selectExpr(
        "*", f"row_number() OVER (PARTITION BY doc_id ORDER BY text DESC) AS {rank_col}"
    )
    return ranked.where(f"{rank_col} = 1").drop(rank_col)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and update ``n_chars`` if the column exists.

    Text with no repeated passages is unchanged, and a row whose words are all removed is kept with blank text.
    Rows sharing a ``doc_id`` count as one document, so if it is modified they all get the same deduplicated text.
    """
    deduped_col = _unique_column_name()
    with workspace(spark) as persist_result:
        modified_docs = persist_result(
            remove_repeated_passages(docs)
            .where("n_removed > 0")
            .selectExpr("doc_id", f"text AS {deduped_col}")
        )
    updates = {"text": coalesce(deduped_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(deduped_col), "n_chars")
    return (
        docs.where("doc_id IS NOT NULL")
        .join(modified_docs, "doc_id", "left")
        .withColumns(updates)
        .drop(deduped_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document that shares a word 10-gram with a benchmark item."""
    overlaps = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return docs.where("doc_id IS NOT NULL").join(
        overlaps.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their ids and positions in 2,048-token sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))


def _unique_column_name() -> str:
    return f"column_{uuid4().hex}"
