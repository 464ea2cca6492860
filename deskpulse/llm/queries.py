"""Queries that run each operator with production settings on tables at ``<data_dir>/<table>.parquet``.

For operators that return text, ids or files, the queries report sizes and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal
from deskpulse.llm import vector_search, warc
from deskpulse.llm.decontamination import find_contamination
from deskpulse.llm.jaccard_join import near_duplicates
from deskpulse.llm.licenses import scan_licenses
from deskpulse.llm.packing import pack
from deskpulse.llm.repeated_phrases import remove_repeated_passages
from deskpulse.llm.suffix_dedup import remove_repeated_bytes
from deskpulse.llm.token_counts import length_histogram
from deskpulse.llm.toxicity import fit_toxicity
from deskpulse.sources.scratch import new_folder

_IRREGULAR_WHITESPACE_PATTERN = r"(?! [^\s])\s+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output_dir`` or scratch space, then read back and summarize each record."""
    archive_dir = output_dir or new_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, archive_dir))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exact license phrase start positions and matched phrase and notice labels per document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", "filter(matches, found -> found.is_phrase) AS phrases"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = (
        f"trim(regexp_replace(text, {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each chunk."""
    chunks = pack(read_corpus_table(spark, data_dir, "documents"))
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with quantiles and retention at each context length."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other vectors by inner product for each embedding whose id is a multiple of 100."""
    vectors = vector_search.quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items using ten-word windows."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and return each document's category probabilities and prediction."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).score(docs)
