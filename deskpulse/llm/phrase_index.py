"""A positional inverted index with phrase and proximity search, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from deskpulse.functions.sql import exprs
from deskpulse.llm.words import NOT_ALPHANUMERIC, ascii_lower, split_words
from deskpulse.sources.scratch import materialize, new_folder, store

# Words are never empty, so this term is a safe end-of-document sentinel. Its position is the document length.
_END_TERM = "xxhash64('')"
_BYTES_PER_WORD = 48
_NUM_SALTS = 64
# Number of hash buckets for candidate ids. The bounded bucket set filters out most texts before the shuffle.
_MAX_MARKS = 2**22


@dataclass(frozen=True)
class Phrases:
    """Materialized ``rows``, each with a unique ``phrase_id`` and its non-empty, lowercase ``words``."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def store(cls, rows: DataFrame, broadcast_bytes: int = 64 << 20) -> "Phrases":
        """Materialize phrases and estimate their broadcast size. Derived tables have at most one row per word."""
        materialized = materialize(rows)
        size_expr = f"sum(octet_length(concat_ws('', words)) + {_BYTES_PER_WORD}L * size(words))"
        return cls(
            materialized,
            (materialized.selectExpr(size_expr).first()[0] or 0) <= broadcast_bytes,
        )

    def attach(
        self, positions: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join document or phrase positions to a lookup table derived from these phrases.

        Uses a broadcast join if the phrase set is small, and a salted join otherwise to handle key skew.
        """
        if self.is_small:
            return positions.join(broadcast(lookup), join_key, how)
        salted = positions.selectExpr("*", f"pmod(hash(*), {_NUM_SALTS}) AS salt")
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
        return salted.join(replicated, [join_key, "salt"], how).drop("salt")


@dataclass(frozen=True)
class PhraseIndex:
    """Index over ``texts``, stored as ``postings`` of ``term`` (a word hash), ``doc_id`` and ``position``.

    The index is partitioned by document and sorted by term within each file. Building it therefore needs
    no shuffle, and the posting list of a common word is spread across all files.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, only_for: Phrases | None = None
    ) -> "PhraseIndex":
        """Index rows of ``doc_id`` and ``text``, writing to a new ``folder`` or to scratch space.

        Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Null text is treated
        as empty, and rows with a null id are dropped. ``only_for`` limits the index to words in those phrases.
        """
        spark = docs.sparkSession
        texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
        words_with_sentinel = (
            f"concat({split_words('text', NOT_ALPHANUMERIC)}, array(''))"
        )
        words = texts.selectExpr(
            "doc_id", f"posexplode({words_with_sentinel}) AS (position, word)"
        )
        postings = words.selectExpr(
            f"xxhash64({ascii_lower('word')}) AS term", "doc_id", "position"
        )
        if only_for is not None:
            terms = (
                _explode_phrase_terms(only_for)
                .select("term")
                .union(spark.sql(f"SELECT {_END_TERM}"))
                .distinct()
            )
            postings = only_for.attach(postings, terms, "term", "left_semi")
        return cls(
            texts,
            store(
                postings.sortWithinPartitions("term"),
                folder or new_folder(spark, "postings"),
            ),
        )

    def lengths(self) -> DataFrame:
        """Return ``n_words`` for each ``doc_id``, taking the maximum for duplicate ids."""
        sentinels = self.postings.where(f"term = {_END_TERM}")
        return sentinels.groupBy("doc_id").agg(
            *exprs("bigint(max(position)) AS n_words")
        )

    def search(self, phrases: Phrases, slop: int = 0, n_lists: int = 2) -> DataFrame:
        """Return the ``doc_id``, ``phrase_id`` and start ``position`` of every phrase occurrence.

        The postings of a phrase's ``n_lists`` rarest words are shifted by their offsets and intersected.
        The remaining candidates are verified against the document text, which is cheaper than reading
        the long posting lists of common words and rules out hash collisions.

        Each word may be up to ``slop`` positions from its expected position relative to the rarest word,
        which also determines the reported ``position``. Frequency ties resolve to the earlier word.
        """
        rarest_terms = materialize(self._rarest_slots(phrases, n_lists))
        seed_postings = phrases.attach(
            self.postings, rarest_terms.where("rarity = 1"), "term"
        )
        candidates = seed_postings.selectExpr(
            "doc_id", "phrase_id", "position - offset AS position"
        )
        for rank in range(2, n_lists + 1):
            candidates = self._intersect(
                candidates, phrases, rarest_terms.where(f"rarity = {rank}"), slop
            )
        return self._confirm(
            phrases.attach(
                candidates, phrases.rows.select("phrase_id", "words"), "phrase_id"
            ),
            slop,
        )

    def _rarest_slots(self, phrases: Phrases, n_lists: int) -> DataFrame:
        """Return the ``term`` and ``offset`` of each phrase's ``n_lists`` rarest words, ranked by ``rarity`` from 1.

        Phrases with a word missing from the index are dropped. Shorter phrases repeat their last-ranked word.
        """
        term_counts = self.postings.groupBy("term").agg(*exprs("count(*) AS frequency"))
        frequencies = term_counts.join(
            _explode_phrase_terms(phrases).select("term").distinct(), "term"
        )
        phrase_terms = phrases.attach(
            _explode_phrase_terms(phrases), frequencies, "term", "left"
        )
        agg_exprs = exprs(
            "sort_array(collect_list(struct(frequency, offset, term))) AS slots"
        )
        matchable = (
            phrase_terms.groupBy("phrase_id")
            .agg(*agg_exprs)
            .where("slots[0].frequency IS NOT NULL")
        )
        ranked = matchable.selectExpr(
            "*", f"explode(sequence(1, {n_lists:d})) AS rarity"
        )
        rarest_terms = ranked.selectExpr(
            "phrase_id",
            "rarity",
            "element_at(slots, least(rarity, size(slots))) AS slot",
        )
        return rarest_terms.select("phrase_id", "rarity", "slot.term", "slot.offset")

    def _intersect(
        self,
        candidates: DataFrame,
        phrases: Phrases,
        phrase_terms: DataFrame,
        slop: int,
    ) -> DataFrame:
        """Keep candidates where the given phrase term occurs within ``slop`` of its expected position."""
        postings = phrases.attach(
            self.postings, phrase_terms.select("term").distinct(), "term", "left_semi"
        )
        slop_range = f"sequence(position - {slop:d}, position + {slop:d})"
        expanded_postings = postings.selectExpr(
            "doc_id", "term", f"explode({slop_range}) AS expected"
        )
        probes = phrases.attach(candidates, phrase_terms, "phrase_id").selectExpr(
            "*", "position + offset AS expected"
        )
        return probes.join(
            expanded_postings, ["doc_id", "expected", "term"], "left_semi"
        ).select(candidates.columns)

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Verify each candidate's ``words`` against the document text, tokenizing each document only once."""
        agg_exprs = exprs("collect_list(struct(phrase_id, position, words)) AS places")
        candidates_by_doc = materialize(candidates.groupBy("doc_id").agg(*agg_exprs))
        bucket_expr = f"pmod(xxhash64(doc_id), {_MAX_MARKS})"
        buckets = broadcast(
            candidates_by_doc.selectExpr(f"{bucket_expr} AS mark").distinct()
        )
        filtered_texts = self.texts.join(
            buckets, expr(f"{bucket_expr} = mark"), "left_semi"
        )
        actual_word = ascii_lower("get(text_words, place.position + offset + shift)")
        is_within_slop = f"exists(sequence({-slop:d}, {slop:d}), shift -> {actual_word} <=> place.words[offset])"
        matches = f"filter(places, place -> forall(sequence(0, size(place.words) - 1), offset -> {is_within_slop}))"
        doc_matches = f"transform(array({split_words('text', NOT_ALPHANUMERIC)}), text_words -> {matches})[0]"
        verified = filtered_texts.join(candidates_by_doc, "doc_id").selectExpr(
            "doc_id", f"inline({doc_matches})"
        )
        return verified.select("doc_id", "phrase_id", "position").distinct()


def _explode_phrase_terms(phrases: Phrases) -> DataFrame:
    words = phrases.rows.selectExpr("phrase_id", "posexplode(words) AS (offset, word)")
    return words.selectExpr("phrase_id", "offset", "xxhash64(word) AS term")
