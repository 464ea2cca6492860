"""Small synthetic corpora with realistic duplicates and edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "shard",
    "words",
    "word",
    "position",
    "n_words",
    "term",
    "score",
    "rank",
    "labels",
    "set_key",
    "ids",
    "x",
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "ONE", "a " * 300, "z" * 900]
EDGE_CASE_TEXTS += ["Ünï ΣΑΣ İ K 日本語 😀", "a\x00b c\x0bd\x0ce\x1cf"]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"é{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_texts_with_duplicates(
    seed: int, n_docs: int = 150
) -> dict[int, str | None]:
    """Generate unique, duplicate, near-duplicate, spliced and repetitive texts, keyed by random ids."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 120)]
    while len(texts) < n_docs:
        base_text = rng.choice(texts)
        other_text = rng.choice(texts)
        texts.append(
            rng.choice(
                [
                    generate_text(rng, rng.randrange(1, 200)),
                    generate_text(rng, rng.randrange(60), vocabulary=2),
                    base_text,
                    apply_random_edits(rng, base_text, rng.randrange(1, 4)),
                    apply_random_edits(rng, base_text, 1),
                    f"{base_text[: len(base_text) // 2]}\n{generate_text(rng, 5)}  {other_text[len(other_text) // 3 :]}",
                    " ".join([generate_text(rng, rng.randrange(1, 40))] * 3),
                ]
            )
        )
    texts += EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 10**12, 7919), len(texts)), texts))


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from tuples or a dictionary, with extra columns to test for name collisions."""
    df = spark.createDataFrame(
        list(rows.items() if isinstance(rows, dict) else rows), schema
    ).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )
