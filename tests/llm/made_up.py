"""Synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id long, text string"

# The syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu ak ik".split(),
    "lo": "lo le mo me ol el ne no".split(),
    "ßü": "ßü schö bär üch ör pfä äng".split(),
}


def table(
    spark: SparkSession,
    rows: list[tuple],
    ddl: str = DOC_SCHEMA,
    clashing: str = "",
    splits: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``splits`` partitions and a dummy column per name in ``clashing`` to test name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(splits).withColumns(
        {name: F.lit("useless") for name in clashing.split()}
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_text(rng: random.Random, language: str, count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a near-duplicate of ``words`` with up to ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words
