"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns, regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.contamination import drop_contaminated
from gazette.llm.frames import restore_columns, stash_columns
from gazette.llm.jaccard import drop_near_duplicates
from gazette.llm.jobs import END_OF_DOCUMENT_ID, read_table, tokenizer_path
from gazette.llm.language import drop_unidentified, train_language_model
from gazette.llm.packing import assemble_sequences, pack_documents
from gazette.llm.substrings import remove_repeated_passages
from gazette.workspace import resolve_output_folder, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop null, letterless and ambiguous texts.

    A text is ambiguous if two languages tie. A null ``lang`` is filled with the prediction. If there are no labels or
    no ``lang`` column, every text containing a letter is kept. Duplicate rows and null ids get no special handling.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with a null id or null or blank text never match and are kept. Among rows sharing an id, the longest is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a smaller id, and drop documents that lose every word.

    ``n_chars`` is recomputed. Rows with a null id or null or blank text are unchanged, and rows sharing an id
    are not deduplicated against each other.
    """
    cleaned = remove_repeated_passages(stash_columns(docs), measure_repeats=False)
    return restore_columns(
        cleaned.filter("n_removed = 0 or n_removed < n_words"), n_chars=F.length("text")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Each row is evaluated independently, regardless of its id or duplicates. Null texts and texts with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, with token ids, packed into 2048-token sequences.

    Every row is packed, including duplicates and rows with a null id. A null or blank text yields only the
    end-of-document token, and a long text is split into as many chunks as needed.
    """
    return pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks from the final stage.

    Each stage's output is materialized under a new ``output_dir``. An additional ``sequences`` dataset holds the
    assembled, padded sequences, ready for training.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), f"{output_root}/{stage_name}")
    materialize(assemble_sequences(docs), f"{output_root}/sequences")
    return docs
