"""Jobs that run each corpus operator on full Parquet tables from a data directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.chat import deduplicate_and_render
from gazette.llm.contamination import find_contamination
from gazette.llm.jaccard import jaccard_groups
from gazette.llm.language import identify_language, train_language_model
from gazette.llm.main_text import extract_main_text
from gazette.llm.packing import pack_documents
from gazette.llm.ranking import rank_documents
from gazette.llm.search import quantize, top_inner_products
from gazette.llm.substrings import remove_repeated_passages
from gazette.llm.suffixes import remove_repeated_bytes
from gazette.llm.trie import build_trie, with_end_digests
from gazette.llm.urls import SiteRule, judge_urls, mine_block_rules
from gazette.llm.warc import resolve_revisits, verify_archives, write_warc
from gazette.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

# Reference SQL implementation of ``ranked_documents``, used by the tests.
RANKED_DOCUMENTS_SQL = (
    Path(__file__).parent / "expected" / "ranked_documents.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back with the fault-tolerant reader."""
    warc_dir = resolve_output_folder(spark, output_dir, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(
        verify_archives(spark, warc_dir), "payload_bytes", "payload_digest"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each logged conversation that is not a prefix of a longer one."""
    return deduplicate_and_render(read_table(spark, data_dir, "conversations"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every twentieth vector, by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, using 13-word windows."""
    hits_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL. A page is labeled unwanted if the document with its id is toxic or low quality."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), is_unwanted.alias("unwanted")
    )
    verdicts = judge_urls(
        pages, mine_block_rules(pages.join(labels, "page_id")), SITE_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for every benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=10,
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversation count, branching and prefix-sharing savings of every distinct conversation prefix."""
    return build_trie_report(read_table(spark, data_dir, "conversations"))


def build_trie_report(
    turns: DataFrame, extra_ids: DataFrame | None = None
) -> DataFrame:
    """Return the ``build_trie`` nodes with a digest of their end lists. Each code point counts as one token."""
    nodes = with_end_digests(build_trie(turns, extra_ids)).withColumnRenamed(
        "saved_chars", "saved_tokens"
    )
    metric_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *metric_cols, "ends_sha256"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of substrings of 400 or more bytes that repeat in the corpus, and hash the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), threshold=400
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


JOBS = (
    warc_round_trip,
    page_texts,
    url_verdicts,
    language_id,
    similar_documents,
    substring_dedup,
    suffix_dedup,
    benchmark_overlap,
    packed_pieces,
    chat_snapshots,
    conversation_trie,
    nearest_vectors,
    ranked_documents,
)
