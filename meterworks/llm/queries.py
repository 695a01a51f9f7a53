"""Queries that run each corpus operator on a directory of tables, returning one compact row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from meterworks.llm.boilerplate import remove_boilerplate
from meterworks.llm.byte_bpe import ByteBPE, encode
from meterworks.llm.decontamination import find_contamination
from meterworks.llm.language import identify_language, learn_profiles
from meterworks.llm.main_text import extract_main_text
from meterworks.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from meterworks.llm.quality import score_quality, train_on_labels
from meterworks.llm.repeated_passages import remove_repeated_passages
from meterworks.llm.tables import (
    BYTE_BPE,
    WORD_BPE,
    held_out,
    read_table,
    resolve_tokenizer_path,
)
from meterworks.llm.token_counts import count_tokens
from meterworks.llm.vector_search import quantise, top_k

CONTEXT_TOKENS = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a ranking model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_BPE, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80 percent Jaccard similarity of four-word shingles, and flag the one kept per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    bpe = ByteBPE(resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    columns = ("n_tokens", "packed_ids", "decoded_bytes", "n_split_tokens")
    return encode(read_table(spark, data_dir, "documents"), bpe, columns).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "n_split_tokens",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, by inner product of quantised embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(col("embedding"))
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors)
