"""Queries that run each operator on a corpus table, reducing large outputs to counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
)

from presslake.llm.bpe import encode_documents
from presslake.llm.decontamination import find_contamination
from presslake.llm.html_extraction import extract_main_text
from presslake.llm.licenses import scan_licenses
from presslake.llm.line_dedup import dedup_lines
from presslake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from presslake.llm.quality import evaluate_quality
from presslake.llm.substring_dedup import dedup_substrings
from presslake.llm.tables import read_corpus_table, tokenizer_path
from presslake.llm.token_files import read_token_files, write_token_files
from presslake.sources.scratch import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# A duplicate passage of this many words is reported, even if it has too few bytes to be removed.
PASSAGE_WORDS = 50

# Licence names for which every occurrence is reported.
BASE_PHRASES = ("apache license", "cc by", "gnu general public license", "mit license")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line removal counts."""
    return evaluate_quality(_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with at least 85% similarity."""
    return find_near_duplicate_groups(
        _documents(spark, sf_dir), SimilarityConfig(threshold=0.85)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write new token files and read back each document's offset, token count and checksum."""
    output_dir = new_folder(spark, "token-ids")
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    write_token_files(_documents(spark, sf_dir), output_dir, tokenizer, END_OF_DOCUMENT)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of each remaining text."""
    return dedup_lines(_documents(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, without the surrounding boilerplate."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and counts of matched benchmark items and words."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(_documents(spark, sf_dir), benchmark).select(
        "doc_id", "contaminated", "n_items", "n_matched"
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's removed byte count, a hash of the remainder and a duplicate flag."""
    return dedup_substrings(_documents(spark, sf_dir), min_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
        "has_repeats",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    return encode_with_digests(_documents(spark, sf_dir)).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document to token ``ids``, with hashes for downstream verification."""
    return encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match positions for common licences and the labels of all notices."""
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)
