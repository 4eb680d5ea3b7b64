"""Predefined corpus jobs that run on a folder of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    sha2,
    signum,
    size,
    sort_array,
    transform,
)

from kerbside.archive.tables import Archive
from kerbside.llm.licenses import scan_licenses
from kerbside.llm.mixing import mix_sources, round_robin_weights
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.neighbours import build_index
from kerbside.llm.packing import pack_documents
from kerbside.llm.personal_data import PII_TYPES, find_pii
from kerbside.llm.quality import evaluate_quality, learn_quality_rules
from kerbside.llm.repeats import remove_duplicate_substrings
from kerbside.llm.sketches import SimilarityConfig
from kerbside.llm.token_store import write_token_store
from kerbside.llm.tokenizing import get_default_tokenizer_file
from kerbside.storage import files
from kerbside.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
STORE_END_ID = 2
PACKING_END_ID = 1
QUERY_SAMPLE_INTERVAL = 100

# At or above this many bytes per core, a scan has enough input splits without repartitioning.
_MIN_BYTES_PER_CORE = 4 * 1024 * 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use all cores."""
    docs = Archive(spark, folder).table("documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = files.get_input_size(docs) < cores * _MIN_BYTES_PER_CORE
    return docs.repartition(cores) if is_small else docs


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions by name or quotes a notice from.

    The base columns cover name mentions only. ``score`` is 1 if a license is named, otherwise the
    highest containment among the matched notices.
    """
    mention_labels = col("mentions.label")
    notice_labels = col("matches.label")
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_length("mentions").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _concat_sorted_distinct(mention_labels).alias("base_labels"),
        _concat_sorted_distinct(concat(mention_labels, notice_labels)).alias("labels"),
        greatest(array_max("matches.containment"), signum(size(mention_labels))).alias(
            "score"
        ),
        _array_length("matches").alias("n_matches"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report document statistics and the results of fixed rules and those learned from ``labels``."""
    docs = read_documents(spark, folder)
    rules = learn_quality_rules(docs, Archive(spark, folder).table("labels"))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(docs, rules).select(
        "doc.doc_id",
        *(f"stats.{name}" for name in stat_columns),
        "base_failed",
        "kept",
        "rejected_by",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    docs = Archive(spark, folder).table("documents")
    path = create_scratch_folder(spark)
    store = write_token_store(docs, path, get_default_tokenizer_file(), STORE_END_ID)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, excluding itself."""
    vectors = Archive(spark, folder).table("embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes removed by 100-byte substring dedup, and a digest of the rest."""
    return remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_length("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII, plus all PII spans."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_by_type(pii_type: str) -> Column:
        return _array_length(
            F.filter(plain_spans, lambda span: span["kind"] == pii_type)
        ).alias(f"n_{pii_type}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *map(count_by_type, PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    near_duplicates = find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )
    return near_duplicates.groups().selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "group_size",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    docs = read_documents(spark, folder)
    return compute_piece_checksums(
        pack_documents(docs, get_default_tokenizer_file(), PACKING_END_ID)
    )


def compute_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted, corpus-sized mix."""
    return mix_sources(
        read_documents(spark, folder), round_robin_weights(SOURCE_WEIGHTS)
    ).shares()


def _array_length(column: Column | str) -> Column:
    return size(column).cast("long")


def _concat_sorted_distinct(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
