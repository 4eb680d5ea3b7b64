"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every result is materialized as Parquet
before the next stage starts, so losing an executor only requires recomputing part of one stage.

All stages process very long texts without truncation and return empty output for empty input. All
but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from kerbside.archive.tables import Archive
from kerbside.llm.mixing import mix_sources, round_robin_weights
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.packing import pack_documents
from kerbside.llm.personal_data import redact_pii
from kerbside.llm.quality import drop_low_quality, learn_quality_rules
from kerbside.llm.queries import PACKING_END_ID, SOURCE_WEIGHTS, read_documents
from kerbside.llm.tokenizing import get_default_tokenizer_file
from kerbside.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows get the same result, and null ids are allowed.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, Archive(spark, sf_dir).table("labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    The smallest id is kept (nulls last), and duplicate rows collapse to one. Texts with no words
    never match another document and are all kept.
    """
    return find_near_duplicates(docs).representatives()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target weight.

    Null is treated as its own source, duplicate rows count as separate documents, and texts with
    no words are dropped.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in shuffled order so that upsampled copies don't share a sequence.

    Every row is packed; a null or empty text yields only the end token id. ``copy`` distinguishes
    rows with the same id.
    """
    packed_df = pack_documents(
        docs, get_default_tokenizer_file(), PACKING_END_ID, shuffle_seed=0
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``; return packed segments with token ids."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
