"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity rank size doc stats kept position content bucket _salt _range".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abdeiklmnorstué", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long texts, duplicate rows, and duplicate or null IDs."""
    return [
        (900, None),
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text(903, 30_000)),
        (904, generate_text(904, 40)),
        (904, generate_text(904, 40)),
        (905, generate_text(905, 30)),
        (905, generate_text(906, 35)),
        (None, generate_text(907, 25)),
        (-3, "Ünïcode\N{NO-BREAK SPACE}中文 \N{GRINNING FACE} and a \0 byte"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a corpus from rows of ID, text and ``extra_schema`` values, and add conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(create_local_df(spark, rows, schema).coalesce(3))


def sort_expected_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
