"""Bloom filtering to drop non-matching rows before they are shuffled for an exact comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kerbside.frames import aggregate
from kerbside.functions.sql import quoted
from kerbside.storage.scratch import materialize

# Each filter block is one row of 64-bit words. The filter grows with the key count, up to 8 MB.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48
MAX_BLOCKS = 125_000


def bloom_filter_rows(rows: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Return all rows that match a key on the columns of ``keys_df``, plus some false positives.

    A Bloom filter sized for about ``count`` keys is broadcast, so ``rows`` is not shuffled. The
    false positive rate is about 2%, and rises once the filter has reached its maximum size.
    """
    return split_by_bloom_filter(rows, keys_df, count)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``bloom_filter_rows``) and definite non-matches."""
    if not set(keys_df.dtypes) <= set(rows.dtypes):
        # Equal values of different types hash differently.
        return rows, rows.filter("false")
    hash_expr = f"xxhash64({', '.join(map(quoted, keys_df.columns))})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (46, 52, 58)
    )
    position_exprs = (
        f"pmod({hash_expr}, {min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)}) AS _block",
        f"int(pmod(shiftright({hash_expr}, 40), {_WORDS_PER_BLOCK})) AS _word",
        f"{' | '.join(bit_exprs)} AS _mask",
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {n}, _mask, 0))" for n in range(_WORDS_PER_BLOCK)
    )
    blocks_df = materialize(
        aggregate(
            keys_df.selectExpr(*position_exprs),
            ["_block"],
            _words=f"array({words_sql})",
        )
    )
    joined_df = rows.selectExpr("*", *position_exprs).join(
        broadcast(blocks_df), "_block", "left"
    )
    might_contain = "(_words[_word] & _mask) = _mask"
    columns = list(map(quoted, rows.columns))
    candidates_df = joined_df.filter(might_contain)
    unmatched_df = joined_df.filter(f"({might_contain}) IS NOT TRUE")
    return candidates_df.selectExpr(*columns), unmatched_df.selectExpr(*columns)
