"""Join pre-filters that drop a large table's non-matching rows before any shuffle.

Both operators allow false positives, and skip filtering if the smaller side is too large to hold
in memory. They affect only the cost of the subsequent join, never its result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_VALUES = 2_000
MOST_BROADCAST_ROWS = 4_000_000
# At this many keys, a Bloom filter of MOST_BROADCAST_ROWS words has a ~1/3 false positive rate.
MOST_KEYS = 25 * MOST_BROADCAST_ROWS


def filter_by_values(
    rows: DataFrame, filter_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep rows whose value in each of `columns` appears in `filter_df`, including nulls.

    The values are pushed down as literals, so the scan can prune partitions and row groups.
    """
    distinct_values = (
        filter_df.select(*columns).distinct().limit(MOST_VALUES + 1).toArrow()
    )
    if len(distinct_values) > MOST_VALUES:
        return rows
    for name, column in zip(columns, distinct_values.columns):
        is_match = F.col(name).isin(column.drop_null().unique().to_pylist())
        rows = rows.where(is_match | F.isnull(name) if column.null_count else is_match)
    return rows


def filter_by_keys(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` may appear in `filter_df`, using a broadcast semi join.

    Broadcasts at most `MOST_BROADCAST_ROWS` rows: one key hash per row of `filter_df` or, if there
    are too many, a Bloom filter of the hashes. `filter_df` is counted first, so checkpoint it if it
    is expensive to compute.
    """
    row_count = filter_df.count()
    if row_count > MOST_KEYS:
        return rows
    key_types = dict(rows.select(*keys).dtypes)
    hashes = filter_df.select(
        F.xxhash64(*(F.col(key).try_cast(key_types[key]) for key in keys))
    )
    hashes = hashes.toDF("_wanted")
    probe_hash = F.xxhash64(*keys)
    build_hash = F.col("_wanted")
    if row_count <= MOST_BROADCAST_ROWS:
        return rows.join(F.broadcast(hashes), probe_hash == build_hash, "left_semi")
    bloom = hashes.groupBy(_word(build_hash).alias("_word")).agg(
        F.bit_or(_bits(build_hash)).alias("_bits")
    )
    has_bits = F.col("_bits").bitwiseAND(_bits(probe_hash)) == _bits(probe_hash)
    return rows.join(
        F.broadcast(bloom),
        (_word(probe_hash) == F.col("_word")) & has_bits,
        "left_semi",
    )


def _word(key_hash: Column) -> Column:
    """Return the index of the 64-bit Bloom filter word for a hash."""
    return F.pmod(key_hash, F.lit(MOST_BROADCAST_ROWS))


def _bits(key_hash: Column) -> Column:
    """Return the mask of the three bits a hash sets in its word, derived from its top 18 bits."""
    positions = (F.shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58))
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, pos.cast("int")) for pos in positions
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)
