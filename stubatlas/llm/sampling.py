"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_HASH_SPACE_SIZE = 2**64
_OVERSAMPLE_ROWS = 100


def sample_by_hash(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, independent of partitioning.

    Expects ``n_rows`` rows with distinct keys. A plain top-k sends k rows from every partition to a single task, whose
    input grows with the table. Since hashes are uniform, the scan instead prefilters to the lowest hash range, which
    holds about twice the requested number of rows.
    """
    n_hashes = min(
        _HASH_SPACE_SIZE * (2 * sample_size + _OVERSAMPLE_ROWS) // max(n_rows, 1),
        _HASH_SPACE_SIZE,
    )
    key_hash = xxhash64(key_col)
    return (
        df.filter(key_hash <= n_hashes - 1 - _HASH_SPACE_SIZE // 2)
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )
