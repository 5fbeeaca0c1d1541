"""A Bloom filter that rules out most non-matching rows of a large table without a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, pmod, xxhash64

# The filter is capped at 32 MiB. Below the cap, the false positive rate is about 1 in 200.
MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD = _BITS_PER_KEY = 4


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that matches every `key` value in `df`, including null.

    The size is capped, so very large tables yield more false positives, but never false negatives.
    """
    num_words = min(df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key), num_words)
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({key}, {n}))" for n in range(_BITS_PER_KEY))
    )
    nonzero_words = (
        df.groupBy(word_index.alias("place"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()

    @arrow_udf("bigint")
    def get_filter_word(indices: pa.Array) -> pa.Array:
        return pa.array(words[indices.to_numpy()])

    return get_filter_word(word_index).bitwiseAND(bitmask) == bitmask
