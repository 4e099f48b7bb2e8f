"""A blocked Bloom filter over 64-bit hashes, used to avoid shuffling a large table when few of its rows can match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import write_and_reread

# Maximum number of 64-bit words per filter, which bounds the broadcast size. Selective up to about ten million keys.
BLOOM_WORDS = 1 << 20

# The low bits of a hash select the word, and the six bits at each of these shifts select a bit within it.
BLOOM_BIT_SHIFTS = (40, 46, 52)

# A persisted filter is sized by its key count, since every task gets a copy.
_KEYS_PER_WORD = 8
_MIN_WORDS = 1 << 10

_WORD_INDEX_SQL = f"pmod(_hash, {BLOOM_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in BLOOM_BIT_SHIFTS
)
_MIGHT_CONTAIN_SQL = f"{_WORD_INDEX_SQL} = _word AND (~_bits & ({_BIT_MASK_SQL})) = 0"


def build_bloom_words(hashes: DataFrame, num_words: int = BLOOM_WORDS) -> DataFrame:
    """Return the index and bits of each non-zero word in a filter built from the single-column ``hashes``."""
    word_index = F.expr(f"pmod(_hash, {num_words}) AS _word")
    return (
        hashes.toDF("_hash")
        .groupBy(word_index)
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )


def apply_bloom_filter(df: DataFrame, key_hash: Column, hashes: DataFrame) -> DataFrame:
    """Keep rows whose ``key_hash`` is in the single-column ``hashes``, plus false positives. ``df`` is not shuffled."""
    words = F.broadcast(build_bloom_words(hashes))
    return (
        df.withColumn("_hash", key_hash)
        .join(words, F.expr(_MIGHT_CONTAIN_SQL), "semi")
        .drop("_hash")
    )


def build_persisted_bloom_filter(
    key_hash: Column, hashes: DataFrame, expected_keys: int, path: str
) -> Column:
    """Return a predicate that matches every ``key_hash`` in the single-column ``hashes``, plus a few false positives.

    The filter is computed once and persisted at ``path``, so any number of plans can use the predicate without a join.
    Exceeding ``expected_keys`` only raises the false positive rate.
    """
    num_words = min(max(expected_keys // _KEYS_PER_WORD, _MIN_WORDS), BLOOM_WORDS)
    sorted_words = build_bloom_words(hashes, num_words).selectExpr(
        "sort_array(collect_list(struct(_word, _bits))) AS used"
    )
    padding = "array_repeat(0L, int(word._word - coalesce(get(used, place - 1)._word, -1) - 1))"
    words = sorted_words.selectExpr(
        f"flatten(transform(used, (word, place) -> {padding} || array(word._bits))) AS words"
    )
    bits = F.get(
        write_and_reread(words, path).scalar(), F.pmod(key_hash, num_words).cast("int")
    )
    mask = reduce(
        lambda acc, shift: acc.bitwiseOR(_bit_mask(key_hash, shift)),
        BLOOM_BIT_SHIFTS,
        F.lit(0).cast("bigint"),
    )
    return F.bitwise_not(F.zeroifnull(bits)).bitwiseAND(mask) == 0


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
