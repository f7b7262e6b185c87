"""Exact membership tests without a join, using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter holds the member keys. The second holds the first filter's false positives in the corpus, the third
holds the members that pass the second, and so on until a filter has no false positives. A corpus key is a member if it
passes an odd number of consecutive levels from the first. Filters are built and probed using only SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.session import materialize

# Later levels are small, so a low false positive rate costs few bits and saves one Spark job per level avoided.
_LATER_LEVEL_HASHES = 10


class CascadeTooLargeError(Exception):
    """Raised when the filters would exceed the size limit for shipping them to every executor."""


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level. ``words`` stores the bit array as comma-separated longs."""

    seed: int
    n_hashes: int
    n_words: int
    words: str = ""

    def bit(self, key: Column, hash_index: Column) -> Column:
        """Return the bit position of ``key`` for the given hash function."""
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), F.lit(64 * self.n_words)
        )

    def numbers(self) -> Column:
        """Return the hash function indices, from 1 to ``n_hashes``."""
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def passes(self, key: Column) -> Column:
        """Test whether all bits for ``key`` are set. The optimiser constant-folds ``words`` into an array literal."""
        words = F.split(F.lit(self.words), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = self.bit(key, hash_index)
            return (
                F.bit_get(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(self.numbers(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, stored in probe order."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Exact for members and for the universe the cascade was built over."""
        is_member = F.when(key.isNull(), False)
        for n_passed, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), n_passed % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 2**24
) -> BloomCascade:
    """Build a cascade that distinguishes the keys in ``members_df`` from all other keys in ``universe_df``.

    Both inputs must have a single column of the same type. Null and duplicate keys are ignored.

    The first level is sized to produce fewer false positives than there are members, so the cascade grows linearly with
    the member count and only logarithmically with the universe. Each level's size is known before it is collected, and
    :class:`CascadeTooLargeError` is raised if the total would exceed ``max_bytes``.
    """
    include_df, all_keys_df = (
        materialize(df.toDF("key").dropna().distinct())
        for df in (members_df, universe_df)
    )
    n_included = include_df.count()
    n_hashes = (
        math.ceil(math.log2(max(all_keys_df.count() / max(n_included, 1), 1))) + 1
    )
    exclude_df = all_keys_df.join(include_df, "key", "left_anti")

    levels: list[BloomFilter] = []
    while n_included:
        level = BloomFilter(
            len(levels), n_hashes, math.ceil(n_included * n_hashes / math.log(2) / 64)
        )
        if (
            8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
            > max_bytes
        ):
            raise CascadeTooLargeError(
                f"A cascade over these keys needs more than {max_bytes} bytes"
            )
        levels.append(_filled(level, include_df))
        include_df, exclude_df = (
            materialize(exclude_df.filter(levels[-1].passes(F.col("key")))),
            include_df,
        )
        n_included = include_df.count()
        n_hashes = _LATER_LEVEL_HASHES
    return BloomCascade(tuple(levels))


def _filled(level: BloomFilter, keys_df: DataFrame) -> BloomFilter:
    bits_df = keys_df.select(
        F.explode(
            F.transform(level.numbers(), lambda i: level.bit(F.col("key"), i))
        ).alias("bit")
    )
    nonzero_words = dict(
        bits_df.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .collect()
    )
    words = ",".join(
        str(nonzero_words.get(word_index, 0)) for word_index in range(level.n_words)
    )
    return BloomFilter(level.seed, level.n_hashes, level.n_words, words)
