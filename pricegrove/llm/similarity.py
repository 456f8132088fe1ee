"""Exact Jaccard arithmetic and common filters for set-similarity joins."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.joins import skew_aware_join


@dataclass(frozen=True)
class Jaccard:
    """A similarity threshold stored as a fraction, so that pairs exactly at it match. Accepts scalars or arrays."""

    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def holds(self, intersection_size, union_size):
        """Return whether sets with these intersection and union sizes meet the threshold."""
        return intersection_size * self.denominator >= union_size * self.numerator

    def leeway(self, total_size):
        """Return the maximum symmetric difference size of two matching sets whose sizes sum to ``total_size``."""
        return (
            total_size
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def smallest_partner(self, size):
        return -(-size * self.numerator // self.denominator)

    def largest_partner(self, size, num_missing=0):
        """Return the maximum size of a set that can match one of ``size`` elements while lacking ``num_missing``."""
        return (size - num_missing) * (
            self.denominator + self.numerator
        ) // self.numerator - size


def parity_bitmaps(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit XOR bitmap for the set of distinct hashes at each start offset, flipping one bit per hash.

    Shared elements cancel out, so the Hamming distance of two bitmaps is a lower bound on the size of the sets'
    symmetric difference (Sandes, Teodoro and Melo, 2017). This prunes candidate pairs with no false negatives.
    """
    return np.bitwise_xor.reduceat(np.uint64(1) << (hashes & 63), starts).view(np.int64)


def find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return rows whose ``digest`` occurs more than once, adding the digest's smallest ``doc_id`` as ``original``."""
    digest_stats = sets.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    return skew_aware_join(
        sets, digest_stats.where("n > 1").drop("n"), ["digest"], "inner"
    )
