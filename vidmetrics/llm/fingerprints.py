"""Polynomial hash fingerprints of sequences, as column expressions.

The fingerprint of v1, v2, ... is v1 + v2 * b + v3 * b^2 + ... modulo a prime, with one base b per lane. Paired with the
sequence length, fingerprints form a monoid: the fingerprint of a concatenation can be computed from those of its parts.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Mersenne prime whose square fits in a long.
PRIME = 2**31 - 1

_DIGIT_BITS, _DIGITS = 4, 8


@dataclass(frozen=True)
class Fingerprints:
    """Builds fingerprints, as arrays of one integer per lane, for sequences of fewer than 2^32 values."""

    lanes: int
    prime: int = PRIME

    @classmethod
    def to_tell_apart(cls, num_sequences: int) -> Fingerprints:
        """Use enough lanes that the probability of any collision among `num_sequences` is about one in a million."""
        return cls(
            math.ceil((2 * math.log2(num_sequences + 1) + 20) / math.log2(PRIME))
        )

    def of_nothing(self) -> Column:
        return F.array_repeat(F.lit(0), self.lanes)

    def of_one(self, *cols: Column | str) -> Column:
        """Return the fingerprint of a single value composed of `cols`."""
        return self.reduced(
            [F.xxhash64(F.lit(lane), *cols) for lane in range(self.lanes)]
        )

    def shifted(self, fingerprint_col: str, offset_col: str) -> Column:
        """Return a sequence's contribution to a fingerprint when it is preceded by `offset_col` other values."""
        return self.reduced(
            [
                F.col(fingerprint_col)[lane] * self._power(lane, offset_col)
                for lane in range(self.lanes)
            ]
        )

    def product(self, head_col: str, head_length_col: str, tail_col: str) -> Column:
        """Combine the fingerprints in `head_col` and `tail_col` into the fingerprint of the concatenated sequences."""
        return self.reduced(
            [
                F.col(head_col)[lane]
                + F.col(tail_col)[lane] * self._power(lane, head_length_col)
                for lane in range(self.lanes)
            ]
        )

    def reduced(self, lane_sums: list[Column]) -> Column:
        """Build a fingerprint by reducing each lane's sum of shifted values modulo the prime."""
        return F.array(
            *(F.pmod(total, F.lit(self.prime)).cast("int") for total in lane_sums)
        )

    def _power(self, lane: int, exponent_col: str) -> Column:
        """Raise the lane's base to `exponent_col` modulo the prime, using one lookup table per exponent digit."""
        base = random.Random(lane).randrange(2, self.prime)
        digits = range(1 << _DIGIT_BITS)

        def build_factor_sql(shift: int) -> str:
            table = ", ".join(
                f"{pow(base, digit << shift, self.prime)}L" for digit in digits
            )
            return f"array({table})[int(shiftright({exponent_col}, {shift}) & {digits[-1]})]"

        factors = map(build_factor_sql, range(0, _DIGITS * _DIGIT_BITS, _DIGIT_BITS))
        return F.expr(
            reduce(lambda left, right: f"{left} * {right} % {self.prime}", factors)
        )
