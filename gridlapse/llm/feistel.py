"""Keyed permutations of small domains, implemented as Spark SQL expressions.

These are alternating Feistel networks (Black and Rogaway, 2002). A value is split into two halves,
and each round shifts one half by a keyed hash of the other, modulo the shifted half's domain size.
This preserves the domain exactly, and running the rounds in reverse inverts the permutation.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
)

from gridlapse.llm.columns import let

_NUM_ROUNDS = 10
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed format-preserving cipher, or its inverse. Each `tweak` selects a permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def number(
        self,
        value: Column,
        high_size: Column | int,
        low_size: Column | int,
        tweak: Column,
    ) -> Column:
        """Permute the integers in `[0, high_size * low_size)`."""

        def shift_half(
            half: Column, other: Column, round_num: Column, modulus: Column | int
        ) -> Column:
            digest = self._digest(tweak, round_num, other.cast("string"))
            shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
            return pmod(half + self._sign * shift, lit(modulus))

        value = value.cast("bigint")
        halves = self._run(
            integer_divide(value, low_size),
            value % low_size,
            shift_half,
            high_size,
            low_size,
        )
        return let(halves, lambda result: result["high"] * low_size + result["low"])

    def characters(self, text: Column, tweak: Column) -> Column:
        """Apply the cipher to ASCII letters and digits in 64-character blocks, preserving format.

        Case and all other characters are preserved, and case does not affect the output letters.
        """

        def shift_half(
            half: Column, other: Column, round_num: Column, _: None
        ) -> Column:
            digest = self._digest(tweak, round_num, lower(array_join(other, "")))
            return let(
                digest,
                lambda keystream: transform(
                    half, lambda c, i: self._turn(c, keystream, i)
                ),
            )

        def permute_block(block: Column) -> Column:
            chars = split(block, "")
            midpoint = integer_divide(length(block), 2).cast("int")
            halves = self._run(
                F.slice(chars, 1, midpoint),
                F.slice(chars, midpoint + 1, 32),
                shift_half,
            )
            return let(
                halves, lambda result: concat_ws("", result["high"], result["low"])
            )

        blocks = regexp_extract_all(text, lit("(?s).{1,64}"), 0)
        return array_join(transform(blocks, permute_block), "")

    @property
    def _sign(self) -> int:
        return -1 if self.inverse else 1

    def _run(
        self,
        high: Column,
        low: Column,
        shift_half: Callable[..., Column],
        high_size: Column | int | None = None,
        low_size: Column | int | None = None,
    ) -> Column:
        def make_state(high: Column, low: Column) -> Column:
            return struct(high.alias("high"), low.alias("low"))

        def apply_round(state: Column, round_num: Column) -> Column:
            high, low = state["high"], state["low"]
            return when(
                round_num % 2 == 0,
                make_state(shift_half(high, low, round_num, high_size), low),
            ).otherwise(make_state(high, shift_half(low, high, round_num, low_size)))

        first, last = (_NUM_ROUNDS, 1) if self.inverse else (1, _NUM_ROUNDS)
        return aggregate(
            sequence(lit(first), lit(last)), make_state(high, low), apply_round
        )

    def _digest(self, tweak: Column, round_num: Column, half: Column) -> Column:
        secret = lit(hashlib.sha256(self.key.encode()).hexdigest())
        return sha2(
            concat_ws("|", secret, tweak, round_num.cast("string"), half, secret), 512
        )

    def _turn(self, char: Column, keystream: Column, index: Column) -> Column:
        """Rotate a character within its alphabet by the 16-bit value at `index` in `keystream`."""
        shift = self._sign * conv(substring(keystream, index * 4 + 1, 4), 16, 10).cast(
            "int"
        )
        result = char
        for alphabet in _ALPHABETS:
            base_code = ord(alphabet[0])
            rotated = F.char(
                pmod(F.ascii(char) - base_code + shift, len(alphabet)) + base_code
            )
            result = when(char.between(alphabet[0], alphabet[-1]), rotated).otherwise(
                result
            )
        return result


def integer_divide(value: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", value, lit(divisor))
