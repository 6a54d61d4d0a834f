"""64-bit SimHash fingerprints of word windows, and their blocks for a multi-index search.

A fingerprint's bit is the majority of that bit over the hashes of the window's words. The 64 vote
counters are held as binary digits, one long for each digit, so a few bitwise operations count a
word in all of them.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
BLOCK_BITS = 64 // NUM_BLOCKS

_COUNTER_BIT_COLUMNS = [f"votes_{1 << digit}" for digit in range(6)]


def with_fingerprints(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Replace the array ``window`` of word hashes by the ``fingerprints`` of its first words.

    There is one for each of the ascending ``sizes``, which lie under 64 and 1 short of a multiple
    of 4. Each word is counted once for all sizes, and words past the array's end vote 0.
    """
    carried = [name for name in windows.columns if name != "window"]
    done = []
    windows = windows.selectExpr(
        "*", *[f"0L AS {digit}" for digit in _COUNTER_BIT_COLUMNS]
    )
    for size in range(3, sizes[-1] + 1, 4):
        kept = [*carried, *done, "window"]
        windows = _add_four_votes(windows, range(size - 4, size), kept)
        if size in sizes:
            done.append(f"fingerprint_{size}")
            windows = windows.selectExpr(
                "*", f"{_at_least_expr(size // 2 + 1)} AS {done[-1]}"
            )
        # A generator of one row is compiled to a method of its own. All steps in one method would
        # be too long for the JVM to optimise.
        if size % 8 == 7 or size == sizes[-1]:
            windows = windows.selectExpr("inline(array(struct(*)))")
    return windows.select(*carried, F.array(*done).alias("fingerprints"))


def _carry_expr(a: str, b: str, c: str) -> str:
    return f"(({a} & {b}) | ({c} & ({a} ^ {b})))"


def _add_four_votes(windows: DataFrame, places: range, kept: list[str]) -> DataFrame:
    """Add four words' votes with carry-save adders."""
    ones, twos, *higher = _COUNTER_BIT_COLUMNS
    words = [
        f"coalesce(get(window, {at}), 0L) AS {name}" for at, name in zip(places, "abcd")
    ]
    pairs = [
        f"{_carry_expr('a', 'b', ones)} AS ab",
        f"{_carry_expr('c', 'd', f'({ones} ^ a ^ b)')} AS cd",
    ]
    carries = itertools.accumulate(
        higher, "{} & {}".format, initial=_carry_expr("ab", "cd", twos)
    )
    return (
        windows.selectExpr("*", *words)
        .selectExpr("*", *pairs)
        .selectExpr(
            *kept,
            f"{ones} ^ a ^ b ^ c ^ d AS {ones}",
            f"{twos} ^ ab ^ cd AS {twos}",
            *[
                f"{digit} ^ ({carry}) AS {digit}"
                for digit, carry in zip(higher, carries)
            ],
        )
    )


def _at_least_expr(votes: int) -> str:
    """The bits whose counters have reached a number, compared from the lowest digit up."""
    reached = "-1L"
    for place, digit in enumerate(_COUNTER_BIT_COLUMNS):
        reached = f"({digit} {'&' if votes >> place & 1 else '|'} {reached})"
    return reached


def block_keys(fingerprint: Column, table: Column) -> Column:
    """The join key of each block of a fingerprint, apart from those of any other ``table``."""
    return F.array(
        *[
            F.shiftright(fingerprint, block * BLOCK_BITS)
            .bitwiseAND((1 << BLOCK_BITS) - 1)
            .bitwiseOR(F.shiftleft(table * NUM_BLOCKS + block, BLOCK_BITS))
            for block in range(NUM_BLOCKS)
        ]
    )


def bit_flip_masks(radius: int) -> list[int]:
    """Bit flips of a key. Fingerprints within ``radius`` differ by one of them in some block."""
    return [
        sum(1 << bit for bit in bits)
        for errors in range(radius // NUM_BLOCKS + 1)
        for bits in itertools.combinations(range(BLOCK_BITS), errors)
    ]
