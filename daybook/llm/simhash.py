"""SimHash fingerprints and multi-index Hamming keys, built with Spark's bitwise functions.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import with_pushdown_barrier

BITS = 64

# Spark codegen emits one method per counting step. The JVM would not compile a much longer method.
_HASHES_PER_STEP = 16


@dataclass(frozen=True)
class HammingIndex:
    """Generates join keys that match any two fingerprints within Hamming distance ``radius``.

    When two such fingerprints are split into ``blocks`` blocks, at least one block differs by at
    most ``radius // blocks`` bits. The indexed side enumerates all such variants of each block, and
    the probe side uses its blocks unchanged. Fewer blocks mean more selective lookups but a larger
    index.
    """

    radius: int = 9
    blocks: int = 5

    def probe_keys(self, fingerprint: Column, namespace: Column) -> list[Column]:
        """Return one key per block. Keys only match within a ``namespace``, a small integer."""
        return [
            F.shiftrightunsigned(
                F.shiftleft(fingerprint, BITS - end), BITS - end + start
            ).bitwiseXOR(
                F.shiftleft(
                    namespace.cast("long") * self.blocks + i, self._widest_block()
                )
            )
            for i, (start, end) in enumerate(self._bounds())
        ]

    def stored_keys(self, fingerprint: Column, namespace: Column) -> Column:
        """Return an array of all block keys with up to ``radius // blocks`` bits flipped."""

        def generate_variants(key: Column, width: int) -> Column:
            flip_masks = [
                sum(1 << bit for bit in bits)
                for n_flips in range(self.radius // self.blocks + 1)
                for bits in combinations(range(width), n_flips)
            ]
            return F.transform(F.lit(flip_masks), lambda mask: key.bitwiseXOR(mask))

        keys = zip(self.probe_keys(fingerprint, namespace), self._bounds())
        return F.concat(
            *(generate_variants(key, end - start) for key, (start, end) in keys)
        )

    def is_near(self, left: Column, right: Column) -> Column:
        """Check whether two fingerprints are within Hamming distance ``radius``."""
        return F.bit_count(left.bitwiseXOR(right)) <= self.radius

    def _bounds(self) -> list[tuple[int, int]]:
        return list(pairwise(BITS * i // self.blocks for i in range(self.blocks + 1)))

    def _widest_block(self) -> int:
        return max(end - start for start, end in self._bounds())


def with_simhashes(
    df: DataFrame, sizes: Sequence[int], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and a ``simhash_<size>`` of ``hashes[start:start + size]`` per size.

    Each SimHash bit is a majority vote over the hashes. All 64 bits are counted in parallel with
    bit-sliced counters: each column holds one binary digit of all 64 counts, and adder circuits
    accumulate hashes into these columns. Each size reuses the counts of the previous size. Hashes
    past the end of the array are treated as 0.
    """
    df = df.selectExpr(*keep_cols, f"slice(hashes, start + 1, {max(sizes)}) AS hashes")
    output_cols = list(keep_cols)
    for prev_size, size in pairwise([0, *sorted(sizes)]):
        for start, end in pairwise([*range(prev_size, size, _HASHES_PER_STEP), size]):
            df = _count_votes(df, start, end, output_cols)
        output_cols.append(f"simhash_{size}")
        df = df.withColumn(output_cols[-1], F.expr(_majority_bits_sql(size)))
    return df.select(*output_cols)


def _count_votes(
    df: DataFrame, start: int, end: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Add ``hashes[start:end]`` to bit-sliced counters that already cover ``hashes[:start]``."""
    circuit = _BitwiseCircuit()
    addends = [
        [circuit.wire(digit)] if digit in _digit_column_names(start) else []
        for digit in _digit_column_names(end)
    ]
    addends[0] += [
        circuit.wire(f"coalesce(get(hashes, {i}), 0L)") for i in range(start, end)
    ]
    circuit.add_up(addends)
    for layer in circuit.layers.values():
        df = df.selectExpr("*", *layer)
    counts = {
        digit: F.col(wire) for digit, (wire,) in zip(_digit_column_names(end), addends)
    }
    passthrough_cols = {name: F.col(name) for name in ("hashes", *keep_cols)}
    return df.select(with_pushdown_barrier(**passthrough_cols, **counts))


def _digit_column_names(n_hashes: int) -> list[str]:
    return [f"digit_{bit_pos}" for bit_pos in range(n_hashes.bit_length())]


def _majority_bits_sql(n_hashes: int) -> str:
    """Build SQL that sets the bits whose count exceeds half, comparing from the lowest digit up."""
    majority_expr, half = "0L", n_hashes // 2
    for bit_pos, digit in enumerate(_digit_column_names(n_hashes)):
        majority_expr = (
            f"({digit} {'&' if half >> bit_pos & 1 else '|'} {majority_expr})"
        )
    return majority_expr


class _BitwiseCircuit:
    """Named bitwise SQL expressions, grouped into layers that depend only on earlier layers."""

    def __init__(self) -> None:
        self.layers: dict[int, list[str]] = {}
        self._layer_of: dict[str, int] = {}

    def wire(self, expr: str, inputs: Sequence[str] = ()) -> str:
        """Register an expression over existing wires and return its column alias."""
        name = f"wire_{len(self._layer_of)}"
        self._layer_of[name] = 1 + max(map(self._layer_of.get, inputs), default=0)
        self.layers.setdefault(self._layer_of[name], []).append(f"{expr} AS {name}")
        return name

    def add_up(self, digits: list[list[str]]) -> None:
        """Reduce the wires at each bit position to one, in place, propagating carries."""
        for bit_pos, addends in enumerate(digits):
            while len(addends) > 1:
                addends.sort(key=self._layer_of.get)
                a, b, *carry_in = inputs = addends[:3]
                addends[:3] = [self.wire(" ^ ".join(inputs), inputs)]
                carry_out = f"{a} & {b}" + "".join(
                    f" | {c} & ({a} | {b})" for c in carry_in
                )
                if bit_pos + 1 < len(digits):
                    digits[bit_pos + 1].append(self.wire(carry_out, inputs))
