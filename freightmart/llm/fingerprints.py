"""Document fingerprinting with one-permutation MinHash, using only built-in SQL functions and no shuffle.

Each word shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe order, which is the same for all
documents (optimal densification; Shrivastava, 2017). Only a few low-order bits of each bin are stored, and the
similarity estimate corrects for chance collisions (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.binding import let

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class FingerprintScheme:
    """Fingerprint layout parameters. The defaults use 128 bytes and estimate similarity to within about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, and bits at most 32."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def fingerprint(self, text_expr: str) -> Column:
        """Return the fingerprint of the SQL expression ``text_expr``, packed into an array of longs.

        Case and whitespace differences are ignored. A text with too few words is treated as a single shingle, so all
        null, empty and blank texts share one fingerprint, which is dissimilar to all others.
        """
        bins_per_long = 64 // self.bits
        width = self.shingle_words
        # Salt the hash with the bin index so that bins filled from the same value do not have correlated collisions.
        low_bits = f"xxhash64({self._densified('bin')}, bin) & {2**self.bits - 1}L"
        gap = (
            f"{self._bin_of('low')} - if(i = 0, 0, {self._bin_of('minima[i - 1]')} + 1)"
        )
        return F.expr(
            let(
                f"""transform(sequence(0, {self.bins - 1}, {bins_per_long}), first_bin -> aggregate(
                    sequence(first_bin, first_bin + {bins_per_long - 1}), 0L,
                    (packed, bin) -> shiftleft(packed, {self.bits}) | ({low_bits})))""",
                words=rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '\\S+', 0)",
                hashes=f"""sort_array(transform(sequence(1, greatest(size(words) - {width - 1}, 1)),
                    i -> shiftrightunsigned(xxhash64(slice(words, i, {width})), 1)))""",
                minima=f"filter(hashes, (h, i) -> i = 0 OR {self._bin_of('h')} != {self._bin_of('hashes[i - 1]')})",
                slots=f"flatten(transform(minima, (low, i) -> array_append(array_repeat(bigint(NULL), {gap}), low)))",
            )
        )

    def likeness(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        any_bit_set = " | ".join(
            f"shiftrightunsigned(differing, {shift})" for shift in range(self.bits)
        )
        low_bit_mask = f"bigint(conv('{sum(1 << shift for shift in range(0, 64, self.bits)):x}', 16, -10))"
        mismatches = f"""aggregate(zip_with({left}, {right}, (a, b) -> a ^ b), 0,
            (total, differing) -> total + bit_count(({any_bit_set}) & {low_bit_mask}))"""
        baseline_mismatches = self.bins * (1 - 2**-self.bits)
        return F.expr(
            let(
                f"if(unequal > {baseline_mismatches}, 0D, 1 - unequal / {baseline_mismatches}D)",
                unequal=mismatches,
            )
        )

    def _bin_of(self, hash_expr: str) -> str:
        return f"int(shiftright({hash_expr}, {64 - self.bins.bit_length()}))"

    def _densified(self, bin_expr: str) -> str:
        """Build SQL for a bin's minimum hash, falling back to the first non-empty bin in its probe order.

        The order consists of a few independent probes followed by a random ranking of all bins, so the search always
        terminates. Only texts with few non-empty bins reach the ranking step.
        """
        probes = (
            f"int(xxhash64({bin_expr}, {attempt}) & {self.bins - 1})"
            for attempt in range(_DIRECT_PROBES)
        )
        rank = f"xxhash64({bin_expr}, -1, {self._bin_of('donor')})"
        fallback = f"array_min(transform(minima, donor -> named_struct('rank', {rank}, 'donor', donor))).donor"
        return f"coalesce({', '.join(f'get(slots, {index})' for index in (bin_expr, *probes))}, {fallback})"


def add_fingerprints(
    docs_df: DataFrame, scheme: FingerprintScheme = FingerprintScheme()
) -> DataFrame:
    """Add a deterministic ``fingerprint`` column computed from the full text. Null text is treated as empty."""
    return docs_df.withColumn("fingerprint", scheme.fingerprint("text"))


def fingerprint_to_hex(fingerprint: str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.expr(
        f"lower(array_join(transform({fingerprint}, packed -> lpad(hex(packed), 16, '0')), ''))"
    )
