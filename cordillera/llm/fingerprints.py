"""Document fingerprints sensitive to edit distance: Order MinHash, built from column functions only.

A k-mer is three consecutive words. Equal k-mers of a text are numbered by occurrence, so repeats count.
The occurrences with the smallest hashes are selected, put back in text order, and every two neighbours
are hashed together. Moving a passage changes these pairs, which a plain set of k-mers would not notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordillera.llm.shared import bound, word_runs, words_of

# Words of spaced scripts, cut at 32 characters; every other visible character is a word of its own.
WORD = r"[!-~\x{80}-\x{2E7F}]{1,32}|\S"
KMER_WORDS = 3
SELECTED = 64
# A k-mer's hash and its place share one 64-bit number: the hash above, the place in the lower 26 bits.
PLACE_BITS = 26


def _packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place.cast("bigint"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _numbered(sorted_kmers: Column) -> Column:
    """Hash each k-mer with its occurrence number. Equal k-mers are neighbours, in text order."""
    def kmer(x: Column) -> Column:
        return F.shiftright(x, PLACE_BITS)

    def number(s: Column) -> Column:
        firsts = F.filter(F.transform(s, lambda x, i: F.when(
            (i == 0) | (kmer(x) != kmer(F.get(s, i - 1))), i).otherwise(-1)), lambda i: i >= 0)

        def runs(f: Column) -> Column:
            each = F.transform(f, lambda start, r: F.transform(
                F.slice(s, start + 1, F.coalesce(F.get(f, r + 1), F.size(s)) - start),
                lambda x, occurrence: _packed(F.xxhash64(kmer(x), occurrence), _place(x))))
            alone = F.transform(s, lambda x: _packed(F.xxhash64(kmer(x), F.lit(0)), _place(x)))
            return F.when(F.size(f) == F.size(s), alone).otherwise(F.flatten(each))
        return bound(firsts, runs)
    return bound(sorted_kmers, number)


def order_minhash(text: Column) -> Column:
    """The fingerprint of `text` as an array of hashes; texts without visible characters have none."""
    kmers = F.transform(word_runs(words_of(text, WORD), KMER_WORDS), _packed)
    smallest = F.slice(F.sort_array(_numbered(F.sort_array(kmers))), 1, SELECTED)
    in_order = F.transform(F.sort_array(F.transform(smallest, lambda x: F.struct(
        _place(x).alias("place"), F.shiftright(x, PLACE_BITS).alias("kmer")))), lambda s: s["kmer"])
    return bound(in_order, lambda s: F.transform(
        F.slice(s, F.lit(1), F.greatest(F.size(s) - 1, F.least(F.size(s), F.lit(1)))),
        lambda x, i: F.hash(x, F.get(s, i + 1))))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes of two fingerprints, 0 to 1; two empty fingerprints are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(
        h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of `text` as the array column `name`. NULL text counts as empty. Each row is
    handled alone, without a shuffle, so repeated rows and skewed sources cost nothing extra."""
    return docs.withColumn(name, order_minhash(F.coalesce(F.col(text), F.lit(""))))
