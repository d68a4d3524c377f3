"""Document fingerprints from closed syncmers, as column expressions that stay in the JVM.

A k-mer is a run of ``k`` words. It is a closed syncmer if, of the runs of ``s`` words inside it,
the one with the smallest hash is its first or its last. That depends on the k-mer alone, so a
passage has the same anchors in any context, and two texts that share ``2k - s - 1`` words in a
row are sure to share an anchor.

A fingerprint is a sorted array of longs, one per distinct anchor: 38 bits of the k-mer's hash,
then 24 bits of the word position where it first occurs. Positions wrap after 16 million words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import let, quoted_col

_HASH_BITS = 38
_POSITION_BITS = 24
_POSITION_MASK = 2**_POSITION_BITS - 1
# Thai, Japanese and Chinese are written without spaces, so each of their characters is a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"


def with_fingerprints(
    docs: DataFrame, k: int = 5, s: int = 2, text: str = "text"
) -> DataFrame:
    """Add each row's ``fingerprint``, replacing a column of that name. Repeated rows stay."""
    return docs.withColumn("fingerprint", fingerprint(quoted_col(text), k, s))


def fingerprint(text: Column, k: int = 5, s: int = 2) -> Column:
    """The anchors of a whole text, whatever the white space between its words.

    An edge that only ties for the smallest hash counts too. A text without any syncmer, such as
    a null, empty or very short one, has a single anchor made of all its words.
    """
    if not 0 < s < k:
        raise ValueError("the inner length s must lie between 0 and k")

    def is_closed(inner: Column, start: Column) -> Column:
        hashes = [F.get(inner, start + step) for step in range(k - s + 1)]
        return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

    def anchors_of(words: Column) -> Column:
        def run_hash(start: Column, length: int) -> Column:
            return F.xxhash64(*(F.get(words, start + step) for step in range(length)))

        inner = F.transform(
            _indices(F.size(words) - s + 1), lambda start: run_hash(start, s)
        )
        starts = _indices(F.size(words) - k + 1)
        chosen = let(
            inner,
            lambda hashes: F.filter(starts, lambda start: is_closed(hashes, start)),
        )
        anchors = F.sort_array(
            F.transform(chosen, lambda at: _encode_anchor(run_hash(at, k), at))
        )
        whole_text = F.array(_encode_anchor(F.xxhash64(words), F.lit(0)))
        return let(
            anchors,
            lambda a: F.when(F.size(a) > 0, _deduplicate_anchors(a)).otherwise(
                whole_text
            ),
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), anchors_of)


def anchor_hash(anchor: Column) -> Column:
    """The part of an anchor that names its k-mer, by which anchors are joined."""
    return F.shiftright(anchor, _POSITION_BITS)


def anchor_position(anchor: Column) -> Column:
    """The word, counted from 0, at which an anchor starts."""
    return anchor.bitwiseAND(_POSITION_MASK)


def fingerprint_to_hex(anchors: Column) -> Column:
    """A fingerprint as hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def match_anchors(left: Column, right: Column) -> Column:
    """Where two fingerprints share an anchor: word positions (left, right), in left order."""
    return F.transform(
        _position_pairs(left, right),
        lambda pair: F.struct(
            F.shiftright(pair, _POSITION_BITS).alias("left"),
            anchor_position(pair).alias("right"),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of all anchors that both texts hold in the same order, from 0 to 1.

    This is the Jaccard similarity of the anchors, less those that lie before the preceding
    shared anchor in the right text. Equal texts give 1.
    """

    def share(pairs: Column) -> Column:
        def follows(pair: Column, index: Column) -> Column:
            before = F.get(pairs, index - 1)
            return (index == 0) | (anchor_position(pair) >= anchor_position(before))

        return F.size(F.filter(pairs, follows)) / (
            F.size(left) + F.size(right) - F.size(pairs)
        )

    return let(_position_pairs(left, right), share)


def _position_pairs(left: Column, right: Column) -> Column:
    """Merge by (hash, side), which puts the two places of a shared anchor next to each other."""

    def marked(anchors: Column, side: int) -> Column:
        def mark(anchor: Column) -> Column:
            key = anchor_hash(anchor) * 2 + side
            return F.shiftleft(key, _POSITION_BITS) + anchor_position(anchor)

        return F.transform(anchors, mark)

    def pairs_in(merged: Column) -> Column:
        def pair_at(index: Column) -> Column:
            ours, theirs = (
                anchor_position(F.get(merged, index + side)) for side in (0, 1)
            )
            return F.coalesce(F.shiftleft(ours, _POSITION_BITS) + theirs, F.lit(0))

        def is_shared(index: Column) -> Column:
            return (
                anchor_hash(F.get(merged, index).bitwiseXOR(F.get(merged, index + 1)))
                == 1
            )

        return F.sort_array(
            F.transform(F.filter(_indices(F.size(merged) - 1), is_shared), pair_at)
        )

    return let(F.sort_array(F.concat(marked(left, 0), marked(right, 1))), pairs_in)


def _encode_anchor(kmer_hash: Column, position: Column) -> Column:
    kept_bits = F.shiftrightunsigned(kmer_hash, 64 - _HASH_BITS)
    return F.shiftleft(kept_bits, _POSITION_BITS) + position.bitwiseAND(_POSITION_MASK)


def _deduplicate_anchors(anchors: Column) -> Column:
    """Of sorted anchors, the first with each hash."""
    return F.filter(
        anchors,
        lambda a, i: (i == 0) | (anchor_hash(a) != anchor_hash(F.get(anchors, i - 1))),
    )


def _indices(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array_repeat(F.lit(0), 0)
    )
