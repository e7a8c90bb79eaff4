"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so texts that share most shingles get fingerprints that differ in few bits.
Fingerprints within ``max_bits`` of each other are found without comparing all
pairs: cut into ``(max_bits + 1) // 2`` segments, one segment of such a pair
differs by at most one bit. Of two segments that differ in one bit, one has
that bit set, and clearing it gives the other; so each fingerprint is indexed
by its segments as they are and looked up by its segments with none or one of
their set bits cleared.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.rows import row_key
from auditkit.operators.graph import connected_components
from auditkit.session import checkpoint_root

HASH_SEED = 42


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of one text; zero for a text without words.

    Letters A-Z are lower-cased and words are runs of characters other than
    ASCII white space. Shorter texts form one shingle. A bit is set when more
    than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # keeps the unpacked bits of very long texts small
        part = np.array(hashes[at:at + 65536], dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint",
                     shingle_words: int = 3) -> DataFrame:
    """Add the SimHash of a text column as a signed 64-bit number (null and blank texts: 0)."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")
    return docs.withColumn(output, simhash(F.col(text)))


def fingerprint_links(prints: DataFrame, column: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once. Pairs can come more than once.
    Both sides are shuffled: each fingerprint becomes dozens of keys here, so a
    side that looks small enough to broadcast beforehand may fill the driver.
    """
    parts = max(1, (max_bits + 1) // 2)
    if parts > 8:
        raise ValueError("max_bits above 16 leaves segments too short to index")
    cuts = [64 * i // parts for i in range(parts + 1)]

    def segment(i: int):
        width = cuts[i + 1] - cuts[i]
        value = F.shiftrightunsigned(F.col(column), cuts[i])
        return value.bitwiseAND(F.lit((1 << width) - 1)) if width < 64 else value

    def cleared(i: int):
        value = segment(i)
        bits = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(cuts[i + 1] - cuts[i])])
        one_less = F.transform(F.filter(bits, lambda b: value.bitwiseAND(b) != 0), lambda b: value.bitwiseXOR(b))
        return F.concat(F.array(value), one_less)

    def in_part(i: int, values):
        return F.transform(values, lambda value: F.struct(F.lit(i).alias("part"), value.alias("value")))

    def keyed(alias: str, keys):
        rows = F.flatten(F.array(*[in_part(i, keys(i)) for i in range(parts)]))
        return prints.select(F.col(column).alias(alias), F.explode(rows).alias("k")).select(alias, "k.part", "k.value")

    indexed = keyed("a", lambda i: F.array(segment(i)))
    looked_up = keyed("b", cleared)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return indexed.hint("merge").join(looked_up, (indexed.part == looked_up.part) & (indexed.value == looked_up.value)
                        & (F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable.

    Texts are hashed once, into a narrow table under the checkpoint folder.
    Equal fingerprints belong together, so copies are folded into one
    fingerprint before any pairing. Null and blank texts share fingerprint 0.
    A group whose ids are all null has a null component. ``keep`` names
    further columns of ``docs`` to return.
    """
    return _rooted_groups(docs, id_column, text, shingle_words, max_bits, keep).drop("root")


def _rooted_groups(docs: DataFrame, id_column: str, text: str, shingle_words: int, max_bits: int, keep: tuple[str, ...]) -> DataFrame:
    """``near_duplicate_groups`` with ``root``, a fingerprint that only one group has, whatever its ids are."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs.select(id_column, text, *keep), text, "fingerprint", shingle_words) \
        .drop(text).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits=max_bits), "a", "b")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left") \
        .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return prints.join(members, "fingerprint").select(id_column, "fingerprint", "component_id", *keep, "root")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents left when each group of near duplicates keeps its row with the smallest id.

    Of rows that share this id, the one with the smallest row hash stays, once.
    All documents without a word form one group. Columns stay as they are.
    """
    # The document travels as one struct, so that no column name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key(id_column, text).alias("row"))
    texts = rows.select(F.col("doc").getField(id_column).alias("id"), F.col("doc").getField(text).alias("text"), "row.hash")
    groups = _rooted_groups(texts, "id", "text", shingle_words, max_bits, ("hash",))
    first = F.min(F.struct(F.col("id").isNull(), "id", "hash"))
    kept = groups.groupBy("root").agg(first.alias("first")).select(F.struct("first.id", "first.hash").alias("row"))
    return rows.join(kept, "row").dropDuplicates(["row"]).select("doc.*")
