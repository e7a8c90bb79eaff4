"""Document fingerprints that add up from paragraph fingerprints.

Every paragraph is hashed to a wide vector of small counters, and a document's
fingerprint is the sum of its paragraphs' vectors, each counter modulo 2^16.
The order of paragraphs therefore doesn't matter, equal texts have equal
fingerprints, and a paragraph is inserted or deleted by adding or subtracting
its vector (``add`` and ``subtract``) without the rest of the text.

A paragraph's vector counts, for each of 128 bit positions, how many hashes of
its pieces have that bit set. Its pieces are the runs of up to three words that
start at each word, and the whole paragraph. For unrelated texts the counters
scatter independently around half the number of pieces; pieces that two texts
share push theirs the same way, which ``likeness`` measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 128
MODULUS = 1 << 16
_PAIR = (1 << 32) | 1  # picks two bits, 32 apart, as two counters of one long


def pieces(text: Column) -> Column:
    """Array of the hashes of a text's pieces, paragraph by paragraph (null text: none)."""
    def of(words: Column) -> Column:
        runs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
        return F.concat(runs, F.array(F.xxhash64(F.lit("paragraph"), words)))
    # Words are split in a step of their own: inside the lambda they'd be split again for every word.
    paragraphs = F.transform(F.split(text, "\n"), lambda paragraph: F.split(paragraph, " "))
    return F.flatten(F.transform(paragraphs, of))


def _packed_counters(piece: Column) -> list[Column]:
    """64 sums, each of which counts two of the 128 bits; no text has the 2^31 pieces that could overflow one."""
    halves = (piece, F.xxhash64(piece))
    return [F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(_PAIR))) for half in halves for k in range(32)]


def fingerprint_rows(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, ``n_pieces`` and ``counters`` (128 numbers below 2^16) for each row; ``keys`` identify a row."""
    exploded = rows.select(*keys, F.explode_outer(pieces(F.col(text))).alias("piece"))
    sums = exploded.groupBy(*keys).agg(F.count("piece").alias("n_pieces"),
                                       *[c.alias(f"s{i}") for i, c in enumerate(_packed_counters(F.col("piece")))])
    packed = F.array(*[F.coalesce(f"s{i}", F.lit(0)) for i in range(LANES // 2)])
    low = F.transform(packed, lambda s: s.bitwiseAND(F.lit(MODULUS - 1)).cast("int"))
    high = F.transform(packed, lambda s: F.shiftrightunsigned(s, 32).bitwiseAND(F.lit(MODULUS - 1)).cast("int"))
    return sums.select(*keys, "n_pieces", F.concat(low, high).alias("counters"))


def add(a: Column, b: Column) -> Column:
    """Counters of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def subtract(a: Column, b: Column) -> Column:
    """Counters of a text after the paragraphs with counters ``b`` are deleted."""
    return F.zip_with(a, b, lambda x, y: (x - y + MODULUS) % MODULUS)


def to_hex(counters: Column) -> Column:
    """Counters as 512 lowercase hex digits, four for each."""
    return F.array_join(F.transform(counters, lambda c: F.lpad(F.lower(F.hex(c)), 4, "0")), "")


def likeness(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """Cosine of two fingerprints around their expected counts, from 0 to 1.

    It estimates the share of pieces in common with an error of about 0.09.
    Equal fingerprints give 1, also those of two empty texts.
    """
    def centred(counters: Column, n: Column) -> Column:
        half = MODULUS // 2
        return F.transform(counters, lambda c: ((2 * c - n) % MODULUS + MODULUS + half) % MODULUS - half)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    x, y = centred(a, n_a), centred(b, n_b)
    norm = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, F.lit(1.0)).when(norm == 0, F.lit(0.0)) \
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / norm)))


def ordered_buckets(rows: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """``rows`` cut into buckets of ascending ``column``, each with a copy of its predecessor's last value's rows.

    Adds ``bucket`` and ``copied``: true for rows repeated from the bucket
    below, or, in the lowest bucket, from the very last one. Within a bucket,
    in descending order with copies last, each row is followed by its
    successor in the whole table, after the last row by the first, so windows
    over buckets need no global sort. Rows with a null value rank lowest.
    """
    shares = [i / n_buckets for i in range(1, n_buckets)]
    found = rows.agg(F.percentile_approx(column, shares or [0.5], 100 * n_buckets).alias("cuts"),
                     F.max(column).alias("last")).first()
    last = found["last"]
    cuts = sorted({c for c in found["cuts"] or [] if c != last})  # upper ends of all buckets but the last
    value = F.col(column)
    if not cuts:
        below, ends_here = F.lit(0), F.lit(False)
    else:
        # Binary search for the number of cuts below the value.
        bounds = F.array(*[F.lit(c) for c in cuts])
        steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
        below = F.coalesce(F.aggregate(
            F.array(*[F.lit(s) for s in steps]), F.lit(0),
            lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at)), F.lit(0))
        ends_here = F.coalesce(F.get(bounds, F.col("bucket")) == value, F.lit(False))
    homes = rows.withColumn("bucket", below)
    is_last = value.eqNullSafe(F.lit(last))
    targets = F.filter(F.array(
        F.struct(F.col("bucket").alias("to"), F.lit(False).alias("copied")),
        F.when(ends_here, F.struct((F.col("bucket") + 1).alias("to"), F.lit(True).alias("copied"))),
        F.when(is_last, F.struct(F.lit(0).alias("to"), F.lit(True).alias("copied")))), lambda t: t.isNotNull())
    return homes.withColumn("target", F.explode(targets)) \
        .select(*rows.columns, F.col("target.to").alias("bucket"), F.col("target.copied").alias("copied"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                       n_buckets: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited form, and compare both and the next document.

    The edited text has its last floor(n/2) characters replaced by as many (or
    all) of the first ones of the next document in descending id order; the
    first follows the last. Null texts count as empty; rows with equal ids are
    ordered by text. Returns the id, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (arrays of counters),
    ``near_edited`` and ``near_next``.

    Texts are shuffled once, by ranges of ids; everything else happens within
    those ranges.
    """
    spark = docs.sparkSession
    n_buckets = n_buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("copied"), F.col("id").desc_nulls_last(), F.col("text")]
    bucket = Window.partitionBy("bucket")
    numbered = ordered_buckets(rows, "id", n_buckets).select(
        "bucket", "id", "text", "copied", F.lead("text").over(bucket.orderBy(*order)).alias("next"),
        F.row_number().over(bucket.orderBy(*order)).alias("at"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.coalesce(F.substring(F.col("next"), F.lit(1), half), F.lit("")))
    texts = numbered.withColumn("edited", edited).select(
        "bucket", "at", "id", "copied", F.length("text").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text")),
                          F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v"))
    keys = ["bucket", "at", "id", "copied", "n_chars", "edited_sha256"]
    # Grouping by the bucket and more keeps the rows where the texts already are.
    prints = fingerprint_rows(texts.select(*keys, "v.version", "v.text"), [*keys, "version"], "text")
    steps = bucket.orderBy("at", "version")
    after = {f"{c}_{k}": F.lead(c, k).over(steps) for c in ("counters", "n_pieces") for k in (1, 2)}
    near = lambda k: likeness(F.col("counters"), F.col("n_pieces"), F.col(f"counters_{k}"), F.col(f"n_pieces_{k}"))
    return prints.withColumns(after).where("version = 0 and not copied").select(
        F.col("id").alias(id_column), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        F.col("counters").alias("fingerprint"), F.col("counters_1").alias("edited_fingerprint"),
        near(1).alias("near_edited"), near(2).alias("near_next"))
