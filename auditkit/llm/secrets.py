"""Secrets in text: named patterns, and strings too random to be words or identifiers.

The second kind is found with two first-order Markov models of characters,
one of random strings and one of ordinary identifiers. A candidate string is a
secret when its log-likelihood under the first exceeds that under the second
by a margin. All steps are built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern, the group whose length counts, and its least length, by kind; the order breaks ties between spans.
NAMED_PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SPAN = "array<struct<kind:string,start:int,end:int,text:string>>"


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of the leftmost non-overlapping matches whose ``group`` has at least ``least`` characters.

    Offsets count code points; the end is exclusive. Built-in functions return
    matches without offsets, so these are summed from the matches and the text
    between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), sizes.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["match"].alias("text"))
        return F.struct(end.alias("at"), F.when(part["size"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["spans"])) \
        .otherwise(F.lit([]).cast(SPAN))


def _symbols(value: Column) -> Column:
    """Array of the string's character numbers, from 1; 0 for characters outside the alphabet."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c))


def labelled_samples(docs: DataFrame, text: str = "text", max_documents: int = 500) -> DataFrame:
    """Strings labelled ``is_random``, to train from where a corpus has no labelled secrets.

    Ordinary ones are the distinct words of 8 or more characters, without
    digits, of about ``max_documents`` documents chosen by hash. For each word
    its digest is written in three alphabets that keys and tokens use, which
    gives as many random strings of each.
    """
    share = min(1.0, max_documents / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z_-]{8,}"), F.lit(0))).alias("value")) \
        .distinct()
    digest = F.sha2("value", 256)
    coded = F.base64(F.unhex(digest))
    return words.select(F.explode(F.array(
        F.struct("value", F.lit(False).alias("is_random")), F.struct(digest.alias("value"), F.lit(True).alias("is_random")),
        F.struct(coded.alias("value"), F.lit(True).alias("is_random")),
        F.struct(F.upper(F.regexp_replace(coded, "[+/=]", "")).alias("value"), F.lit(True).alias("is_random")))).alias("s")) \
        .select("s.*")


def train(samples: DataFrame, value: str = "value", is_random: str = "is_random") -> list[float] | None:
    """Log-likelihood ratios (random against ordinary) of all pairs of neighbouring characters.

    The table has one entry for each pair of the alphabet, whatever the number
    of samples. None if a class has no sample: nothing can be told apart then.
    """
    size = len(SYMBOLS) + 1
    codes = samples.where(F.col(value).isNotNull() & F.col(is_random).isNotNull()) \
        .select(F.col(is_random).alias("r"), _symbols(F.col(value)).alias("c"))
    pairs = codes.select("r", F.explode(F.transform("c", lambda a, i: a * size + F.get("c", i + 1))).alias("pair"))
    counts = {(row["r"], row["pair"]): row["count"] for row in pairs.where("pair is not null").groupBy("r", "pair").count().collect()}
    if len({r for r, _ in counts}) < 2:
        return None

    def log_likelihood(label: bool) -> list[float]:
        out = []
        for a in range(size):
            row = [counts.get((label, a * size + b), 0) + 0.5 for b in range(size)]
            out += [math.log(n / sum(row)) for n in row]
        return out
    return [r - o for r, o in zip(log_likelihood(True), log_likelihood(False))]


def random_stretches(value: Column, ratios: list[float], margin: float) -> Column:
    """Array of (start, end): the stretches of a string whose log-likelihood ratio reaches ``margin``.

    The ratios of neighbouring characters are summed. Stretches start and end
    with whole runs of letters and digits; at these places the sum starts anew
    when it is below zero or by ``margin`` below its height.
    """
    size = len(SYMBOLS) + 1
    # One literal that is parsed once per task, not thousands of expressions.
    table = F.split(F.lit(",".join(f"{r:.2f}" for r in ratios)), ",").cast("array<double>")
    none = F.lit([]).cast("array<struct<start:int,end:int>>")

    def state(last, at, total, start, best, end, found) -> Column:
        return F.struct(last.cast("int").alias("last"), at.cast("int").alias("at"), total.cast("double").alias("sum"), start.cast("int").alias("start"),
                        best.cast("double").alias("best"), end.cast("int").alias("end"), found.alias("found"))

    def closed(s: Column) -> Column:
        return F.when(s["best"] >= margin, F.concat(s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["found"])

    def step(s: Column, c: Column) -> Column:
        apart, higher = c > SYMBOLS.index("9") + 1, s["sum"] > s["best"]
        over = apart & ((s["sum"] <= 0) | (s["sum"] <= s["best"] - margin))
        total = s["sum"] + F.coalesce(F.get(table, s["last"] * size + c), F.lit(0.0))
        new = lambda if_over, otherwise: F.when(over, if_over).otherwise(otherwise)
        return state(new(F.lit(None), c), s["at"] + 1, new(F.lit(0.0), total), new(s["at"] + 1, s["start"]),
                     new(F.lit(0.0), F.when(apart & higher, s["sum"]).otherwise(s["best"])),
                     F.when(apart & higher, s["at"]).otherwise(s["end"]), new(closed(s), s["found"]))

    def last(s: Column) -> Column:
        higher = s["sum"] > s["best"]
        return closed(state(s["last"], s["at"], s["sum"], s["start"], F.greatest(s["sum"], s["best"]), F.when(higher, s["at"]).otherwise(s["end"]), s["found"]))
    zero = F.lit(0)
    return F.aggregate(_symbols(value), state(F.lit(None), zero, zero, zero, zero, zero, none), step, last)


def find_secrets(docs: DataFrame, ratios: list[float] | None, text: str = "text", margin: float = 12.0) -> DataFrame:
    """Add ``named_secrets`` and ``random_strings``, arrays of (kind, start, end, text).

    Random strings are stretches, in runs of 16 or more key characters, that the
    models tell from identifiers by at least ``margin`` and that no named secret overlaps.
    Null texts have neither. Existing columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = F.concat(*[find_spans(whole, kind, *rest) for kind, rest in NAMED_PATTERNS.items()])
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(NAMED_PATTERNS) for x in (kind, i)])
    in_order = F.transform(F.array_sort(F.transform(named, lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span")))), lambda s: s["span"])
    found = docs.drop("named_secrets", "random_strings").withColumn("named_secrets", in_order)
    if ratios is None:
        return found.withColumn("random_strings", F.lit([]).cast(SPAN))
    stretches = F.flatten(F.transform(find_spans(whole, "random", CANDIDATE), lambda s: F.transform(
        random_stretches(s["text"], ratios, margin), lambda x: F.struct(
            s["kind"].alias("kind"), (s["start"] + x["start"]).alias("start"), (s["start"] + x["end"]).alias("end"),
            F.substring(s["text"], x["start"] + 1, x["end"] - x["start"]).alias("text")))))
    random = F.filter(stretches, lambda s: ~F.exists("named_secrets", lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"])))
    return found.withColumn("random_strings", random)


def describe(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
