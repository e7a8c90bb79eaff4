"""Removal of lines that repeat, exactly or with one word changed, across a corpus.

In short lines, and those of few words, as in scripts without spaces, a word is
too much of the line; there one character may differ. Lines whose digits differ
state different facts, such as amounts or dates, and never count as repeats. Any
other changed word may change what a line says too, such as a name or a weekday:
where that matters, only exact repeats should be removed.

The earliest occurrence of a line stays: the one in the document with the
smallest id, and there the first. Two lines within one word's edit of each
other are found through their deletion neighbourhoods: all forms of a line
with one word left out are hashed, equal forms meet, and the lines themselves
are compared. Since one edit leaves one half of a line as it was, only lines
that share a half with a different line need such forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.llm.rows import row_key
from auditkit.session import checkpoint_root

#: What a line with a word has.
WORD = r"[\p{L}\p{N}]"


def _bind(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once although ``use`` names it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def has_word(line: Column) -> Column:
    """Whether a line has a letter or digit; most show it at once."""
    return F.substring(line, 1, 20).rlike(WORD) | line.rlike(WORD)


def has_words(line: Column, count: int) -> Column:
    """Whether spaces part a line into at least ``count`` words."""
    return F.call_function("substring_index", line, F.lit(" "), F.lit(count - 1)) != line


def in_units(line: Column, min_words: int = 5, min_chars: int = 30) -> Column:
    """The line itself if it has as many words and characters, or else its characters parted by spaces.

    Each character is marked by a line feed, which no line has, so that it never equals a word.
    """
    characters = F.rtrim(F.regexp_replace(F.translate(line, " ", "\n"), r"(?s)(.)", "$1\n "))
    return F.when(has_words(line, min_words) & (F.length(line) >= min_chars), line).otherwise(characters)


def end_keys(line: Column, words: int) -> Column:
    """Hashes of a line's first and last ``words`` words.

    One edit leaves one end of a line as it was, so two lines of at least
    twice as many words that are within one word's edit share a key.
    """
    return F.array(*[F.xxhash64(F.lit(end), F.call_function("substring_index", line, F.lit(" "), F.lit(end * words))) for end in (1, -1)])


def half_keys(line: Column) -> Column:
    """Hashes that two lines within one word's edit share at least one of.

    A line of n words can meet lines of n - 1, n or n + 1 words. For the
    shorter length m of a pair, either the first m // 2 words or the last
    m - m // 2 words are the same in both.
    """
    n = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    def part(m: Column, end: str, count: Column) -> Column:
        return F.xxhash64(F.lit(end), m, F.call_function("substring_index", line, F.lit(" "), count))
    half = lambda m: F.floor(m / 2).cast("int")
    return F.array(*[key for m in (n - 1, n) for key in (part(m, "first", half(m)), part(m, "last", half(m) - m))])


def running_xor(start: Column, values: Column) -> Column:
    """``start`` combined with all values before each place.

    Growing an array copies it, so this is done in blocks of about the root of the array's size.
    """
    append = lambda found, value: F.concat(found, F.array(F.element_at(found, -1).bitwiseXOR(value)))

    def of(v: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(v), step), lambda at: F.aggregate(
            F.slice(v, at, step), F.array(F.lit(0).cast("long")), append))
        return _bind(blocks, lambda b: _bind(F.aggregate(b, F.array(start), lambda found, block: append(found, F.element_at(block, -1))),
                                             lambda before: F.flatten(F.transform(b, lambda block, i: F.transform(
                                                 F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x.bitwiseXOR(F.get(before, i)))))))
    return _bind(values, of)


def deletion_keys(words: Column) -> Column:
    """Array of (role, key): hashes of the line whole, and of the line with each word left out.

    Two lines with one word replaced share a key that names the place left
    out (``role`` 0). Where one line has a word more, the shorter one whole (1)
    has the key of a form of the longer one (2). No form is written out.
    A form's hash combines those of its words and their places in it. Moving
    the gap by one word changes two of them, so all forms of a line take one pass.
    """
    def of(w: Column) -> Column:
        n = F.size(w)
        xor = lambda hashes, start: F.aggregate(hashes, start, lambda a, b: a.bitwiseXOR(b))
        whole = xor(F.transform(w, lambda word, i: F.xxhash64(word, i)), F.lit(0).cast("long"))
        # Without its first word, every other word of the line moves one place forward.
        rest = xor(F.transform(F.slice(w, F.lit(2), n), lambda word, i: F.xxhash64(word, i)), F.lit(0).cast("long"))
        moves = F.transform(F.slice(w, F.lit(2), n), lambda word, i: F.xxhash64(F.get(w, i), i).bitwiseXOR(F.xxhash64(word, i)))
        keyed = F.transform(running_xor(rest, F.concat(moves, F.array(F.lit(0).cast("long")))), lambda x, at: F.array(
            F.struct(F.lit(0).alias("role"), F.xxhash64(at, n, x).alias("key")),
            F.struct(F.lit(2).alias("role"), F.xxhash64(F.lit(-1), n - 1, x).alias("key"))))
        return F.concat(F.flatten(keyed), F.array(F.struct(F.lit(1).alias("role"), F.xxhash64(F.lit(-1), n, whole).alias("key"))))
    return _bind(words, of)


def digits_of(line: Column) -> Column:
    """Hash of a line's digits, each run on its own."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[^\p{N}]+", " ")))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether one text becomes the other by replacing, inserting or deleting one word.

    That is so when the words that both begin with and those that both end
    with make up all but one word of the longer text.
    """
    def in_common(x: Column, y: Column) -> Column:
        # The first position without two equal words; the shorter text's missing words are null.
        return F.array_position(F.concat(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), F.array(F.lit(False))), False) - 1

    def near(both: Column) -> Column:
        x, y = both["x"], both["y"]
        most = F.greatest(F.size(x), F.size(y))
        return (F.abs(F.size(x) - F.size(y)) <= 1) & (in_common(x, y) + in_common(F.reverse(x), F.reverse(y)) >= most - 1)
    return _bind(F.struct(F.split(a, " ").alias("x"), F.split(b, " ").alias("y")), near)


def _small_side(rows: DataFrame, max_rows: int) -> DataFrame:
    """Rows of a few numbers each, stored; marked for broadcast if there are no more than ``max_rows``."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def _sharing(keyed: DataFrame, max_rows: int) -> DataFrame:
    """The ``line_hash`` of every line with a ``key`` that a different line has too."""
    shared = keyed.groupBy("key").agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most")).where("least <> most").select("key")
    return _small_side(keyed.join(_small_side(shared, max_rows), "key", "left_semi").select("line_hash").distinct(), max_rows)


def repeated_lines(lines: DataFrame, order: list[str], line: str = "line", near_units: int = 10, max_broadcast_rows: int = 500_000) -> DataFrame:
    """The distinct lines, as (``line_id``, ``first``, ``stays``).

    ``line_id`` is a digest of the text and ``first`` the least ``order``
    values among its occurrences. A line doesn't stay when an earlier one with
    the same digits is one edit away, of a word or, by ``in_units``, of a character in lines of at
    least ``near_units`` characters. Each step
    folds equal keys into one row before rows move, so a line that a third of
    all documents have costs no more than others. Tables of up to
    ``max_broadcast_rows`` keys are sent to all tasks, larger ones are shuffled.
    """
    checkpoint_root(lines.sparkSession)
    place = F.struct(*order)
    digest = F.unhex(F.md5(line))
    long_lines = lines.where(F.length(line) >= near_units).select(F.xxhash64(line).alias("line_hash"), F.col(line).alias("line"), place.alias("place"))
    units = in_units(F.col("line"))
    # Cheap keys narrow all lines down, closer ones what is left. Lines of up to ten words are too short for the cheap ones.
    ends = F.when(has_words(F.col("line"), 10) & (F.length("line") >= 30), end_keys(F.col("line"), 5)).otherwise(F.array().cast("array<bigint>"))
    halves = F.when(~has_words(F.col("line"), 11) | (F.length("line") < 30), half_keys(units)).otherwise(F.array().cast("array<bigint>"))
    by_ends = _sharing(long_lines.select("line_hash", F.explode(F.concat(ends, halves)).alias("key")), max_broadcast_rows)
    texts = long_lines.join(by_ends, "line_hash", "left_semi").groupBy("line_hash", "line").agg(F.min("place").alias("first")).checkpoint()
    by_halves = _sharing(texts.select("line_hash", F.explode(half_keys(units)).alias("key")), max_broadcast_rows)
    texts = texts.join(by_halves, "line_hash", "left_semi").select("line", "first", digits_of(F.col("line")).alias("digits")).checkpoint()

    forms = texts.select("first", "digits", F.explode(deletion_keys(F.split(units, " "))).alias("f")) \
        .select("first", "f.role", F.xxhash64("digits", "f.key").alias("key"))
    # Most forms meet no other. Counting bare keys tells them apart before places, which are wider, move.
    shared = _small_side(forms.groupBy("key").count().where("count > 1").select("key"), max_broadcast_rows)
    forms = forms.join(shared, "key", "left_semi").checkpoint()
    # The earliest line for each key and role; no pairs are formed within a key.
    met = forms.groupBy("key").agg(*[F.min(F.when(F.col("role") == role, F.col("first"))).alias(f"e{role}") for role in range(3)])
    earlier = F.when(F.col("role") == 0, F.col("e0")).when(F.col("role") == 1, F.col("e2")).otherwise(F.col("e1"))
    pairs = forms.join(met, "key").select("first", earlier.alias("earlier")).where("earlier < first").distinct()
    late = pairs.join(texts, "first").join(texts.select(F.col("first").alias("earlier"), F.col("line").alias("earlier_line")), "earlier") \
        .where(within_one_word(units, in_units(F.col("earlier_line")))).select(F.unhex(F.md5("line")).alias("line_id")).distinct()

    distinct = lines.groupBy(digest.alias("line_id")).agg(F.min(place).alias("first"))
    return distinct.join(late.withColumn("late", F.lit(True)), "line_id", "left").select("line_id", "first", F.col("late").isNull().alias("stays"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without lines seen earlier in the corpus, and without documents that consist of such lines.

    Lines without a word (blank lines, rules, brackets) are left alone. A
    document goes when it had lines with words and all of them were repeats.
    Documents with null ids come last in the order; of whole rows that repeat,
    one keeps its lines. Null texts stay as they are.
    A column ``n_chars``, if there is one, is brought up to date.
    """
    # The document travels as one struct, so that no column name of its own can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key(id_column, text).alias("row"))
    whole, row_id = F.col("doc").getField(text), F.col("doc").getField(id_column)
    lines = rows.select(row_id.isNull().alias("no_id"), row_id.alias("id"), "row.hash",
                        F.posexplode(F.split(whole, "\n")).alias("at", "line")).where(has_word(F.col("line")))
    # A row's kept lines are at most its own lines, so the lists are as bounded as the texts.
    # The hash is never null. Saying so gives both sides' keys one type; otherwise the join casts
    # them, and the window after it has to shuffle all texts again.
    kept = repeated_lines(lines, ["no_id", "id", "hash", "at"]).where("stays") \
        .groupBy(F.struct("first.id", F.coalesce("first.hash", F.lit(0).cast("long")).alias("hash")).alias("row")) \
        .agg(F.collect_list("first.at").alias("kept_lines"))
    found = rows.join(kept, "row", "left").withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))) \
        .withColumn("kept_lines", F.when(F.col("copy") == 1, F.col("kept_lines"))) \
        .withColumn("lines", F.transform(F.split(whole, "\n"), lambda line, at: F.struct(line.alias("line"), at.alias("at"))))
    stay = F.filter("lines", lambda x: F.coalesce(F.array_contains("kept_lines", x["at"]), F.lit(False)) | ~has_word(x["line"]))
    found = found.where(whole.isNull() | F.col("kept_lines").isNotNull() | ~F.exists("lines", lambda x: has_word(x["line"])))
    new_text = F.when(whole.isNotNull(), F.array_join(F.transform(stay, lambda x: x["line"]), "\n"))
    out = found.select(F.col("doc").withField(text, new_text).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out
