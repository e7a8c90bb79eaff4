"""The pipeline's stages on rows with nulls, repeats and ties, and on an empty table. All texts are made up."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string"
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("len", "mar", "sol", "vid") for c in ("a", "o", "et", "in")]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    text = lambda words=WORDS: " ".join(rng.choice(words) for _ in range(60))
    other = [w[::-1] for w in WORDS]
    copied = text()
    texts = [text(), text(other), text() + " " + text(other), copied, copied, "", None, "12 34 !", "да " * 60]
    rows = [(i, t, "aa", "big", 0, "clash") for i, t in enumerate(texts)] + [(90, text(), None, None, None, None)] * 2
    rows += [(100 + i, text(other if i % 2 else WORDS), "bb" if i % 2 else "aa", "big" if i % 5 else "small", 0, "clash") for i in range(40)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_known_languages_stay(spark, docs):
    """A text evenly in two known languages stays; those without letters go. Labels name the script of text 8 once."""
    found = P.known_language(spark, docs.where("doc_id <> 8 or text is null"), "")
    assert ids(found) == [0, 1, 2, 3, 4, 90, 90, *range(100, 140)] and found.columns == docs.columns
    assert {r.lang for r in found.where("doc_id = 90").collect()} == {"aa"}


def test_repeats_go(spark, docs):
    by_line, by_group = P.unrepeated_lines(spark, docs, ""), P.one_of_near_copies(spark, docs, "")
    assert ids(by_line) == [0, 1, 2, 3, 5, 6, 7, 8, 90, *range(100, 140)] and by_line.columns == docs.columns
    found = ids(by_group)
    assert by_group.columns == docs.columns and len({3, 4} & set(found)) == 1 and len({5, 6} & set(found)) == 1 and found.count(90) == 1
    assert set(range(100, 140)) <= set(found)


def test_all_documents_are_mixed_and_packed(spark, docs):
    mixed = P.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) == set(ids(docs))
    assert ids(mixed).count(90) == 4  # two rows of the smallest source
    assert set(ids(P.packed(spark, docs, ""))) == set(ids(docs))


def test_empty_tables(spark, docs):
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
