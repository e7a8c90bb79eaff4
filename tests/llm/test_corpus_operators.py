"""The corpus operators against brute force and planted cases, on small rows with nulls, repeats and odd texts.

All texts, keys and labels are made up for these tests.
"""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash

from auditkit.llm import fingerprints, labelled, language, licenses, lines, mixing, packing, quality, queries, secrets, simhash, textarrays, toxicity
from auditkit.session import build_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string"
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("len", "mar", "sol", "vid") for c in ("a", "o", "et", "in")]


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("corpus"))})
    yield s


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", s, None, "clash") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and long texts, and a whole row that repeats."""
    rng = random.Random(1)
    rows = [(1, None, "a"), (2, "", "a"), (3, "  \n\n ", None), (None, sentence(rng, 20), "b"), (5, sentence(rng, 20000), "b"),
            (6, sentence(rng, 60), "b"), (6, sentence(rng, 60), "b"), (7, "één 漢字 🙂 test", "c"), (8, "one", "c"), (8, "one", "c")]
    return table(spark, rows)


def apply_all(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels = docs.selectExpr("doc_id", "text", "cast(doc_id % 2 as int) toxic", "cast(doc_id % 2 as int) quality")
    return {
        "secrets": secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))),
        "toxicity": toxicity.score(docs, toxicity.train(labels)),
        "simhash": simhash.near_duplicate_groups(docs),
        "language": language.identify(docs, language.train(docs)),
        "fingerprints": fingerprints.compare_with_edits(docs),
        "quality": quality.rate(docs, quality.train(labels)),
        "licenses": licenses.find_licenses(docs),
        "one_of_each": simhash.keep_one_per_group(docs),
        "lines": lines.drop_repeated_lines(docs),
        "mixing": mixing.mix(docs),
        "packing": packing.pack(docs, ranks),
    }


def test_odd_rows_keep_their_number_and_columns(spark, odd):
    n = odd.count()
    for name, result in apply_all(odd).items():
        rows = result.collect()
        if name in ("secrets", "toxicity", "simhash", "language", "fingerprints", "quality", "licenses"):
            assert len(rows) == n, name
        if name in ("one_of_each", "lines"):
            assert result.columns == odd.columns and rows, name


def test_empty_tables_give_empty_results(spark, odd):
    for name, result in apply_all(odd.limit(0)).items():
        assert result.count() == 0, name


def test_secrets(spark):
    token = "q7Zk2PmX9vLr4TnB8sWd"
    text = f'é password = "abcdefghijkl" and {token} next to extraordinarilylongword deadbeefdeadbeef'
    rng = random.Random(8)
    compounds = lambda: " ".join(rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60))
    docs = table(spark, [(1, text, "a"), *[(i, "extraordinarily long ordinary words " + compounds(), "a") for i in range(2, 40)]])
    row = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))).where("doc_id = 1").first()
    assert [(s.kind, text[s.start:s.end]) for s in row.named_secrets] == [("assign", 'password = "abcdefghijkl'), ("hex", "deadbeef" * 2)]
    assert [s.text for s in row.random_strings] == [token]


def test_secrets_behind_ordinary_path_segments(spark):
    """The tokens are made up for this test."""
    tokens = ["q7Zk2PmX9vLr4TnB8sWd", "r8Lk3QmY7vNr5SnD9sXa"]
    path = "/extraordinarily/ordinary/marlena/solvida/barmarkolen/"
    text = f"see {path}{tokens[0]}{path}{tokens[1]} there"
    rng = random.Random(8)
    compounds = lambda: " ".join(rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60))
    docs = table(spark, [(1, text, "a"), *[(i, "extraordinarily long ordinary words " + compounds(), "a") for i in range(2, 40)]])
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))).where("doc_id = 1").first().random_strings
    assert [text[s.start:s.end] for s in found] == [s.text for s in found] == tokens


def test_simhash_links_match_all_pairs(spark):
    assert simhash.fingerprint_text("A b") == np.uint64(xxhash.xxh64_intdigest("a b", 42)).astype(np.int64)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in list(prints) for _ in range(3)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in links.collect()} == near and near


def test_simhash_links_are_never_broadcast(spark):
    """A fingerprint becomes dozens of keys, so the size before that doesn't tell what the driver would get."""
    prints = spark.range(1000).selectExpr("xxhash64(id) fingerprint").distinct()
    links = simhash.fingerprint_links(prints)
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_one_of_each_group_with_missing_and_repeated_ids(spark):
    rng = random.Random(10)
    texts = [sentence(rng, 60) for _ in range(6)]
    docs = table(spark, [(None if i < 3 else 7, t, "a") for i, t in enumerate(texts)] + [(8, texts[0], "a")])
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(t for _, t in kept) == sorted(texts) and (8, texts[0]) in kept


def test_line_dedup(spark):
    rng = random.Random(3)
    long = [sentence(rng, 14) for _ in range(4)]
    changed, longer = long[0].split(), long[1].split()
    changed[5] = "other"
    longer.insert(7, "extra")
    docs = table(spark, [(1, "\n".join([long[0], "short", long[1]]), "a"), (2, " ".join(changed) + "\nshort\n" + long[2], "a"),
                         (3, " ".join(longer), "a"), (4, long[3], "a"), (4, long[3], "a"), (5, None, "a")])
    found = {(r.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {(1, f"{long[0]}\nshort\n{long[1]}"), (2, long[2]), (4, long[3]), (5, None)}
    assert lines.drop_repeated_lines(docs).count() == 4


def test_lines_that_state_other_numbers_stay(spark):
    """All amounts, dates and names are made up for this test."""
    texts = ["Invoice total 1500 EUR for the month of March in all", "Invoice total 1600 EUR for the month of March in all", "Due 2024-01-15", "Due 2024-01-16",
             "Invoice total 1600 EUR for the month of April in all", "Invoice sum 1500 EUR for the month of March in all"]
    found = {r.doc_id for r in lines.drop_repeated_lines(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert found == {0, 1, 2, 3}


def test_documents_around_repeated_lines_keep_their_own_short_lines(spark):
    rng = random.Random(9)
    shared = sentence(rng, 14)
    docs = table(spark, [(1, shared, "a"), (2, f"A title\n{shared}\n--", "a"), (3, f"--\n{shared}\n", "a")])
    assert {(r.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect()} == {(1, shared), (2, "A title\n--")}


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    han = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    texts = ["A heading\n--\nfirst of all", "A heading\n--\nsecond to none", han, han[:20] + "\u4e01" + han[21:],
             "considerable bamboo furniture everywhere tonight", "considerable wooden furniture everywhere tonight", "tonight nowhere", "tonight now here"]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert found == {0: texts[0], 1: "--\nsecond to none", 2: han, 4: texts[4], 6: texts[6]}


def test_line_dedup_shuffles_texts_once(spark):
    """Joining the kept lines and telling repeated rows apart share one shuffle of the documents."""
    rng = random.Random(11)
    docs = table(spark, [(i, sentence(rng, 14), "a") for i in range(20)])
    plan = lines.drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    above_join = plan[plan.index("Window"):plan.index("SortMergeJoin")]
    assert "Exchange" not in above_join, above_join


def test_lines_within_one_word(spark):
    """All pairs of short lines over three words, against trying every edit."""
    texts = [" ".join(w) for n in (1, 2, 3, 4) for w in itertools.product("ab", repeat=n)] + ["a a", "", "b c a"]

    def shorter(text):
        words = text.split(" ")
        return {(i, *words[:i], None, *words[i + 1:]) for i in range(len(words))}, {tuple(words[:i] + words[i + 1:]) for i in range(len(words))}
    def near(a, b):
        (places_a, less_a), (places_b, less_b) = shorter(a), shorter(b)
        return bool(places_a & places_b) or tuple(a.split(" ")) in less_b or tuple(b.split(" ")) in less_a
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for r in pairs.select("a", "b", lines.within_one_word(pairs.a, pairs.b).alias("near")).collect():
        assert r.near == near(r.a, r.b), (r.a, r.b)


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    other = [w[::-1] for w in WORDS]
    speak = lambda words, n=40: " ".join(rng.choice(words) for _ in range(n))
    docs = spark.createDataFrame([(i, speak(WORDS if i % 2 else other), "aa" if i % 2 else "bb") for i in range(80)], "doc_id long, text string, lang string")
    mixed = speak(WORDS) + " " + speak(other)
    test = spark.createDataFrame([(0, speak(WORDS)), (1, speak(other)), (2, mixed), (3, "12 34"), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r.language for r in language.identify(test, language.train(docs)).collect()}
    assert [rows[i].name for i in (0, 1, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [s.name for s in rows[2].spans] == ["aa", "bb"]
    insult = lambda i: speak(WORDS) + (" wretched vermin " if i % 3 == 0 else " ") + speak(WORDS)
    labelled = spark.createDataFrame([(i, insult(i), int(i % 3 == 0)) for i in range(300)], "doc_id long, text string, toxic int")
    unseen = spark.createDataFrame([(i, insult(i)) for i in range(60)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(unseen, toxicity.train(labelled)).collect()}
    assert min(s for i, s in scores.items() if i % 3 == 0) > max(s for i, s in scores.items() if i % 3)


def test_toxicity_learns_from_every_labelled_document(spark, tmp_path, monkeypatch):
    """25,000 short texts, of which two thirds have a label; ids repeat in the labels."""
    docs = spark.range(25_000).selectExpr("id doc_id", "concat('word ', id) text")
    labels = docs.where("doc_id % 3 > 0").selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic").union(labels).write.parquet(str(tmp_path / "labels.parquet"))
    learned = []
    monkeypatch.setattr(toxicity, "train", lambda rows: learned.append(rows))
    queries.toxicity_scores(spark, str(tmp_path))
    expected = [i for i in range(25_000) if zlib.crc32(str(i).encode()) % 4 != 2]
    assert sorted((r.doc_id, r.toxic) for r in learned[0].collect()) == [(i, i % 2) for i in expected]
    some = labelled.all_labelled(docs, labels, "toxic").select("doc_id").collect()
    assert sorted(r.doc_id for r in some) == [i for i in range(25_000) if i % 3]


def test_logistic_weights_over_a_table(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2))
    y = (x[:, 0] + rng.normal(size=500) > 0.5).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    assert np.allclose(textarrays.fit_logistic_rows(rows, "y", ["a", "b"]), textarrays.fit_logistic(x, y), atol=1e-8)


def test_toxicity_tells_all_characters_and_contexts_apart(spark):
    """Letters beyond a-z, six code points apart, and more contexts than 65,536."""
    texts = [("\u0431" * 3, 1), ("\u0437" * 3, 0)] * 2
    rows = spark.createDataFrame([(t, y, i // 2) for i, (t, y) in enumerate(texts)], "text string, label int, fold int")
    counts = toxicity.count_characters(rows, "text", "label", "fold").to_pylist()
    assert {(chr(r["character"]), r["n00"], r["n01"]) for r in counts} == {("\u0431", 0, 1), ("\u0437", 1, 0)}
    many = " ".join(f"{i:05x}z" for i in range(70_000))
    counts = toxicity.count_characters(spark.createDataFrame([(many, 1, 0)], rows.schema), "text", "label", "fold")
    assert sum(r == ord("z") for r in counts["character"].to_pylist()) == 70_000


def test_fingerprints_add_up(spark):
    rng = random.Random(5)
    a, b = sentence(rng, 30), sentence(rng, 30)
    rows = spark.createDataFrame([(0, a), (1, b), (2, f"{a}\n{b}"), (3, f"{b}\n{a}")], "id long, text string")
    found = fingerprints.fingerprint_rows(rows, ["id"], "text")
    c = {r.id: np.array(r.counters) for r in found.collect()}
    assert ((c[0] + c[1]) % fingerprints.MODULUS == c[2]).all() and (c[2] == c[3]).all()
    docs = table(spark, [(i, sentence(rng, 50), "a") for i in range(20)])
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in fingerprints.compare_with_edits(docs, n_buckets=5).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id - 1) % 20]
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert r.near_edited > r.near_next


def test_texts_in_scripts_never_learned(spark):
    """They get a learned language, unless they have no letter; ``known`` tells that its script wasn't met."""
    rows = [(i, "the and of that with", "en") for i in range(9)] + [(i, "der und die das mit", "de") for i in range(9)]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = ["\u043f\u0440\u0438\u0432\u0435\u0442", "\u6f22\u5b57", "12 !", None, "the and \u6f22\u5b57"]
    found = [r.language for r in language.identify(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), model).collect()]
    assert [r.name in ("en", "de") for r in found] == [True, True, False, False, True]
    assert [round(r.known, 2) for r in found] == [0, 0, 0, 0, 0.75] and found[4].name == "en"


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(6)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["a  b", " a b ", "x \n y\n\n z", "tab\t a", "a\0b c", "don't 's <|endoftext|> it", "a<|endoftext|>  b", "é漢 🙂", "", "a  b"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(odd + [sentence(rng, rng.randint(1, 90)) for _ in range(60)])])
    texts, seen = {r.doc_id: r.text for r in docs.collect()}, {}
    rows = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64, special_tokens={"<|endoftext|>": 50256}).collect()
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        seen.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in seen.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(seen) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_mixing_and_licenses(spark):
    rng = random.Random(7)
    docs = table(spark, [(i, sentence(rng, 20), "big" if i % 10 else "small") for i in range(500)])
    mixed = mixing.mix(docs, max_passes=3.0, block_documents=20).toPandas()
    times = mixed.groupby("source")["doc_id"].count()
    assert mixed["doc_id"].nunique() == 500 and times["big"] == 450 and abs(times["small"] - 150) <= 3
    early = mixed[mixed["mix_position"] < 0.5]["source"].value_counts()
    assert abs(early["small"] / early.sum() - 150 / 600) < 0.08
    notice = licenses.TEMPLATES["Apache-2.0"][0]
    rows = licenses.find_licenses(table(spark, [(1, f"intro\n** {notice.upper()} **\nend", "a"), (2, "licensed to thrill", "a")])).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in rows} == {1: ["Apache-2.0"], 2: []}


def test_each_notice_is_found_as_its_own_licence(spark):
    notices = [(name, notice) for name, found in licenses.TEMPLATES.items() for notice in found]
    rows = [(i, f"/* {notice} */\ncode", "a") for i, (_, notice) in enumerate(notices)]
    rows += [(1000, f"{licenses.CC.format('Attribution')}\n\n{licenses.CC.format('Attribution-ShareAlike')}", "a"), (1001, licenses.GNU.format("program", "General Public License", "1"), "a")]
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert {i: found[i] for i in range(len(notices))} == {i: [name] for i, (name, _) in enumerate(notices)}
    assert found[1000] == ["CC-BY-4.0", "CC-BY-SA-4.0"] and found[1001] == []


def test_licenses_inside_longer_lines_and_blocks(spark):
    short, full = licenses.TEMPLATES["MIT"]
    words = full.split()
    comment = "\n".join("# " + " ".join(words[i:i + 9]) for i in range(0, len(words), 9))
    code = "\n".join(["import some_module"] * 30)
    texts = [f"Copyright 2020 Ann Example. {short}", f"{'word ' * 50}{full} {'word ' * 50}", f"{code}\n{comment}\n{code}", "A license to sublicense MIT software"]
    rows = {r.doc_id: r.licenses for r in licenses.find_licenses(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert [[x.license for x in rows[i]] for i in range(4)] == [["MIT"], ["MIT"], ["MIT"], []]
    assert rows[0][0].passage == short.rstrip(".") and rows[1][0].score == 1
