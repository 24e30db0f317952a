"""Language, toxicity, near duplicates and personal data on small built tables and held-out rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxrates.llm import language_id, near_duplicates, personal_data, queries, toxicity
from fxrates.llm.words import shingles, word_hashes

DOCS = "doc_id long, text string, lang string, id long, component string"


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


@pytest.fixture(scope="module")
def learned(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    return docs, language_id.fit(docs.where(~held_out()))


def test_language_is_right_on_held_out_documents(learned):
    docs, model = learned
    found = docs.where(held_out()).select("lang", language_id.identify(F.col("text"), model).alias("r"))
    rows = found.where("lang is not null").select("lang", "r.*").collect()
    right = [r for r in rows if r[0] == r[1]]
    assert len(right) >= 0.95 * len(rows)
    assert sum(r["rejected"] for r in rows) <= 0.02 * len(rows)


def test_language_of_odd_texts(spark, learned):
    _, model = learned
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "щжю " * 40), (5, "the of and is " * 20_000)]
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in rows], DOCS)
    found = {r["doc_id"]: r["r"] for r in docs.select("doc_id", language_id.identify(F.col("text"), model).alias("r")).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3
    assert all(found[i]["score"] == 0 and found[i]["rejected"] for i in (1, 2, 3))
    assert found[4]["rejected"] and found[5]["lang"] == "en"


def test_language_model_of_an_empty_table(spark):
    model = language_id.fit(spark.createDataFrame([], DOCS))
    assert model.predict(["words", None])[0] == ["und", "und"]


def test_toxic_documents_score_higher(spark, data_root, learned):
    docs, languages = learned
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "toxic")
    labelled = docs.join(labels, "doc_id")
    model = toxicity.fit(labelled.where(~held_out()), languages)
    scored = labelled.where(held_out()).select("toxic", toxicity.score(F.col("text"), model, languages).alias("s"))
    rows = scored.collect()
    caught = [r["toxic"] for r in rows if r["s"] >= 0.5]
    assert sum(caught) >= 0.5 * sum(r["toxic"] for r in rows)
    assert sum(caught) >= 0.75 * len(caught)


def test_toxicity_of_odd_texts_and_one_sided_labels(spark, learned):
    _, languages = learned
    docs = spark.createDataFrame([(1, None, "en", 0, ""), (2, "", "en", 0, ""), (3, "a " * 50_000, "en", 0, "")], DOCS)
    model = toxicity.fit(docs.withColumn("toxic", F.lit(0)), languages)
    scores = [r[0] for r in docs.select(toxicity.score(F.col("text"), model, languages)).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def without_toxic(spark, folder):
    return corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)


@pytest.mark.parametrize("scored", [queries.document_toxicity, without_toxic])
def test_toxicity_moves_no_text_to_its_label(spark, tmp_path, monkeypatch, capsys, scored):
    """However large both tables are: only what is learned from the texts is shuffled."""
    rows = [(i, f"made up words number {'abcdefghij'[i % 10]}", "en", int(i % 10 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs = docs.withColumn("source", F.lit("web")).withColumn("n_chars", F.length("text"))
    docs.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    store = toxicity.materialize

    def explained(df, label):
        df.explain("formatted")
        return store(df, label)

    monkeypatch.setattr(toxicity, "materialize", explained)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(text|words)#", columns)]


def test_toxicity_learns_the_same_from_labels_in_a_table_of_their_own(spark, data_root, learned):
    docs, languages = learned
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "toxic")
    labels = labels.union(labels.where("doc_id % 7 = 0"))
    joined, apart = toxicity.fit(docs.join(labels, "doc_id"), languages), toxicity.fit(docs, languages, labels=labels)
    assert len(joined.known) and np.array_equal(joined.known, apart.known) and joined.thresholds == apart.thresholds
    assert all(np.array_equal(a, b) for a, b in zip(joined.parameters(), apart.parameters(), strict=True))


def test_toxicity_is_learned_from_every_labelled_text(spark, learned):
    """Made-up insults in three texts each among 24,000: leaving out rows would leave out insults."""
    _, languages = learned
    insults = [f"zz{a}{b}" for a in "abcdef" for b in "ghijkl"]
    rows = [(f"{day} some {word} came", 1) for word in insults for day in ("today", "then", "once")]
    names = ["".join("abcdefghij"[int(digit)] for digit in str(i)) for i in range(24_000)]
    rows += [(f"today some {name} came", 0) for name in names]
    docs = spark.createDataFrame([(i, t, label) for i, (t, label) in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, languages)
    found = docs.select("toxic", (toxicity.score(F.col("text"), model, languages) >= 0.5).cast("int").alias("p"))
    assert found.where("toxic <> p").count() == 0


def brute_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_follow_words():
    text = "Ab  ab\tAB x \x0b Éa éa ab"
    words, hashes = brute_words(text), word_hashes(text)
    assert len(words) == len(hashes)
    assert len(set(words)) == len(set(hashes.tolist())) == len(set(zip(words, hashes.tolist(), strict=True)))
    assert len(shingles("one two")) == 1 and not len(shingles(" \n")) and not len(shingles(None))


def brute_components(texts, percent, width=5):
    sets = {}
    for i, t in texts.items():
        w = brute_words(t)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b]))
    ]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, origin = {}, list(rng.choice(vocabulary, 120))
    for i in range(60):  # copies with growing numbers of changed words, more than one block
        copy = list(origin)
        for k in rng.integers(0, 120, i // 12):
            copy[k] = f"new{i}"
        texts[i] = " ".join(copy)
    texts |= {100 + i: " ".join(rng.choice(vocabulary, 80)) for i in range(20)}
    texts |= {200: None, 201: "", 202: "   ", 203: "Two words", 204: "two  words", 205: texts[100], 206: "x " * 30_000}
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in texts.items()], DOCS)
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, 85)


def test_a_large_group_held_together_by_few_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = [f"w{i}" for i in range(400)]
    # Only texts next to each other are alike; copies of the first with one word changed join them.
    texts = {k: " ".join(words[3 * k : 3 * k + 100]) for k in range(60)}
    texts |= {100 + k: " ".join([*words[:50], f"x{k}", *words[51:100]]) for k in range(40)}
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in texts.items()], DOCS)
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, 85)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# Invented personal data and secrets, only to be found by the tests.
PERSONAL = {
    1: "Write to a.b@mail.example.org, or b@x.de!",
    2: "from 10.0.0.255 not 10.0.0.256 nor 1.2.3",
    3: "card 4111 1111 1111 1111 but not 4111 1111 1111 1112",
    4: "call +49 (30) 1234-567 or +1 2",
    5: None,
    6: "",
    7: "plain words: nothing here",
    8: "access = 9f8e7d6c5b4a39281706aa",
    9: "access = 1f8e7d6c5b4a39281706ab",
    10: "access = 2f8e7d6c5b4a39281706ac",
    11: "access = hunter22 and word: ordinary",
}


def test_personal_data_by_format_and_by_cue(spark):
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in PERSONAL.items()], DOCS)
    rows = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    assert len(rows) == len(PERSONAL)
    text = {i: [PERSONAL[i][s["start"] : s["end"]] for s in rows[i]["fixed"]] for i in PERSONAL if PERSONAL[i]}
    assert text[1] == ["a.b@mail.example.org", "b@x.de"]
    assert text[2] == ["10.0.0.255"]
    assert text[3] == ["4111 1111 1111 1111"]
    assert text[4] == ["+49 (30) 1234-567"]
    assert not any(rows[i]["fixed"] or rows[i]["learned"] for i in (5, 6, 7))
    assert [PERSONAL[11][s["start"] : s["end"]] for s in rows[11]["learned"]] == ["hunter22"]
    spans = F.concat("fixed", "learned")
    clean = docs.select("doc_id", "text").join(personal_data.personal_data(docs), "doc_id")
    out = {r[0]: r[1] for r in clean.select("doc_id", personal_data.redact(F.col("text"), spans)).collect()}
    assert out[1] == "Write to [EMAIL], or [EMAIL]!" and out[5] is None and out[7] == PERSONAL[7]


def test_long_identifiers_are_found_whole(spark):
    # Made-up secrets: a long signed token, and a key with an address behind it.
    token, key = "eyJh9b.Q7_x-" * 400 + "Zz", "k3Y9" * 100
    texts = PERSONAL | {20: f"access = {token} end", 21: f"access = {key}&to=a.b@mail.example.org end"}
    docs = spark.createDataFrame([(i, t, None, 0, "") for i, t in texts.items()], DOCS)
    found = personal_data.personal_data(docs).join(docs.select("doc_id", "text"), "doc_id").where("doc_id >= 20")
    out = {r[0]: r[1] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.concat("fixed", "learned"))).collect()}
    assert out == {20: "access = [IDENTIFIER] end", 21: "access = [IDENTIFIER][EMAIL] end"}


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_fixed_formats_equal_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)
    fits = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 16 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s)),
        "phone": lambda s: 8 <= len(digits(s)) <= 15,
    }
    rng = np.random.default_rng(1)
    for _ in range(4000):
        text = "".join(rng.choice(list("0011223459..@@+ -()ab_"), rng.integers(5, 70)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert personal_data.fixed_formats(text) == want, text


def test_addresses_behind_very_long_words():
    text = "a" * 3_000_000 + " " + "b." * 500_000 + "@ one@two.three@four.five _x@@y.z"
    assert [text[a:b][-20:] for a, b in personal_data.emails(text)] == ["one@two.three"]


def test_rows_with_the_same_or_no_id_keep_their_own_spans(spark):
    # Made up: cues with irregular values that look like secrets.
    rows = [(i % 2 or None, f"token = aB3dE5gH7jK9mN1pQ{i}x" if i < 6 else "nothing") for i in range(8)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r["learned"]) for r in found) == [0, 0, 1, 1, 1, 1, 1, 1]


def test_only_letters_count_as_letters():
    assert [language_id.has_letter(t) for t in ("½ ² ③ Ⅷ _1", "", None, "中", "1a")] == [False, False, False, True, True]
