"""Pipeline stages on documents whose ids are null or repeated."""

import corpus_pipeline

# Invented texts and addresses.
ROWS = [
    (None, "a first text without any id, write to a.b@mail.example.org"),
    (None, "quite another one that has none either"),
    (7, "two documents share this id: here is the first, from c@mail.example.org"),
    (7, "and this is the second of them, sent by d@mail.example.org"),
    (9, "the very same text stands here three times"),
    (8, "the very same text stands here three times"),
    (None, "the very same text stands here three times"),
    (5, "one row that is there twice"),
    (5, "one row that is there twice"),
]


def found(stage, spark):
    docs = spark.createDataFrame(
        [(i, t, "en", "x", len(t)) for i, t in ROWS], "doc_id long, text string, lang string, source string, n_chars long"
    )
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, "").collect()), key=str)


def test_one_of_each_keeps_all_that_differ(spark):
    assert found(corpus_pipeline.keep_one_of_each, spark) == sorted([*ROWS[:4], ROWS[5], ROWS[7]], key=str)


def test_redaction_keeps_every_row_once(spark):
    clean = [(i, " ".join("[EMAIL]" if "@" in w else w for w in t.split(" "))) for i, t in ROWS]
    assert found(corpus_pipeline.redact_personal_data, spark) == sorted(clean, key=str)
