import random

from tests.llm.texts import SCHEMA
from tidemark.llm import language_filters
from tidemark.llm.language_filters import detect_language, learn_languages

SYLLABLES = {"aa": "th er ing on an re".split(), "bb": "eau oi ou ent ré ch".split(), "cc": "sch ung ä ei tz keit".split()}


def made_up(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def labelled(spark, n=90):
    rng = random.Random(2)
    langs = sorted(SYLLABLES)
    return spark.createDataFrame([(i, made_up(langs[i % 3], 80, rng), langs[i % 3], "s") for i in range(n)], SCHEMA)


def predict(docs, model):
    found = docs.withColumn("lang_pred", detect_language(docs, model)).select("doc_id", "lang", "lang_pred.*")
    return [(r.doc_id, r.lang, r.lang_pred, r.score) for r in found.collect()]


def test_held_out_accuracy_and_more_languages_than_one_word_holds(spark, monkeypatch):
    monkeypatch.setattr(language_filters, "PLANE", 2)
    docs = labelled(spark)
    model = learn_languages(docs.where("doc_id % 5 <> 0"))
    assert model.languages == ["aa", "bb", "cc"] and model.slots.shape[0] == 2
    held_out = predict(docs.where("doc_id % 5 = 0"), model)
    assert len(held_out) == 18
    assert all(lang == found and 0.5 < score <= 1 for _, lang, found, score in held_out)


def test_odd_texts(spark, monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(language_filters, "PIECE", 1000)
    model = learn_languages(labelled(spark))
    texts = [None, "", "123 !?\n", "a", "中文", made_up("bb", 9000, rng).upper(), made_up("cc", 2, rng)]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)] * 2, SCHEMA).withColumnRenamed("source", "score")
    found = predict(docs, model)
    assert len(found) == 14
    by_id = {i: (lang, score) for i, _, lang, score in found}
    assert [by_id[i] for i in range(3)] == [("und", 0.0)] * 3
    assert by_id[3][0] in SYLLABLES and by_id[4][0] in SYLLABLES
    assert by_id[5][0] == "bb" and by_id[6][0] == "cc"


def test_copies_of_a_text_change_nothing(spark):
    docs = labelled(spark)
    copied = docs.unionByName(docs.where("doc_id < 4").crossJoin(spark.range(500)).drop("id"))
    for most in (12, 3000):
        plain, other = (learn_languages(df, per_language=most) for df in (docs, copied))
        assert plain.languages == other.languages and (plain.slots == other.slots).all() and plain.slots.any()


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert predict(labelled(spark, 2), learn_languages(empty))[0][2:] == ("und", 0.0)
    assert predict(empty, learn_languages(labelled(spark, 4))) == []
