"""Languages told apart by words, by parts of unseen words, and not at all."""

from pyspark.sql import functions as F

from regiolens.llm.language import UNDETERMINED, fit_languages, identify_language

TRAINING = [
    ("the house is on the hill and the dog sleeps in the garden with the children", "en"),
    ("we were walking through the streets when the rain started falling", "en"),
    ("das haus steht auf dem hügel und der hund schläft im garten mit den kindern", "de"),
    ("wir gingen durch die strassen als der regen anfing zu fallen", "de"),
    ("la maison est sur la colline et le chien dort dans le jardin avec les enfants", "fr"),
    ("nous marchions dans les rues quand la pluie a commencé à tomber", "fr"),
    (None, "xx"), ("no label", None), ("", "en"),
]


def test_languages(spark):
    model = fit_languages(spark.createDataFrame([(*t, 1) for t in TRAINING], "text string, lang string, score int"))
    assert model.languages == ["de", "en", "fr"]
    texts = {
        "The dog and the rain": "en", "der Hund und die Kinder": "de", "le chien et les rues": "fr",
        "schlafen gegangen": "de", "walkings": "en", "marchons": "fr", "the " * 50_000: "en",
        None: UNDETERMINED, "": UNDETERMINED, "123 !? _": UNDETERMINED, "½ ² ③ 12": UNDETERMINED,
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.guess for r in df.select("doc_id", identify_language(model, F.col("text")).alias("guess")).collect()}
    assert [got[i].lang for i in range(len(texts))] == list(texts.values())
    assert all(0 <= g.score <= 1 for g in got.values()) and got[0].score > 0.9
    other = df.limit(1).select(identify_language(model, F.lit("日本語")).alias("guess")).first().guess
    assert other.lang in model.languages and other.known == 0 and got[0].known == 1


def test_stray_labels_do_not_fill_the_model(spark):
    rows = [(TRAINING[0][0], "en"), (TRAINING[1][0], "en"), (TRAINING[2][0], "de"), (TRAINING[3][0], "de")] + [(f"stray {i}", f"label {i}") for i in range(50)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), most_languages=2)
    assert model.languages == ["de", "en"]


def test_no_texts(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert spark.createDataFrame([], "text string").select(identify_language(model, F.col("text"))).collect() == []


def test_a_rare_language_is_learnt_in_full(spark):
    rows = [(f"{TRAINING[0][0]} {i}", "en") for i in range(2000)] + [(TRAINING[2][0], "de"), (TRAINING[4][0], "fr")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=20)
    assert model.languages == ["de", "en", "fr"]


def test_nothing_to_learn_from(spark):
    model = fit_languages(spark.createDataFrame([("text", None)], "text string, lang string"))
    got = spark.createDataFrame([("some text",)], "text string").select(identify_language(model, F.col("text")).alias("guess")).first()
    assert tuple(got.guess) == (UNDETERMINED, 0.0, 0.0)
