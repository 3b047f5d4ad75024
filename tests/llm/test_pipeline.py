"""Each stage of the corpus pipeline: what it removes, what it keeps, and odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"
SHARED = "this passage stands in two documents\nand so does the line below it"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two made-up languages: every fourth has a word that labels call toxic."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choices(parts, k=3)) for _ in range(300)] for lang, parts in {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "ß"]}.items()}
    rows, labels = [], []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        text = rng.choices(words[lang], k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = "vilebad"  # made up for the test
        labels.append((i, int(i % 4 == 0)))
        rows.append((i, " ".join(text), lang))
    near = rows[1][1].rsplit(" ", 1)[0]
    rows += [(301, near + " kaka", "aa"), (303, rows[3][1], "bb"), (400, None, "aa"), (401, "", None), (402, "12 - 34", "bb"), (403, "語" * 80, None), (None, rows[5][1] + " lolo", None)]
    rows += [(n, f"{rows[n - 500][1]}\n{SHARED}\n{rows[n - 498][1]}", None) for n in (505, 513)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, lang, "s", len(t or ""), 0.1, "k") for i, t, lang in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, t) for i, t in labels], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_language_stage_drops_texts_in_no_known_language(spark, docs, folder):
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {400, 401, 402, 403}


def test_toxicity_stage_drops_toxic_documents_alone(spark, docs, folder):
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {i for i in range(240) if i % 4 == 0}


def test_repeated_lines_stage_keeps_the_first_place(spark, docs, folder):
    left = {r.doc_id: r.text for r in pipeline.cut_repeated_lines(spark, docs, folder).collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == given.keys() and sum(SHARED in (t or "") for t in left.values()) == 1
    assert SHARED in left[505] and all(left[i] == given[i] for i in range(240) if i != 3)


def test_near_duplicates_stage_keeps_one_of_each_group(spark, docs, folder):
    kept = pipeline.keep_one_of_each_group(spark, docs, folder)
    # The row without an id is a near copy too; such rows stay.
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {301, 303}


def test_pipeline_packs_what_every_stage_keeps(spark, folder):
    packed = pipeline.run(spark, folder)
    assert ids(packed) == {None, 303, 505, 513, *(i for i in range(240) if i % 4)}
    # Each line of these stands in an earlier document, so they lose all text before near duplicates are sought: an end token is left.
    assert {r.doc_id for r in packed.where("doc_tokens = 1").collect()} == {303, 513}
    assert packed.where("length <= 0").isEmpty()


def test_stages_take_empty_tables(spark, docs, folder):
    none = docs.limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
