"""The corpus pipeline on a few documents made up for the test."""

import random
import tempfile

import pytest

import corpus_pipeline
from curato.sources.versions import read_newest

WORDS = {"en": "the house which we have seen was built with great care and their children often walked through old"
               " gardens where nothing could grow without water".split(),
         "de": "das haus welches wir gesehen haben wurde mit grosser sorgfalt gebaut und ihre kinder gingen oft durch"
               " alte gärten wo nichts ohne wasser wachsen konnte".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, copies string, fp string"


def save(spark, folder, documents):
    rows = [(i, text, lang, None, 0, "x", "y", "z") for i, text, lang in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, *_ in documents], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")


def passage(seed, lang="en", words=60):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="curato-corpus-")


def test_each_stage_takes_out_what_it_should(spark, folder):
    item = "zebra quartz violin harbour copper lantern meadow falcon marble thunder velvet compass"
    clean = [(i, passage(i, lang), lang) for i, lang in enumerate(["en", "de"] * 6)]
    save(spark, folder, clean + [
        (20, passage(1, "de").upper().replace("Ä", "ä"), "de"),  # equal to 1, which goes
        (21, passage(2).replace(" ", "  ", 3), "en"),  # near 2, which stays
        (22, passage(50) + " " + item + " " + passage(51), "en"),
        (23, None, "en"), (24, "", None), (25, "12 345", "en"),
        (26, passage(26), "en"), (26, passage(26), "en"),  # a repeated row
        (None, passage(27), None), (None, passage(27), None), (None, "12 345", None),
        (None, passage(52) + " " + item + " " + passage(53), None),
        (30, passage(30), "en"), (30, "67 890", "en"), (30, passage(54) + " " + item + " " + passage(55), "en")])
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    run_dir = tempfile.mkdtemp(prefix="curato-corpus-run-")
    mix = corpus_pipeline.run(spark, folder, run_dir)
    ids = [{r["doc_id"] for r in read_newest(spark, f"{run_dir}/{n}").select("doc_id").collect()} for n in range(1, 5)]
    kept = {i for i, *_ in clean} | {26, 30, None}
    assert ids == [kept | {20, 21, 22}, kept - {1} | {20, 21, 22}, kept - {1} | {20, 22}, kept - {1} | {20}]
    assert read_newest(spark, f"{run_dir}/4").columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")

    # Of rows that share an id or have none, each is judged by itself.
    left = read_newest(spark, f"{run_dir}/4").where("doc_id IS NULL OR doc_id IN (26, 30)").select("doc_id", "text")
    assert sorted(map(tuple, left.collect()), key=str) == [(26, passage(26)), (30, passage(30)), (None, passage(27))]

    rows = [(r["doc_id"], r["copy"]) for r in mix.collect()]
    assert rows and {i for i, _ in rows} <= ids[3]
    assert len(rows) == len(set(rows))
    # The stages are complete, so another run reads them and writes nothing.
    assert mix.inputFiles() == corpus_pipeline.run(spark, folder, run_dir).inputFiles()


def test_no_documents(spark, folder):
    save(spark, folder, [])
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.count() == 0 and mix.columns[-1] == "copy"
