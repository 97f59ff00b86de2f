"""The corpus pipeline on small invented tables."""

import random

import pytest

import corpus_pipeline

PICK = random.Random(11)


def prose(name, n=60):
    return " ".join(f"{PICK.choice(['the', 'a', 'some', 'this'])} {name}{i}" for i in range(n))


def write(spark, folder, documents, benchmark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def stages(spark, folder):
    """The documents that each stage leaves."""
    documents, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
        left[name] = documents.collect()
    return left


def test_each_stage_does_its_work_and_keeps_clean_documents(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    banner = "Read our terms and share this page with friends"
    clean = {i: prose(f"w{i}x") for i in range(1, 30)}
    original = prose("copied", 100)
    documents = [(i, f"{text}\n{banner}", "en", f"site{i % 15}", 1) for i, text in clean.items()]
    documents += [(40, original, "en", "a", 1), (41, original + " indeed", "en", "b", 1), (None, original, "en", "c", 1), (None, original + " too", None, None, None),
                  (41, prose("namesake"), "en", "a", 1),  # shares its id with a copy
                  (50, prose("before") + " " + item + " " + prose("after"), "en", "a", 1), (60, "too short", "en", "a", 1), (61, None, None, None, None), (62, "", "", "", 0)]
    folder = str(tmp_path / "tables")
    write(spark, folder, documents, [(1, item), (None, None)])
    left = stages(spark, folder)
    assert {r.doc_id for r in left["quality rules"]} == {*clean, 40, 41, 50, None}
    assert all(banner not in r.text for r in left["line dedup"])
    unique = left["n-gram Jaccard join"]
    assert sorted(r.doc_id for r in unique) == [*clean, 40, 41, 50]
    assert [r.text[:60].count("namesake") > 0 for r in unique if r.doc_id == 41] == [True]
    cut = {r.doc_id: r.text for r in left["benchmark decontamination"]}
    assert set(cut) == {*clean, 40, 41, 50} and "question" not in cut[50] and "before" in cut[50] and "after" in cut[50]
    assert cut[1].strip() == clean[1]
    slots = [r.slot for r in left["source mix"]]
    assert slots and {r.source for r in left["source mix"]} == {f"site{i}" for i in range(15)} | {"a"}


@pytest.mark.parametrize("documents", [[], [(None, None, None, None, None)] * 3])
def test_tables_without_texts_give_no_mix(spark, tmp_path, documents):
    folder = str(tmp_path / "tables")
    write(spark, folder, documents, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
