"""What the corpus pipeline's stages keep."""

import random

import corpus_pipeline
from tests.llm.corpora import sentence


def test_one_row_of_each_repeated_document_stays_whole(spark):
    rng = random.Random(9)
    twice, nameless, both, alone = (sentence(rng, 80) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, both), (3, both), (4, both), (None, alone), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, kept.where("text is not null"), "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted([(1, twice), (0, nameless), (3, both), (0, alone)])


def test_texts_too_short_to_judge_keep_their_place(spark):
    rng = random.Random(10)
    rows = [(k, sentence(rng, 40, "abcd"), "aa") for k in range(30)]
    odd = [(100, "Re.", None), (101, "De.", "bb"), (102, sentence(rng, 40, "uvwxyz"), None), (103, "12 34", None), (104, None, None),
           (105, sentence(rng, 40, "abcd"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {k: "aa" for k in range(30)} | {100: None, 101: "bb", 105: "aa"}


def test_documents_without_any_label_all_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
