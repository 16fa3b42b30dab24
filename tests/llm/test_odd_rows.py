"""Every operator on nulls, empty and very long texts, repeated rows, empty tables and extra columns."""

import os
import re
from collections import Counter

import pytest

import corpus_pipeline
from lurescope.llm import (
    balancing,
    bottom_k,
    graded_quality,
    histogram_sort,
    language_model,
    perplexity_rules,
    personal_data,
    piece_encoding,
    simhash,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, label string, _id string"

# Made-up texts.
ROWS = [
    (1, None, "en", "a", None, "x", "x", "x", "x"),
    (2, "", None, None, 0, None, None, None, None),
    (3, " \n\t ", "en", "a", 4, None, None, None, None),
    (4, "one two three four five six", "en", "b", 27, None, None, None, None),
    (5, "one two three four five six", "en", "b", 27, None, None, None, None),
    (5, "one two three four five six", "en", "b", 27, None, None, None, None),
    (6, "wörd " * 30_000, "de", "b", 150_000, None, None, None, None),
    (7, "x" * 100_000, "de", None, 100_000, None, None, None, None),
    (None, "a text without an id", "en", "c", 20, None, None, None, None),
]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


OPERATORS = {
    "personal data": lambda docs, labels: personal_data.find_personal_data(docs),
    "masking": lambda docs, labels: personal_data.mask_personal_data(docs),
    "language model": lambda docs, labels: language_model.score_texts(docs, language_model.fit_language_model(docs)),
    "shards": lambda docs, labels: histogram_sort.shard_by_bytes(docs, 3),
    "quality rules": lambda docs, labels: perplexity_rules.apply_quality_rules(docs),
    "fingerprints": lambda docs, labels: bottom_k.with_edited_neighbour(docs),
    "near duplicates": lambda docs, labels: simhash.near_duplicate_groups(docs),
    "toxicity": lambda docs, labels: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    "mix": lambda docs, labels: balancing.mix_sources(docs, balancing.share_targets),
    "encoding": lambda docs, labels: piece_encoding.encode_documents(docs, model_file()),
    "grades": lambda docs, labels: graded_quality.score_grades(docs, graded_quality.fit_grades(docs, labels)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(1, 0, 0), (4, 1, 2), (6, None, None), (None, 1, 1)], "doc_id long, toxic int, grade int")
    found = OPERATORS[name](docs, labels).collect()
    key = lambda i: (i is None, i)
    assert sorted((r["doc_id"] for r in found), key=key) == sorted((r[0] for r in ROWS), key=key)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, name):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert OPERATORS[name](docs, labels).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_treat_null_and_repeated_ids_like_any_other(spark, tmp_path, name, stage):
    # Made-up texts and phone numbers.
    texts = [r[1:5] for r in ROWS] + [(f"please call +1 (437) 555-{i:04d} now", "en", "b", 34) for i in range(20)]
    texts += [("please call (437) 555-0777 now", "en", "b", 30)] * 2 + [("please call (437) 555-0888 now", "en", "c", 30)] * 2
    odd = [r[0] for r in ROWS] + [None] * 20 + [8, 8, None, None]
    labels = [(i * k, q, 0) for k in (1, 100) for i, q in ((1, 0), (2, 0), (4, 1), (6, 1))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The same rows with ids of their own, in the same order.
    unique = [100 * i if i and i not in odd[:n] else 1000 + n for n, i in enumerate(odd)]

    def contents(ids):
        docs = spark.createDataFrame([(i, *t) for i, t in zip(ids, texts)], "doc_id long, text string, lang string, source string, n_chars long")
        # Ids decide which of equally long texts a mix takes: calls count as one text.
        return Counter(re.sub("555-[0-9]+", "555", str(r)) for r in stage(spark, docs, str(tmp_path)).drop("doc_id").collect())

    found = contents(odd)
    assert found and found == contents(unique)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_pass_other_columns_on_whatever_their_names(spark, tmp_path, name, stage):
    spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    extra = ["copies", "_number", "size", "place", "row", "key", "content", "_id", "a.b"]
    rows = [(i, f"text {i} " + "of its own words " * i, "en", "a", 0, *[f"{c} {i}" for c in extra]) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    found = stage(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    kept = found.collect()
    assert kept and all(tuple(r)[5:] == rows[r["doc_id"]][5:] for r in kept)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == []
