"""Stages of the corpus pipeline on rows that share an id or have none."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id bigint, text string"


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    # Documents made up for the test.
    texts = ["a ship left the harbour at dawn and nobody saw it again", "bread needs flour water salt and a warm place to rise",
             "the committee will meet on the second floor next week"]
    rows = [(5, texts[0]), (5, texts[0]), (None, texts[0]), (3, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2])]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(3, texts[0]), (None, texts[1]), (4, texts[2])])


def test_contaminated_rows_go_with_or_without_an_id(spark, tmp_path):
    # Item and documents made up for the test.
    item = "a farmer sells eggs at the market every morning and keeps the rest for breakfast"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = "nothing in this text was ever part of a question that a model is asked"
    docs = spark.createDataFrame([(None, f"so {item} as ever"), (7, item), (7, clean), (None, clean)], SCHEMA)
    kept = corpus_pipeline.clean_documents(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(7, clean), (None, clean)])
