"""Stages of the corpus pipeline on rows that repeat or have no id."""

from __future__ import annotations

from corpus_pipeline import cut_repeated_passages, keep_one_of_near_duplicates
from llm.conftest import prose


def deduplicated(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    once = keep_one_of_near_duplicates(spark, docs, "")
    assert once.columns == docs.columns
    return sorted((tuple(row)[:2] for row in cut_repeated_passages(spark, once, "").collect()), key=str)


def test_a_repeated_row_stays_once(spark):
    texts = [prose(50, 120), prose(51, 120)]
    rows = [(7, texts[0], 1), (7, texts[0], 1), (3, texts[1], 1), (2, texts[1], 1)]
    assert deduplicated(spark, rows) == [(2, texts[1]), (7, texts[0])]


def test_rows_without_an_id_stay(spark):
    texts = [prose(n, 120) for n in range(52, 55)]
    rows = [(None, texts[0], 1), (None, texts[1], 1), (None, texts[2], 1), (5, texts[2], 1)]
    assert deduplicated(spark, rows) == sorted([(5, texts[2]), (None, texts[0]), (None, texts[1])], key=str)


def test_passages_of_over_50_words_go(spark):
    own = [prose(n, 60) for n in range(60, 64)]
    long, short = " ".join(["ab", *prose(64, 50).split()]), " ".join(prose(65, 50).split())
    assert len(long.encode()) < 400
    rows = [(n, f"{text} d{n} {long if n < 2 else short} e{n}", 1) for n, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {row.doc_id: row.text for row in cut_repeated_passages(spark, docs, "").collect()}
    assert found == {n: f"{text} d{n} e{n}" if n < 2 else rows[n][1] for n, text in enumerate(own)}


def test_all_stages_together(spark, tmp_path, tokenizer_json):
    # Made up: good and junk prose, a near copy, a benchmark passage, odd rows and clashing columns.
    import corpus_pipeline

    good = [prose(n, 200) for n in range(100, 130)]
    junk = [" ".join(["$$ ## click 99"] * 60) + f" {n}" for n in range(30)]
    item = "which metal is silver and soft when winter turns into summer again"
    texts = [*good, *junk, good[0] + " end", good[1] + " " + item, None, ""]
    rows = [(n, text, len(text or ""), n, "x", "y") for n, text in enumerate(texts)]
    root = str(tmp_path)
    columns = "doc_id long, text string, n_chars long, _row long, _passages string, _found string"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, int(n < 30)) for n in range(60)], "doc_id long, quality int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(
        f"{root}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root).checkpoint()
        assert kept.dtypes == docs.dtypes
    left = {r.doc_id: r for r in kept.collect()}
    assert set(range(2, 30)) <= set(left) and not set(left) & {*range(31, 60), 60, 61}
    assert all((r._row, r._passages, r._found) == (r.doc_id, "x", "y") for r in left.values())
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)


def test_empty_tables(spark, tmp_path, tokenizer_json):
    import corpus_pipeline

    root = str(tmp_path)
    for name, columns in (("documents", "doc_id long, text string, n_chars long"),
                          ("labels", "doc_id long, quality int"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
