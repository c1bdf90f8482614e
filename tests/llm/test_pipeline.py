"""End-to-end tests for the corpus pipeline. All spam text is synthetic."""

import struct

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from newsdwell.llm.corpus import stored
from tests.llm.made_up import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

QUESTION = generate_text(30, 500)
PASSAGE = generate_text(60, 501)


def write_corpus(spark, data_dir, rows, is_high_quality):
    docs_df = documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    labels = [(doc_id, int(is_high_quality(text))) for doc_id, text in rows]
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = [(1, QUESTION), (None, None)] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    clean_rows = [(n, generate_text(150, n + 2)) for n in range(40)]
    spam_rows = [(100 + n, f"buy{n}$$$ " * 80) for n in range(30)]
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, replace_words(clean_rows[1][1], [70])),
        (202, f"{generate_text(80, 202)} ({PASSAGE})"),
        (203, f"{generate_text(80, 203)} [{PASSAGE}]"),
        (204, PASSAGE),
        (205, f"{generate_text(80, 205)} {QUESTION}"),
    ]
    rows = clean_rows + spam_rows + injected_rows + make_edge_case_documents()
    docs_df = write_corpus(
        spark, tmp_path, rows, lambda text: "$$$" not in (text or "")
    )
    current_rows, dropped_ids = docs_df.collect(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, output_rows = result_df, result_df.collect()
        dropped_ids.append(
            {row.doc_id for row in current_rows} - {row.doc_id for row in output_rows}
        )
        current_rows = output_rows

    edge_case_ids = {doc_id for doc_id, _ in make_edge_case_documents()}
    assert [ids - edge_case_ids for ids in dropped_ids] == [
        set(range(100, 130)),
        {200, 201},
        {204},
        {205},
    ]
    assert 2**40 in dropped_ids[1]
    texts = {row.doc_id: row.text for row in current_rows}
    assert [texts[n] for n in range(40)] == [text for _, text in clean_rows]
    assert (texts[202], texts[203], texts[9005]) == (
        injected_rows[2][1],
        f"{generate_text(80, 203)} []",
        generate_text(12_000, 9004),
    )
    assert all(
        row.n_chars == len(row.text) and row.score == row.kept == row.hits == "extra"
        for row in current_rows
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encoded_rows = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).collect()
    actual = [
        (row.doc_id, struct.unpack(f"<{row.n_tokens}I", row.packed_ids))
        for row in encoded_rows
    ]
    expected = [
        (row.doc_id, tuple(tokenizer.encode(row.text).ids)) for row in current_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    write_corpus(spark, tmp_path, [], bool)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
