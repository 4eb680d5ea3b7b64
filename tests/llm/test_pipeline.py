"""End-to-end tests that each pipeline stage applies to the full output of the previous stage."""

from collections import Counter

import corpus_pipeline
from kerbside.frames import create_local_df
from kerbside.storage.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_corpus, make_edge_case_rows, generate_text

EXTRA_COLUMNS_SCHEMA = "source string, n_chars long"


def write_labels(spark, folder, rows) -> None:
    create_local_df(spark, rows, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_removes_low_quality_documents_duplicates_and_pii_before_packing(
    spark, tmp_path, plain_ids
):
    clean_rows = [(n, generate_text(n, 100)) for n in range(30)]
    uppercase_rows = [(n, generate_text(n, 100).upper()) for n in range(30, 40)]
    # Inject a synthetic email address, an exact duplicate and a near duplicate.
    pii_text = generate_text(40, 50) + " ann [at] example.org"
    injected_rows = [
        (40, pii_text),
        (41, clean_rows[1][1]),
        (42, generate_text(2, 101)),
    ]
    rows = [
        (n, text, n and "ab"[n % 2] or None, None)
        for n, text in clean_rows + uppercase_rows + injected_rows
    ]
    docs_df = make_corpus(
        spark,
        rows + [(*row, "odd", None) for row in make_edge_case_rows()],
        EXTRA_COLUMNS_SCHEMA,
    )
    write_labels(spark, tmp_path, [(n, int(n < 30)) for n in range(15, 36)])

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in results[1:-1]
    )

    assert [n for n, _ in filtered] == [
        None,
        *range(30),
        40,
        41,
        42,
        903,
        904,
        904,
        905,
        905,
    ]
    assert [n for n, _ in deduplicated] == [None, *range(30), 40, 903, 904, 905, 905]
    assert set(redacted) - set(deduplicated) == {
        (40, generate_text(40, 50) + " [EMAIL]")
    }
    assert collect_sorted_rows(results[3], "bool_and(n_chars <=> length(text))") == [
        (True,)
    ]
    assert set(mixed) <= set(redacted) and Counter(n for n, _ in mixed)[40] == 3
    n_tokens = sum(len(plain_ids(text)) + 1 for _, text in mixed)
    assert collect_sorted_rows(results[-1], "sum(length)", "count_if(start = 0)") == [
        (n_tokens, len(mixed))
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
