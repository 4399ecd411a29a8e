"""End-to-end corpus pipeline tests on synthetic documents, with a targeted case for each stage."""

import random
import re

import pytest

import corpus_pipeline
from gazette.llm import frames
from tests.llm.made_up import generate_text, table
from tests.support.compare import to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "row n_words contaminated component_id"


def run(spark, data_dir, docs: list[tuple], benchmark_items: list[tuple]) -> list:
    table(spark, docs, DOCUMENT_SCHEMA, CONFLICTING_COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def planted() -> dict[str, str]:
    rng = random.Random(20)
    clean_texts = {
        f"clean {i}": generate_text(rng, "ka", 300) + "\n\nkaki." for i in range(20)
    }
    passage = generate_text(rng, "ka", 60)
    question = generate_text(rng, "ka", 30)
    unique_text = generate_text(rng, "ka", 200)
    return clean_texts | {
        "question": question,
        "null": None,
        "digits": "12 345",
        "copy": clean_texts["clean 1"],
        "near copy": "tutu " + clean_texts["clean 2"].upper(),
        "passage first": f"{generate_text(rng, 'ka', 200)} {passage}",
        "passage again": f"{unique_text}\n{passage}",
        "passage alone": passage,
        "leak": f"{generate_text(rng, 'ka', 200)} {question}",
        "slight leak": f"{generate_text(rng, 'ka', 900)} {question}",
    }


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, tmp_path, planted
):
    case_names = list(planted)
    docs = [
        (doc_id, text, "ka", None, len(text or ""))
        for doc_id, text in enumerate(planted.values())
    ]
    *stage_dfs, packed_df = run(spark, tmp_path, docs, [(1, planted["question"])])
    texts_by_stage = [
        {
            case_names[doc_id]: text
            for doc_id, text in to_sorted_tuples(df, "doc_id", "text")
        }
        for df in stage_dfs
    ]

    assert [
        before.keys() - after.keys()
        for before, after in zip([planted, *texts_by_stage], texts_by_stage)
    ] == [
        {"null", "digits"},
        {"copy", "near copy"},
        {"passage alone"},
        {"question", "leak"},
    ]
    modified_texts = {
        name: text for name, text in texts_by_stage[-1].items() if text != planted[name]
    }
    assert modified_texts == {"passage again": planted["passage again"].split("\n")[0]}
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert all(
        df.dtypes == table(spark, [], DOCUMENT_SCHEMA, CONFLICTING_COLUMNS).dtypes
        for df in stage_dfs
    )
    assert {
        case_names[doc_id] for (doc_id,) in to_sorted_tuples(packed_df, "doc_id")
    } == texts_by_stage[-1].keys()
    sequences = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/sequences").selectExpr(
            "n_tokens", "length(ids) div 4"
        )
    )
    assert sum(n_tokens for n_tokens, _ in sequences) == sum(
        length for (length,) in to_sorted_tuples(packed_df, "length")
    )
    assert all(
        padded_length == (n_tokens if n_tokens.bit_count() == 1 else 2048)
        for n_tokens, padded_length in sequences
    )


# Document IDs that each stage retains when run on the full set of edge-case rows.
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [3, 4, 4, None],
    "near_duplicates": [1, 2, 3, 4, None],
    "substring_dedup": [1, 2, 3, 4, 4, None],
    "decontamination": [1, 2, 3, 4, 4, None],
    "packing": [1, 2, 3, 4, 4, None],
}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_very_long_text(
    spark, tmp_path, planted, name, apply
):
    texts = {
        1: None,
        2: "",
        3: generate_text(random.Random(26), "ka", 700_000),
        4: planted["clean 1"],
        None: "kaki",
    }
    rows = [
        (doc_id, texts[doc_id], "ka" if doc_id == 4 else None, None, None)
        for doc_id in [*texts, 4]
    ]
    table(spark, [(1, planted["question"])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = apply(
        spark,
        table(spark, rows, DOCUMENT_SCHEMA, f"{CONFLICTING_COLUMNS} a.b score"),
        tmp_path,
    )
    if name == "packing":
        assert [
            doc_id
            for (doc_id,) in to_sorted_tuples(result_df.filter("start = 0"), "doc_id")
        ] == EXPECTED_EDGE_CASE_IDS[name]
        assert (
            result_df.filter("doc_id = 3")
            .selectExpr("sum(length) = max(doc_tokens) and count(*) > 300")
            .first()[0]
        )
    else:
        assert to_sorted_tuples(result_df, "doc_id", "text") == [
            (doc_id, texts[doc_id]) for doc_id in EXPECTED_EDGE_CASE_IDS[name]
        ]
    if name == "language_id":
        assert set(to_sorted_tuples(result_df, "lang")) == {("ka",)}


def test_language_stage_does_not_require_labels(spark):
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, table(spark, [(1, "kaki"), (2, "12")]), ""
    )
    assert to_sorted_tuples(identified_df) == [(1, "kaki")]


def test_text_is_shuffled_once_when_lookup_is_too_large_to_broadcast(
    spark, spark_conf, monkeypatch
):
    monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, [(1, "kaki", None, None, 4)], DOCUMENT_SCHEMA), ""
    )
    join_subplan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")[2]
    )
    assert "text#" not in re.search(r"struct\((doc_id.*?)\) AS row#", join_subplan)[1]


def test_pipeline_handles_duplicate_rows_and_null_id_or_language(
    spark, tmp_path, planted
):
    docs = [(1, planted["clean 1"], None, None, None)] * 2 + [
        (None, planted["clean 2"], None, None, None)
    ]
    *stage_dfs, packed_df = run(spark, tmp_path, docs, [(None, None)])
    assert to_sorted_tuples(stage_dfs[-1], "doc_id") == [(1,), (None,)]
    assert to_sorted_tuples(packed_df.filter("start = 0"), "doc_id") == [(1,), (None,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, [], []))
