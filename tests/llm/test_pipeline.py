"""End-to-end and per-stage tests for the corpus pipeline. The secret in one document is fake."""

from itertools import pairwise

import pytest

import corpus_pipeline
from cartcast.llm.tables import DOCUMENTS
from cartcast.sources.inputs import InputFolder
from tests.llm.support import make_df, prose, table, with_conflicting_columns
from tests.llm.test_secret_scan import plain_spans

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, corpus, tmp_path):
    result_rows = corpus_pipeline.run(spark, str(corpus), str(tmp_path)).collect()
    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:-1]]
    assert all(df.columns == list(DOCUMENTS.columns) for df in stage_dfs)
    raw = {doc["doc_id"]: doc["text"] for doc in table(corpus, "documents")}
    filtered, deduplicated, decontaminated, redacted = (
        {r.doc_id: r.text for r in df.collect()} for df in stage_dfs
    )
    for stage_input, stage_output in pairwise(
        [raw, filtered, deduplicated, decontaminated]
    ):
        assert stage_output.items() < stage_input.items()

    high_quality_ids = [
        row["doc_id"] for row in table(corpus, "labels") if row["quality"]
    ]
    assert len(filtered.keys() & high_quality_ids) > 0.97 * len(high_quality_ids)
    assert len(set(deduplicated.values())) == len(deduplicated)
    items = [item["text"] for item in table(corpus, "benchmark")]
    assert decontaminated == {
        i: text for i, text in deduplicated.items() if not any(x in text for x in items)
    }
    redacted_ids = {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    }
    assert (
        redacted_ids
        == {doc_id for doc_id, text in decontaminated.items() if plain_spans(text)}
        != set()
    )
    assert not any(map(plain_spans, redacted.values()))
    assert sorted(row.doc_id for row in result_rows if row.round_trips) == sorted(
        decontaminated
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_empty_input(session, corpus, name):
    assert (
        STAGES[name](
            session, make_df(session, [], **DOCUMENTS.columns), str(corpus)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_classifier", [None, -3, -3, -4]),
        ("jaccard_join", [None, -1, -2, -3, -4]),
        ("benchmark_decontamination", [None, -1, -2, -3, -3]),
        ("secret_scan", [None, -1, -2, -3, -3, -4]),
        ("bpe_encoding", [None, -1, -2, -3, -3, -4]),
    ],
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    session, corpus, name, survivors
):
    items = [item["text"] for item in table(corpus, "benchmark")]
    reversed_texts = [
        " ".join(reversed(" ".join(items[offset::2]).split())) for offset in range(2)
    ]
    rows = [
        (-1, None),
        (-2, ""),
        *[(-3, reversed_texts[0])] * 2,
        (None, reversed_texts[1]),
    ]
    rows.append((-4, " ".join(items * 30) + f" {prose(5, 1)} password=correct-horse-9"))
    edge_cases_df = make_df(
        session, [(*row, None, None, None) for row in rows], **DOCUMENTS.columns
    )
    docs_df = InputFolder(session, str(corpus)).read(DOCUMENTS).union(edge_cases_df)
    docs_df = with_conflicting_columns(
        docs_df, "row", "quality", "digest", "leaks", "coded"
    )

    result_df = STAGES[name](session, docs_df, str(corpus))
    assert name == "bpe_encoding" or result_df.columns == docs_df.columns
    actual_ids = [
        row.doc_id
        for row in result_df.collect()
        if row.doc_id is None or row.doc_id < 0
    ]
    assert sorted(actual_ids, key=str) == sorted(survivors, key=str)
