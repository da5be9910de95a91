"""End-to-end tests for the corpus pipeline. The insult and password in the test data are fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_contiguous_sequences, reference_pieces
from tilth.llm import queries
from tilth.llm.tokens import read_tokenizer
from tilth.session import staged


@pytest.fixture
def folder_of(spark, table, output):
    def write_inputs(rows, labels):
        documents(spark, rows).write.parquet(f"{output}/documents.parquet")
        table("doc_id long, toxic int", *labels).write.parquet(
            f"{output}/labels.parquet"
        )
        return output

    return write_inputs


def test_each_stage_transforms_previous_stage_output(spark, folder_of):
    rows = [
        (n, generate_text(n + 50, 40) + " grobnik" * (n % 10 == 0), "abc"[n % 3])
        for n in range(400)
    ]
    rows += [
        (500, rows[1][1].replace(" ", "  "), "c"),
        (501, "my password=not-a-real-one is safe", "d"),
        *make_edge_case_rows(),
    ]
    data_dir = folder_of(rows, [(n, int(n % 10 == 0)) for n in range(300)])
    results = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, redacted, mixed = (
        Counter(row[:2] for row in df.collect()) for df in results[:-1]
    )

    assert sorted(doc_id for doc_id, _ in raw - non_toxic) == list(range(0, 400, 10))
    duplicates = Counter(doc_id for doc_id, _ in (non_toxic - deduplicated).elements())
    assert duplicates == Counter([500, 9_001, 9_002, 9_005, None])
    assert (
        list(redacted - deduplicated) == [(501, "my [REDACTED] is safe")]
        and redacted.total() == deduplicated.total()
    )
    assert mixed[501, "my [REDACTED] is safe"] == 3

    def count_words(doc_counts):
        return sum(
            len((text or "").encode().split()) for _, text in doc_counts.elements()
        )

    assert count_words(mixed) == pytest.approx(count_words(redacted), abs=3)
    pieces = results[-1].collect()
    expected = reference_pieces(
        mixed.elements(), read_tokenizer(queries.TOKENIZER_FILE), 2048
    )
    assert_rows_equal([(*piece[:4], piece.ids) for piece in pieces], list(expected))
    sequences = assert_contiguous_sequences(pieces, 2048).values()
    assert sequences and all(
        len({(piece.doc_id, piece.ids) for piece in seq}) == len(seq)
        for seq in sequences
    )


def test_empty_input(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [])).isEmpty()
