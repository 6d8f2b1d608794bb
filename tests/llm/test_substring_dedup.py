import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_by_max_value,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm.substring_dedup import (
    _verify_spans,
    remove_repeated_spans,
    find_repeated_spans,
)
from tripflow.sources.columnar import create_local_df


def brute_force_substring_dedup(rows, width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in deduplicate_by_max_value(rows).items():
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        result.append(
            (
                doc_id,
                " ".join(word for i, word in enumerate(words) if i not in removed),
                len(words),
                len(removed),
            )
        )
        seen.update(windows)
    return result


def test_matches_brute_force_on_branching_cyclic_graph_and_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(80)]
    texts += [
        "a " * 40,
        "a\n" * 9,
        "A " * 9,
        "x y " * 30,
        "y x " * 30,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts, start=-9),
        (None, texts[0]),
        (200, texts[1]),
        (200, texts[1]),
        (200, ""),
    ]
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, rows), window_words=7),
        brute_force_substring_dedup(rows, 7),
    )


def test_removes_only_cross_document_repeats_of_at_least_fifty_words(spark):
    passage = random_words(50, 1)
    long_doc = random_words(150_000, 2, 10**9)
    texts = [
        passage * 2,
        ["new", *passage, "end"],
        passage[1:],
        long_doc,
        random_words(80, 3) + long_doc[-70:],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result = sorted(
        collect_rows(remove_repeated_spans(create_documents_df(spark, rows)))
    )
    assert [n_removed for *_, n_removed in result] == [0, 50, 0, 0, 70]
    assert result == brute_force_substring_dedup(rows, 50)


def test_reports_long_repeat_as_single_span_with_source(spark):
    passage = random_words(700, 1)
    texts = [
        random_words(30, 2) + passage,
        random_words(5, 3) + passage + random_words(60, 4),
        passage[100:400],
    ]
    spans_df = find_repeated_spans(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(spans_df, [(1, 5, 700, 0, 30), (2, 0, 300, 0, 130)])


def test_verification_drops_span_that_does_not_match_source(spark):
    documents_df = create_local_df(
        spark, [(1, "a b\n c d"), (2, "x b c y")], "doc_id long, text string"
    )
    schema = "doc_id long, start int, length int, source_id long, source_start int"
    candidates_df = create_local_df(spark, [(2, 1, 2, 1, 1), (2, 1, 3, 1, 1)], schema)
    assert collect_rows(_verify_spans(candidates_df, documents_df)) == [(2, 1, 2, 1, 1)]


def test_handles_empty_input(spark):
    result_df = remove_repeated_spans(create_documents_df(spark, []))
    assert (result_df.columns, collect_rows(result_df)) == (
        ["doc_id", "text", "n_words", "n_removed"],
        [],
    )
