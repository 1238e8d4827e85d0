import pytest

from halfmile.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    assert_native,
    sort_rows,
    documents,
    random_words,
    collect_checked_rows,
    spans_of,
    words_of,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines", "removed_spans")


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for i in range(len(lines) - width + 1):
            window = tuple(lines[i : i + width])
            if window in seen and any(map(words_of, window)):
                removed_indices.update(range(i, i + width))
            seen.add(window)
        deduplicated_text = (
            None
            if text is None
            else "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
            spans_of(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("width", [3, 1])
def test_removals_match_brute_force(spark, width):
    texts = [
        None,
        "",
        "\n \n\n\n",
        "\n \n\n\n",
        "a\nb",
        "a\nb",
        "ab\n\nc",
        "a\nb\nc",
        "a\nb\nc\r",
        "x\n" * 9,
    ]
    texts += [f"top {seed}\nhome\nabout\ncontact\nend {seed}" for seed in range(300)]
    texts += [
        "\n".join(random_words(seed, 4 * seed, vocabulary=5)) for seed in range(12)
    ] + ["\n".join(random_words(1, 30_000, 40))]
    rows = [*enumerate(texts), (7, texts[7]), (None, "a\nb\nc\nnew")]
    deduplicated_df = remove_repeated_lines(
        documents(spark, rows).selectExpr("*", "'stale' AS N_Lines"), width
    )
    assert collect_checked_rows(deduplicated_df, *COLUMNS) == brute_force(rows, width)
    assert_native(deduplicated_df)


def test_deduplicates_lines_across_texts_with_same_id(spark):
    deduplicated_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nd"), (1, "e\na\nb\nc")])
    )
    assert collect_checked_rows(deduplicated_df, "n_removed_lines") == [(0,), (3,)]


def test_empty_table(spark):
    assert (
        collect_checked_rows(remove_repeated_lines(documents(spark, [])), *COLUMNS)
        == []
    )
