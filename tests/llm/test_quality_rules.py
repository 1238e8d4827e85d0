import re
from collections import Counter

from pyspark.sql import functions as F

from halfmile.llm.quality_rules import Rule, apply_rules
from tests.llm.support import (
    assert_native,
    sort_rows,
    documents,
    plan_of,
    random_words,
    collect_checked_rows,
    words_of,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def sentence(seed, length=10):
    return " ".join(["the", *random_words(seed, length - 1)])


def test_counts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n\n ",
        "a b 😀 é\x0bx",
        "a\na\n\n\n \n \na \nb\r\nb",
        "#*$%&|<>!",
        "x " * 5,
        "x " * 6,
    ]
    texts += [
        " ".join(random_words(seed, 10 * seed, vocabulary=3)) for seed in range(8)
    ] + [" ".join(random_words(9, 60_000, 9))]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    result_df = apply_rules(
        documents(spark, rows).withColumn("N_WORDS", F.lit("stale"))
    )
    assert collect_checked_rows(result_df, "doc_id", *COUNTS) == sort_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_each_rule_flags_expected_violations(spark):
    lines = [sentence(seed) for seed in range(10)]
    cases = {
        "\n".join(lines): [],
        sentence(1, 10): [],
        sentence(1, 9): ["length"],
        " ".join([sentence(1, 5), sentence(2, 40), sentence(1, 5)]): [],
        " ".join([sentence(1, 5), sentence(2, 39), sentence(1, 5)]): ["repeated_words"],
        " ".join(word * 3 for word in random_words(1, 30)): ["word_length"],
        sentence(1) + "#": [],
        sentence(1) + "##": ["symbols"],
        "ONE TWO THREE FOUR FIVE SIX SEVEN EIGHT NINE TEN": ["capitals"],
        " ".join(random_words(1, 50)): ["stop_words"],
        "\n".join(f"{line}\nmenu" for line in lines): ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_lines"],
    }
    result_df = apply_rules(documents(spark, list(enumerate(cases))))
    assert collect_checked_rows(result_df, "text", "failed_rules", "kept") == sort_rows(
        (*case, not case[1]) for case in cases.items()
    )


def test_applies_custom_rules_and_stop_words(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a"), (3, None)])
    rules = [
        Rule("brief", "n_words", high=2),
        Rule("plain", "n_stop_words", per="n_words", low=1),
    ]
    result_df = apply_rules(docs_df, rules, stop_words=["a"])
    assert collect_checked_rows(result_df, "doc_id", "failed_rules") == [
        (1, ["brief", "plain"]),
        (2, []),
        (3, []),
    ]


def test_tokenizes_once_without_shuffle_or_python_udfs(spark):
    result_df = apply_rules(documents(spark, [(1, "a")]))
    assert_native(result_df)
    assert "Exchange" not in plan_of(result_df)
    assert (
        sum("regexp_extract_all" in line for line in plan_of(result_df).split("+- "))
        == 1
    )
    assert collect_checked_rows(apply_rules(documents(spark, [])), "kept") == []
