"""Heuristic quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.expressions import (
    WORD,
    let,
    merge_windows,
    sliding_windows,
    total_length,
    split_words,
)
from halfmile.llm.rows import pack_columns, unpack_columns

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les du un une est pour que qui dans par sur au pas
    el en y los se del las por con no su para al lo es
""".split()

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Requires a count, or its ratio to the count `per`, to be between `low` and `high` inclusive.

    Ratios are unreliable for short texts, so the rule only applies to texts of at least `from_words` words.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Return whether `counts` violates the rule.

        Uses decimal arithmetic without division, so a ratio exactly at the threshold passes, as does 0 / 0.
        """
        value = counts[self.count]
        denominator = counts[self.per] if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.low is None
            else value < denominator * F.lit(Decimal(str(self.low)))
        )
        too_high = (
            F.lit(False)
            if self.high is None
            else value > denominator * F.lit(Decimal(str(self.high)))
        )
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


# Based on the web text filters of Rae et al. (2021), relaxed for short texts and long compound words.
RULES = (
    Rule("length", "n_words", low=10),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.2),
    Rule("word_length", "word_chars", per="n_words", low=3, high=12, from_words=25),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.04, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.3, from_words=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, from_words=50),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Compute text statistics for each document and evaluate `rules` on them, without a shuffle or a UDF.

    Adds `failed_rules` (the names of the violated rules), `kept` (true if there are none), and these counts:

    - `n_words`, `word_chars` (code points in words), `n_stop_words`, `n_capitals`, `n_symbols` (`#*$%&|<>`);
    - `n_lines` containing a word; of those, `n_dup_lines` duplicate an earlier line, `n_bullet_lines` start
      with a bullet and `n_ellipsis_lines` end with an ellipsis;
    - `n_repeat_words`, the words covered by any five-word window that occurs more than once in the text.

    Null text is treated as empty, with all counts 0. Rows are evaluated independently, so ids may be null
    or duplicated. Text is never truncated. Output columns overwrite existing columns of the same name,
    and empty input produces empty output.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"),
            F.filter(failed, lambda name: name.isNotNull()).alias("failed"),
        )

    evaluated = pack_columns(
        docs,
        verdict=let(_counts(F.coalesce("text", F.lit("")), stop_words), evaluate_rules),
    )
    counts = {
        name: F.col(f"verdict.counts.{name}")
        for name in evaluated.select("verdict.counts.*").columns
    }
    return unpack_columns(
        evaluated,
        **counts,
        failed_rules=F.col("verdict.failed"),
        kept=F.size("verdict.failed") == 0,
    )


def _counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(lines_with_words, partial(build_counts, words)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out repeats for most texts. The rest have their windows sorted and compared exactly.
    """

    def count_covered_words(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
            )

        return total_length(
            merge_windows(F.filter(ordered, is_duplicate)["start"], REPEAT_WINDOW)
        )

    n_distinct = F.size(
        F.array_distinct(sliding_windows(words, REPEAT_WINDOW, F.xxhash64))
    )
    windows = F.transform(
        sliding_windows(words, REPEAT_WINDOW, partial(F.concat_ws, " ")),
        lambda window, start: F.struct(window.alias("words"), start.alias("start")),
    )
    return F.when(n_distinct > F.size(words) - REPEAT_WINDOW, 0).otherwise(
        let(F.sort_array(windows), count_covered_words)
    )
