"""Rule-based quality filtering: drop failing lines, then reject documents that lose too much text.

All rules run as a per-document projection of built-in functions, so there is no shuffle and no
Python UDF. A word is a run of characters other than ASCII whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartage.functions.columns import named, with_cached_column
from cartage.llm.expressions import let, find_matches, total

LINE_RULES = ("boilerplate", "navigation", "punctuation")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5

# Phrases from notices that sites repeat on every page.
_BOILERPLATE = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
# Matches a line consisting of a single navigation menu entry.
_MENU_ENTRY = (
    r"(?i)\A[^\p{L}\p{N}]*+(?:home|menu|search|log ?in|sign (?:in|up)|register|next|previous"
    r"|back to top|read more|share|about(?: us)?|contact(?: us)?|skip to (?:main )?content)"
    r"[^\p{L}\p{N}]*+\z"
)
_MENU_SEPARATOR = "[|»›•·>]"
_SENTENCE_END = r"[.!?…][\"'”’»)\]]*+(?:\s|\z)|[。！？؟।]"
_NOISE = r"[#*$%&<>~^=_\\]|[!?]{2}"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Shares are fractions between 0 and 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_boilerplate_words: int = 40
    max_separators_per_word: float = 0.2
    max_noise_per_word: float = 0.6
    max_lost_share: float = 0.4


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, quality metrics, cleaned text and pass/fail flags.

    Metrics on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    5-gram that occurs more than once). ``base_failed`` flags text that is too short or too
    repetitive. Each line is then checked against three rules and counted under the first it fails:

    - ``n_boilerplate_lines``: a short line with a legal or cookie notice.
    - ``n_navigation_lines``: a menu entry, or entries joined by separators.
    - ``n_punctuation_lines``: no sentence-ending punctuation, or too many symbols.

    ``clean_text`` excludes those lines, and ``lost_share`` is the fraction of word characters
    removed. ``kept`` is true if ``base_failed`` is false and ``lost_share`` is within its limit.

    Null text is treated as empty: all metrics are 0 and ``kept`` is false. Blank lines are
    retained and texts are never truncated. Duplicate rows and null ids are preserved, other
    columns are dropped, and empty input returns an empty DataFrame.
    """
    text = col("text")
    df = docs.select(
        named(id_column).alias("id"),
        coalesce(named(text_column).cast("string"), lit("")).alias("text"),
    )
    df = with_cached_column(df, "words", let(find_matches(text, _WORD), _word_metrics))
    lines = transform(
        split(text, "\n", -1), lambda line: _classify_line(line, thresholds)
    )
    df = with_cached_column(df, "lines", let(lines, _line_metrics))

    n_words = col("words.n_words")
    n_repeats = col("words.n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )
    lost_share = col("lines.lost_chars") / greatest("words.word_chars", lit(1))
    return df.select(
        col("id").alias(id_column),
        "words.n_words",
        "words.word_chars",
        length(regexp_replace(text, f"[^{_SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        "lines.n_dup_lines",
        "words.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= thresholds.max_lost_share)).alias("kept"),
        *(f"lines.n_{rule}_lines" for rule in LINE_RULES),
        lost_share.alias("lost_share"),
        "lines.clean_text",
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    In most texts all window hashes are distinct, which rules out repeats. The remaining texts
    fall back to sorting the windows and comparing them exactly.
    """
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    hashes = transform(
        starts,
        lambda pos: xxhash64(*(words[pos + (k - 1)] for k in range(_WINDOW_WORDS))),
    )
    n_windows = size(words) - _WINDOW_WORDS + 1
    windows = transform(
        starts,
        lambda pos: struct(
            array_join(F.slice(words, pos, _WINDOW_WORDS), " ").alias("words"),
            pos.alias("start"),
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(windows), _repeated_window_starts), _count_covered_words)
        )
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of repeated windows in order. ``windows`` must be sorted."""
    repeated = F.filter(
        windows,
        lambda window, i: (window["words"] == get(windows, i - 1)["words"])
        | (window["words"] == get(windows, i + 1)["words"]),
    )
    return sort_array(repeated["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once.

    Each window is clipped at the start of the next; the last one counts in full.
    """
    return total(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
    )


def _classify_line(line: Column, thresholds: QualityThresholds) -> Column:
    def evaluate_rules(words: Column) -> Column:
        n_words = size(words)
        pattern = "|".join(rf"\Q{phrase}\E" for phrase in _BOILERPLATE)
        is_boilerplate = (n_words <= thresholds.max_boilerplate_words) & lower(
            line
        ).rlike(pattern)
        n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
        is_menu = (n_separators > 1) & (
            n_separators > thresholds.max_separators_per_word * n_words
        )
        n_noise = regexp_count(line, lit(_NOISE))
        is_noisy = (n_noise > 2) & (n_noise > thresholds.max_noise_per_word * n_words)
        failed_rule = (
            when(n_words == 0, lit(None))
            .when(is_boilerplate, "boilerplate")
            .when(is_menu | line.rlike(_MENU_ENTRY), "navigation")
            .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
        )
        n_chars = length(array_join(words, ""))
        return struct(
            line.alias("text"), n_chars.alias("chars"), failed_rule.alias("broken")
        )

    return let(find_matches(line, _WORD), evaluate_rules)


def _line_metrics(lines: Column) -> Column:
    non_blank = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    passing = F.filter(lines, lambda line: line["broken"].isNull())
    failing = F.filter(lines, lambda line: line["broken"].isNotNull())

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["broken"] == rule)).cast("long")

    return struct(
        (size(non_blank) - size(array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        total(failing["chars"]).alias("lost_chars"),
        array_join(passing["text"], "\n").alias("clean_text"),
    )
