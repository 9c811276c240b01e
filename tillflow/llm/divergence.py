"""Quality rules that compare a document's histograms with its language profile, using only Spark SQL functions.

Natural prose has a stable distribution of character classes and stop words. All-caps text, symbol spam, menus and
word lists do not. The Jensen-Shannon distance measures the difference on a scale from 0 to 1.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import array_sum, let, staged, text_or_empty, split_words

# Lowercase or caseless letters, whitespace, uppercase letters, digits and sentence punctuation. The rest is "other".
_CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:?'\"()\-。，、",
)
_SYMBOLS = "#*$%&|<>"
_MAX_STOP_WORD_LENGTH = 5
_WINDOW_WORDS = 5
# Sampling noise adds roughly this much per bin, divided by the word count, to the squared distance.
_NOISE_PER_BIN = 0.25


@dataclass(frozen=True)
class LanguageProfile:
    """Reference histograms for a language. ``word_counts`` has one bin per common word and one for all other words."""

    character_counts: Sequence[int]
    common_words: Sequence[str]
    word_counts: Sequence[int]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distance checks are skipped for texts that are too short to measure."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.25
    max_word_distance: float = 0.2
    min_characters_compared: int = 40
    min_words_compared: int = 50


def fit_language_profiles(
    docs: DataFrame,
    *,
    common_words: int = 24,
    min_words: int = 1000,
    max_languages: int = 256,
) -> dict[str, LanguageProfile]:
    """Compute reference histograms for each ``lang`` over all ``docs``, which should be mostly clean text.

    To bound the model size, only the ``max_languages`` largest languages get a profile, and each needs at least
    ``min_words`` words. Rows with a null language or text contribute nothing, and duplicates are not removed.
    """
    docs = docs.select("lang", text_or_empty().alias("text")).filter(
        F.isnotnull("lang")
    )
    class_totals = F.array(
        *(F.sum(F.col("counts")[index]) for index in range(len(_CHARACTER_CLASSES) + 1))
    )
    languages = docs.select(
        "lang", character_histogram(F.col("text")).alias("counts")
    ).groupBy("lang")
    languages = languages.agg(class_totals.alias("counts")).orderBy(
        array_sum(F.col("counts")).desc(), "lang"
    )
    char_counts = dict(languages.limit(max_languages).collect())

    words_df = docs.filter(F.col("lang").isin(*char_counts)).select(
        "lang", F.explode(split_words(F.col("text"))).alias("word")
    )
    short_word = F.when(F.length("word") <= _MAX_STOP_WORD_LENGTH, F.col("word")).alias(
        "word"
    )
    alphabetic_word = F.when(F.col("word").rlike(r"\A\p{L}+\z"), F.col("word")).alias(
        "word"
    )
    counts_df = (
        words_df.groupBy("lang", short_word)
        .count()
        .groupBy("lang", alphabetic_word)
        .agg(F.sum("count").alias("count"))
    )
    counts_df = staged(counts_df, "word-counts")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        counts_df.filter(F.isnotnull("word"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
    )
    totals_df = (
        counts_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .filter(F.col("total") >= min_words)
    )
    top_words_by_lang = defaultdict(list)
    for row in sorted(
        top_words_df.join(totals_df, "lang").collect(), key=lambda row: row["rank"]
    ):
        top_words_by_lang[row["lang"], row["total"]].append((row["word"], row["count"]))

    profiles = {}
    for (lang, total), entries in sorted(top_words_by_lang.items()):
        words, counts = zip(*entries)
        profiles[lang] = LanguageProfile(
            char_counts[lang], words, [*counts, total - sum(counts)]
        )
    return profiles


def apply_quality_rules(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs`` in a single pass without a shuffle.

    Words are delimited by ASCII whitespace. The result has ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``character_distance`` and ``word_distance`` from the profile for its ``lang``;
    - ``kept``: the base rules pass, and neither distance exceeds its threshold plus sampling noise.

    If ``lang`` is null or has no profile, the profile with the most matching common words is used. A distance is null
    and passes if the text is too short or there are no profiles. Null text is treated as empty and fails. Duplicate
    rows are evaluated independently, other columns are ignored, and empty input gives empty output.
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    df = docs.select(
        "doc_id",
        "lang",
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )
    df = df.withColumn(
        "reference", _lookup_language_profile(F.col("lang"), words, profiles)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    character_distance = jensen_shannon_distance(
        character_histogram(text), F.col("reference.character_counts")
    )
    word_counts = word_histogram(
        words, F.col("reference.common_words"), F.size("reference.word_counts") - 1
    )
    word_distance = jensen_shannon_distance(word_counts, F.col("reference.word_counts"))
    metrics_df = df.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.when(
            F.length(text) >= thresholds.min_characters_compared, character_distance
        ).alias("character_distance"),
        F.when(F.size(words) >= thresholds.min_words_compared, word_distance).alias(
            "word_distance"
        ),
        F.size("reference.word_counts").alias("word_bins"),
    )

    def is_within_threshold(
        distance_col: str, threshold: float, num_bins: Column
    ) -> Column:
        noise = F.try_divide(_NOISE_PER_BIN * num_bins, "n_words")
        return F.coalesce(F.col(distance_col) ** 2 <= threshold**2 + noise, F.lit(True))

    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | too_repetitive
    passes_all_rules = (
        ~base_failed
        & is_within_threshold(
            "character_distance",
            thresholds.max_character_distance,
            F.lit(len(_CHARACTER_CLASSES) + 1),
        )
        & is_within_threshold(
            "word_distance", thresholds.max_word_distance, F.col("word_bins")
        )
    )
    flag_cols = [base_failed.alias("base_failed"), passes_all_rules.alias("kept")]
    return metrics_df.select(
        "doc_id", *counts, *flag_cols, "character_distance", "word_distance"
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two count arrays, or null if either is null or all zero."""

    def normalize(counts: Column) -> Column:
        return let(
            array_sum(counts),
            lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
        )

    def divergence_term(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(
            array_sum(
                F.zip_with(
                    let(left, normalize), let(right, normalize), divergence_term
                ),
                "double",
            )
        )
    )


def character_histogram(
    text: Column, classes: Sequence[str] = _CHARACTER_CLASSES
) -> Column:
    """Count the code points of ``text`` in each of ``classes`` and in none. Each class scans only unmatched text."""
    if not classes:
        return F.array(F.length(text))

    def build_counts(remaining: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(remaining)),
            character_histogram(remaining, classes[1:]),
        )

    return let(F.regexp_replace(text, f"[{classes[0]}]+", ""), build_counts)


def word_histogram(words: Column, common_words: Column, num_bins: Column) -> Column:
    """Count each of the ``num_bins`` comma-separated ``common_words`` in ``words``, plus one bin for all other words."""

    def build_counts(matches: Column) -> Column:
        counts = F.transform(
            F.sequence(F.lit(1), num_bins),
            lambda n: F.size(matches) - F.size(F.array_remove(matches, n)),
        )
        return F.array_append(counts, F.size(words) - F.size(matches))

    return let(
        F.array_remove(
            F.transform(words, lambda word: F.find_in_set(word, common_words)), 0
        ),
        build_counts,
    )


def _lookup_language_profile(
    lang: Column, words: Column, profiles: Mapping[str, LanguageProfile]
) -> Column:
    profile_schema = "struct<character_counts: array<long>, common_words: string, word_counts: array<long>>"
    if not profiles:
        return F.lit(None).cast(profile_schema)

    def to_literal(profile: LanguageProfile) -> Column:
        fields = [
            list(profile.character_counts),
            ",".join(profile.common_words),
            list(profile.word_counts),
        ]
        return F.struct(*map(F.lit, fields)).cast(profile_schema)

    def score_overlap(candidate_lang: str) -> Column:
        num_shared = F.size(
            F.array_intersect(words, F.lit(list(profiles[candidate_lang].common_words)))
        )
        return F.struct(num_shared.alias("shared"), F.lit(candidate_lang).alias("lang"))

    resolved_lang = F.when(lang.isin(*profiles), lang).otherwise(
        F.array_max(F.array(*map(score_overlap, profiles)))["lang"]
    )
    return F.map_from_arrays(
        F.lit(list(profiles)), F.array(*map(to_literal, profiles.values()))
    )[resolved_lang]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return array_sum(span_lengths)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    ngram_hashes = F.transform(
        start_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + n] for n in range(1, _WINDOW_WORDS))
        ),
    )
    return let(ngram_hashes, count_from_hashes)
