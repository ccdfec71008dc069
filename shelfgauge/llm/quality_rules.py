"""Quality rules: filter out documents whose character or word distributions match no language.

The first pass over the corpus builds a reference distribution per language. The second computes,
without a shuffle, each document's Jensen-Shannon distance to the references over character classes
and common words. A join on `lang` is only needed for languages beyond `MAX_SHARED_LANGUAGES`.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, to_json

from shelfgauge.functions.sql import unique_column_name
from shelfgauge.llm.arrays import group_sums, factorize_rows
from shelfgauge.llm.texts import (
    WHITESPACE,
    Words,
    byte_classes,
    map_texts,
    select_texts,
    iter_text_batches,
    get_utf8_buffers,
    sanitize_utf8,
)
from shelfgauge.operators.joins import hot_key_shares, lookup
from shelfgauge.sources.scratch import materialize, materialize_step, temporary_tables

# Maximum number of language references sent to every task, largest languages first.
MAX_SHARED_LANGUAGES = 200
COMMON_WORDS, MIN_REFERENCE_WORDS = 32, 1_000

# Each character is counted once, classified by its leading UTF-8 byte.
CHARACTER_CLASSES = {
    "white space": WHITESPACE,
    "symbol": b"#*$%&|<>",
    "vowel": b"aeiou",
    "consonant": b"bcdfghjklmnpqrstvwxyz",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "pause": b".,;:",
    "exclamation": b"!?",
    "quote or dash": b"\"'()-",
    "code": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented Latin": bytes(range(0xC3, 0xCA)),
    "two-byte script": bytes(range(0xCA, 0xE0)),
    "three-byte script": bytes([0xE0, 0xE1, *range(0xE3, 0xEE)]),
    "typographic sign": bytes([0xC2, 0xE2]),
    "emoji or special": bytes(range(0xEE, 0xF8)),
}
_SPACE, _SYMBOL = 0, 1
# The document histogram has one bin per (class, per-mille share); an extra bin counts all words.
_PER_MILLE_LEVELS = 1_001
_TOTAL_WORDS_INDEX = len(CHARACTER_CLASSES) * _PER_MILLE_LEVELS
_NEWLINE_CLASSES = byte_classes(b"\n")

_QUALITY_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, nearest_lang STRING, char_distance DOUBLE,
    word_distance DOUBLE"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. The distance thresholds apply to long texts; shorter texts get extra
    tolerance for the sampling noise expected at their length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25


@dataclass(frozen=True)
class LanguageReference:
    """A language's per-mille character class frequencies and counts of common and other words."""

    lang: str | None
    class_counts: list[int]
    common_words: list[str]
    word_counts: list[int]


@temporary_tables()
def language_references(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    common_words: int = COMMON_WORDS,
    min_reference_words: int = MIN_REFERENCE_WORDS,
    max_languages: int | None = None,
) -> list[LanguageReference]:
    """Build a reference for each `lang` value from all documents that pass the base rules.

    Languages are sorted largest first, and all are returned unless `max_languages` is set.
    Class frequencies are medians across documents, so outliers do not skew the reference.
    A null `lang` is treated as its own language; languages below `min_reference_words` are skipped.
    A common word must account for at least 0.1% of all words, which bounds the data collected.
    """
    table = _build_reference_table(docs, limits, common_words, min_reference_words)
    return _collect_top_references(table, max_languages)


def _build_reference_table(
    docs: DataFrame,
    limits: QualityThresholds,
    common_words: int,
    min_reference_words: int,
) -> DataFrame:
    """Return one row per language with enough words for a reference.

    Columns are `lang`, `language` (join key), `total` (word count) and `figures` (JSON statistics).
    """

    def count_partition(batches):
        for batch, texts in iter_text_batches(batches):
            yield from _compute_reference_counts(texts, batch["lang"], limits)

    counts = (
        select_texts(docs, sanitize_utf8("lang"))
        .mapInArrow(count_partition, "lang STRING, tally INT, word STRING, n BIGINT")
        .groupBy("lang", "tally", "word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "reference-counts").withColumn(
        "language", _language_key()
    )
    totals = counts.where(
        (col("tally") == _TOTAL_WORDS_INDEX) & (col("n") >= min_reference_words)
    )
    totals = materialize(totals.selectExpr("language", "n AS total"), "language-totals")
    histogram_sql = (
        f"collect_list(array(tally, n)) FILTER (WHERE tally < {_TOTAL_WORDS_INDEX})"
    )
    sorted_words_sql = (
        "array_sort(collect_list((-n, word, n)) FILTER (WHERE word IS NOT NULL))"
    )
    stats_sql = f"lang, total, {histogram_sql} AS tallies, slice({sorted_words_sql}, 1, {common_words}) AS common"
    return (
        lookup(counts, totals, ["language"], spread_by="word")
        .where("word IS NULL OR 1000 * n >= total")
        .groupBy("lang", "language", "total")
        .agg(expr(f"to_json(struct({stats_sql})) AS figures"))
    )


def _language_key() -> Column:
    """Return a non-null join key that keeps a null `lang` distinct from all other values."""
    return to_json(array(sanitize_utf8("lang")))


def _collect_top_references(
    table: DataFrame, max_languages: int | None
) -> list[LanguageReference]:
    ordered = table.orderBy(desc("total"), "lang")
    rows = ordered.collect() if max_languages is None else ordered.take(max_languages)
    return [_parse_reference(row.figures) for row in rows]


def _with_references(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None,
    limits: QualityThresholds,
) -> tuple[DataFrame, Sequence[LanguageReference], list[Column]]:
    """Return `docs`, the shared references and the extra columns for `_find_nearest_reference`."""
    null_stats = lit(None).cast("string")
    if references is not None:
        return docs, references, [lit(True), null_stats]
    build_table = partial(
        _build_reference_table, docs, limits, COMMON_WORDS, MIN_REFERENCE_WORDS
    )
    table = materialize_step(build_table, "language-references")
    shared_refs = _collect_top_references(table, MAX_SHARED_LANGUAGES)
    keys = (
        to_json(array(lit(reference.lang).cast("string"))) for reference in shared_refs
    )
    is_shared = _language_key().isin(*keys)
    if len(shared_refs) < MAX_SHARED_LANGUAGES:
        return docs, shared_refs, [is_shared, null_stats]
    key_col = unique_column_name("language", docs)
    stats_col = unique_column_name("figures", docs)
    other_refs = table.where(~is_shared).selectExpr(
        f"language AS {key_col}", f"figures AS {stats_col}"
    )
    keyed = docs.withColumn(key_col, _language_key())
    get_hot_keys = partial(hot_key_shares, keyed, [key_col])
    joined = lookup(
        keyed,
        other_refs,
        [key_col],
        "left",
        spread_by="text",
        known_shares=get_hot_keys,
    )
    return joined, shared_refs, [is_shared | col(stats_col).isNotNull(), col(stats_col)]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: QualityThresholds = QualityThresholds(),
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of each row with its counts, distances and `kept` flag.

    A document is kept if it passes the base rules and is within both distance thresholds of at
    least one reference, so a wrong or null `lang` is not penalized. If there are no references,
    only the base rules apply and the distances are null.

    By default, references are built from `docs`, and each document is compared with its own
    language and the `MAX_SHARED_LANGUAGES` largest. If its language has too little text for a
    reference, only the base rules apply. Explicit `references` apply regardless of `lang`.

    Null and empty texts have no words, fail the base rules and get null distances. Long texts are
    not truncated, duplicate rows get identical results, and ties go to the first reference. Empty
    input gives an empty result. Output columns replace `keep` columns of the same name.
    """
    input_df, references, extra_cols = _with_references(docs, references, limits)

    def assess_batch(texts, *extra_arrays):
        profile = _TextProfile(texts, limits)
        class_counts = profile.class_counts
        within_limits, *distances = _find_nearest_reference(
            profile, references, limits, *extra_arrays
        )
        return (
            profile.words.counts,
            class_counts.sum(axis=1) - class_counts[:, _SPACE],
            class_counts[:, _SYMBOL],
            _count_duplicate_lines(texts),
            profile.repeated_words,
            profile.failed,
            within_limits & ~profile.failed,
            *distances,
        )

    return map_texts(input_df, assess_batch, _QUALITY_SCHEMA, keep, beside=extra_cols)


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter `docs` to the rows that `assess_quality` would keep, preserving all columns."""
    input_df, references, extra_cols = _with_references(docs, references, limits)

    def compute_keep_mask(texts, *extra_arrays):
        profile = _TextProfile(texts, limits)
        return [
            _find_nearest_reference(profile, references, limits, *extra_arrays)[0]
            & ~profile.failed
        ]

    kept_col = unique_column_name("kept", docs)
    flagged = map_texts(
        input_df,
        compute_keep_mask,
        f"{kept_col} BOOLEAN",
        docs.columns,
        beside=extra_cols,
    )
    return flagged.where(kept_col).drop(kept_col)


def jensen_shannon_divergence(
    counts: np.ndarray, reference: Sequence[int]
) -> np.ndarray:
    """Return each row's divergence from `reference` in bits (0 to 1), i.e. the squared distance."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.broadcast_to(
        np.divide(reference, sum(reference) or 1), observed.shape
    )
    mean = (observed + expected) / 2
    total = 0
    for probs in (observed, expected):
        ratios = np.divide(probs, mean, out=np.ones_like(mean), where=probs > 0)
        total += (probs * np.log2(ratios)).sum(axis=1)
    return np.clip(total / 2, 0, 1)


class _TextProfile:
    """Word and character statistics for a batch of texts, used by both passes."""

    def __init__(self, texts: pa.Array, limits: QualityThresholds):
        self.words = Words.split(texts)
        self.owners = self.words.owners()
        self.bare_vocabulary = pc.utf8_lower(
            pc.ascii_trim(self.words.vocabulary, ".,;:!?\"'()")
        )
        self.class_counts = _count_character_classes(texts)
        self.repeated_words = self._repeated_words()
        counts = self.words.counts
        is_repetitive = 100 * self.repeated_words > limits.max_repeat_percent * counts
        self.failed = (counts < limits.min_words) | is_repetitive

    def _repeated_words(self) -> np.ndarray:
        ids = self.words.ids
        starts = self.words.window_starts(3)
        columns = [self.owners[starts], ids[starts], ids[starts + 1], ids[starts + 2]]
        trigram_ids = factorize_rows(np.column_stack(columns))
        repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_repeated = np.zeros(len(ids), bool)
        is_repeated[repeat_starts[:, None] + np.arange(3)] = True
        return group_sums(is_repeated, self.words.bounds)

    def word_counts(self, common_words: list[str]) -> np.ndarray:
        """Count each of `common_words` per text, with a final column for all other words."""
        n_bins = len(common_words) + 1
        n_texts = len(self.failed)
        common_vocab = pa.array(common_words, self.bare_vocabulary.type)
        bin_ids = (
            pc.index_in(self.bare_vocabulary, value_set=common_vocab)
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        flat_indices = self.owners * n_bins + bin_ids[self.words.ids]
        return np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
            n_texts, n_bins
        )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(texts)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    classes = CHARACTER_CLASSES.values()
    return np.column_stack(
        [byte_counts[:, list(members)].sum(axis=1) for members in classes]
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.split(texts, _NEWLINE_CLASSES)
    is_blank = pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    line_keys = factorize_rows(np.column_stack([lines.owners(), lines.ids]))
    is_duplicate = ~is_blank[lines.ids]
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return group_sums(is_duplicate, lines.bounds)


def _compute_reference_counts(
    texts: pa.Array, langs: pa.Array, limits: QualityThresholds
):
    profile = _TextProfile(texts, limits)
    vocab = profile.bare_vocabulary.dictionary_encode()
    word_ids = vocab.indices.to_numpy()[profile.words.ids]
    is_alpha = pc.utf8_is_alpha(vocab.dictionary).to_numpy(zero_copy_only=False)
    class_counts = profile.class_counts
    bin_ids = (
        (_PER_MILLE_LEVELS - 1)
        * class_counts
        // np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    )
    bin_ids += _PER_MILLE_LEVELS * np.arange(class_counts.shape[1])
    langs = langs.dictionary_encode(null_encoding="encode")
    for lang_id, lang in enumerate(langs.dictionary):
        doc_mask = (langs.indices.to_numpy() == lang_id) & ~profile.failed
        histogram = np.bincount(
            bin_ids[doc_mask].ravel(), minlength=_TOTAL_WORDS_INDEX + 1
        )
        histogram[_TOTAL_WORDS_INDEX] = profile.words.counts[doc_mask].sum()
        word_counts = np.bincount(
            word_ids[doc_mask[profile.owners]], minlength=len(is_alpha)
        )
        nonzero_bins = np.flatnonzero(histogram)
        seen_words = np.flatnonzero(word_counts * is_alpha)
        for bin_id, word, n in (
            (
                pa.array(nonzero_bins),
                pa.nulls(len(nonzero_bins)),
                histogram[nonzero_bins],
            ),
            (
                pa.nulls(len(seen_words)),
                vocab.dictionary.take(seen_words),
                word_counts[seen_words],
            ),
        ):
            columns = [
                pa.repeat(lang, len(n)),
                bin_id.cast(pa.int32()),
                word.cast(pa.string()),
                n,
            ]
            yield pa.record_batch(columns, names=["lang", "tally", "word", "n"])


def _parse_reference(figures: str) -> LanguageReference:
    fields = json.loads(figures)
    lang, total, histogram, top_words = map(
        fields.get, ("lang", "total", "tallies", "common")
    )
    cum_counts = (
        np.bincount(*np.transpose(histogram), _TOTAL_WORDS_INDEX)
        .reshape(-1, _PER_MILLE_LEVELS)
        .cumsum(axis=1)
    )
    medians = (2 * cum_counts < cum_counts[:, -1:]).sum(axis=1).tolist()
    words = [row["word"] for row in top_words]
    counts = [row["n"] for row in top_words]
    return LanguageReference(lang, medians, words, [*counts, total - sum(counts)])


def _find_nearest_reference(
    profile: _TextProfile,
    shared_refs: Sequence[LanguageReference],
    limits: QualityThresholds,
    has_reference: pa.Array,
    joined_stats: pa.Array,
) -> tuple:
    """Return a within-limits flag, language and both distances for each text's nearest reference.

    Each text is compared with `shared_refs` and with its own reference in `joined_stats`, if any.
    Where `has_reference` is false, the text always passes the distance check.
    """
    n_texts = len(profile.failed)
    joined_refs = joined_stats.dictionary_encode()
    references = [
        *shared_refs,
        *map(_parse_reference, joined_refs.dictionary.to_pylist()),
    ]
    if not references:
        return np.ones(n_texts, bool), *[[None] * n_texts] * 3
    divergence = np.empty((len(references), 2, n_texts))
    max_divergence = np.empty_like(divergence)
    for ref_idx, reference in enumerate(references):
        word_counts = profile.word_counts(reference.common_words)
        checks = (
            (profile.class_counts, reference.class_counts, limits.max_char_distance),
            (word_counts, reference.word_counts, limits.max_word_distance),
        )
        for check_idx, (counts, expected, limit) in enumerate(checks):
            # Expected divergence of n samples from the reference (chi-squared approximation).
            noise = (len(expected) - 1) / (
                8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
            )
            divergence[ref_idx, check_idx] = jensen_shannon_divergence(counts, expected)
            max_divergence[ref_idx, check_idx] = limit**2 + noise
    divergence_ratio = (divergence / max_divergence).max(axis=1)
    is_other_lang = (
        np.arange(len(joined_refs.dictionary))[:, None]
        != joined_refs.indices.fill_null(-1).to_numpy()
    )
    divergence_ratio[len(shared_refs) :][is_other_lang] = np.inf
    nearest = divergence_ratio.argmin(axis=0)
    distances = np.sqrt(divergence[nearest, :, np.arange(n_texts)])
    langs = np.array([reference.lang for reference in references], object)[nearest]
    has_no_words = profile.words.counts == 0
    results = (pa.array(column, mask=has_no_words) for column in (langs, *distances.T))
    return (divergence_ratio.min(axis=0) <= 1) | ~has_reference.to_numpy(
        zero_copy_only=False
    ), *results
