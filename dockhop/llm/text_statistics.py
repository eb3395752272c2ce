"""Document-level text quality features for any whitespace-delimited language."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dockhop.llm import batches

# One regex per word category; each feature measures the fraction of a text's words that match.
_WORD_PATTERNS = {
    "plain_words": r"^[\pL\pM]+[.,]?$",
    "sentence_ends": r"[\pL\pM\pN][.!?]$",
    "short_words": r"^[\pL\pM]{1,3}[.,]?$",
    "shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "bare_symbols": r"^[^\pL\pN]+$",
    "symbol_tails": r"[^\pL\pM\pN.,]{2}$",
}
STATISTICS = (
    "words",
    "word_length",
    "variety",
    "top_word",
    "stutter",
    "symbols",
    *_WORD_PATTERNS,
)


def _word_counts(word_ids: np.ndarray, offsets: np.ndarray, vocab_size: int):
    """Return each text's distinct word count and the count of its most frequent word."""
    keys, counts = np.unique(
        batches.offsets_to_row_indices(offsets) * vocab_size + word_ids,
        return_counts=True,
    )
    row_indices = keys // max(vocab_size, 1)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, row_indices, counts)
    return np.bincount(row_indices, minlength=len(max_counts)), max_counts


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, transformed to be roughly normally distributed.

    Counts and lengths are log-transformed; proportions use the arcsine square root transform.
    """
    vocabulary, word_ids, offsets = batches.split_words(texts)
    num_words = np.diff(offsets)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return batches.row_sums(
            word_values.to_numpy(zero_copy_only=False)[word_ids], offsets
        )

    def arcsine_ratio(
        numerator: np.ndarray, denominator: np.ndarray = num_words
    ) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    is_repeat = ~batches.run_start_mask(word_ids)
    is_repeat[offsets[:-1][num_words > 0]] = False
    num_distinct, max_counts = _word_counts(word_ids, offsets, len(vocabulary))
    num_chars = sum_per_text(pc.utf8_length(vocabulary))
    num_symbols = sum_per_text(pc.count_substring_regex(vocabulary, r"[^\pL\pM\pN.,]"))
    match_counts = (
        sum_per_text(pc.match_substring_regex(vocabulary, regex))
        for regex in _WORD_PATTERNS.values()
    )
    return np.column_stack(
        [
            np.log1p(num_words),
            np.log1p(num_chars / np.maximum(num_words, 1)),
            np.log(num_distinct + 2) / np.log(num_words + 2),
            arcsine_ratio(np.maximum(max_counts - 1, 0)),
            arcsine_ratio(batches.row_sums(is_repeat, offsets)),
            arcsine_ratio(num_symbols, num_chars),
            *map(arcsine_ratio, match_counts),
        ]
    )


def text_statistics(text: Column) -> Column:
    """Return a text's ``STATISTICS`` as an array of finite doubles. Null is treated as empty."""

    @arrow_udf("array<double>")
    def statistics(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.iter_bounded_slices(text_batches):
            offsets = np.arange(len(texts) + 1) * len(STATISTICS)
            yield batches.to_lists(compute_statistics(texts).ravel(), offsets)

    return statistics(text.cast("string"))
