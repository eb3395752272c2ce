"""License notice detection using only built-in Spark SQL functions.

Each text is split into sliding windows of four word bigrams, and each window gets a MinHash
signature. Its LSH bands are joined against those of the template windows. A match gives the
template's candidate offset in the text, and the containment of the template's three-word shingles
in that span is then computed exactly. Where verified notices overlap, the longest is kept.

Windows have a stride of two bigrams in texts and one in templates. Any four consecutive template
words therefore fall within one window on each side, and those windows have a Jaccard similarity of
at least 3/5 (1/2 for a three-word template). The number of bands is derived from the minimum such
similarity in the catalog and the caller's allowed false negative probability.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    from_json,
    inline,
    lit,
    lower,
    struct,
    xxhash64,
)

from dockhop.functions.expressions import columns, double_literal, over
from dockhop.llm.frames import Lookup
from dockhop.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate

WINDOW_PAIRS = 4
STRIDE = 2
ROWS_PER_BAND = 2

# Limits the template text whose bands are broadcast at once; larger catalogs need multiple scans.
_CHARACTERS_PER_SCAN = 100_000

# A notice with ``yields`` set is suppressed by a regular notice starting within this many words.
_SUPPRESSION_WORD_THRESHOLD = 40

# Expand compound SPDX expressions so that each license has its own tag.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_EXPANDED_TEXT = rf"regexp_replace(text, r' (?:or|and) (?<={_SPDX_TAG}[^\n]{{1,200}})', ' {_SPDX_TAG} ')"
_WORDS = rf"array_remove(split(if(contains(text, '{_SPDX_TAG}'), {_SPDX_EXPANDED_TEXT}, text), r'[^\pL\pN]+'), '')"
_BIGRAM_HASHES = (
    "transform(sequence(1, size(words) - 1), at -> hash(words[at - 1], words[at]))"
)
_SHINGLES = (
    "transform(sequence(1, size({0}) - 2), at -> array_join(slice({0}, at, 3), ' '))"
)
_REQUIRED_PHRASES = r"""transform(regexp_extract_all(lower(text), r'\[[^\]]+\]', 0),
    phrase -> regexp_replace(phrase, r'[^\pL\pN]+', ' '))"""


def min_bands_required(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that keep the miss rate within bounds at this similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Tokenize texts and keep those with 3+ words. The explode stops the filter re-tokenizing."""
    lowercased = texts.withColumn("text", lower("text"))
    tokenized = lowercased.selectExpr("*", f"explode(array({_WORDS})) AS words")
    return tokenized.drop("text").filter("size(words) >= 3")


def _compute_window_bands(
    tokenized: DataFrame, id_col: str, stride: int, bands: int
) -> DataFrame:
    """Return ``id_col``, ``start``, bigram hashes and the ``band`` key for each window and band."""
    last_start = f"greatest(size(pairs) - {WINDOW_PAIRS - stride + 1}, 0)"
    bigram_cols = [
        f"pairs[least(start + {i}, size(pairs) - 1)] AS p{i}"
        for i in range(WINDOW_PAIRS)
    ]

    def build_minhash_expr(row: int) -> str:
        hashes = (
            f"hash(number * {ROWS_PER_BAND} + {row}, p{i})" for i in range(WINDOW_PAIRS)
        )
        return f"least({', '.join(hashes)})"

    minhashes = ", ".join(map(build_minhash_expr, range(ROWS_PER_BAND)))
    return (
        tokenized.selectExpr(id_col, f"{_BIGRAM_HASHES} AS pairs")
        .selectExpr(
            id_col, "pairs", f"explode(sequence(0, {last_start}, {stride})) AS start"
        )
        .selectExpr(id_col, "start", *bigram_cols)
        .selectExpr("*", f"explode(sequence(0, {bands - 1})) AS number")
        .selectExpr("* EXCEPT (number)", f"xxhash64(number, {minhashes}) AS band")
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[dict]
) -> DataFrame:
    schema = (
        "array<struct<template: int, license: string, text: string, yields: boolean>>"
    )
    template_df = spark.range(1).select(
        inline(from_json(lit(json.dumps(templates)), schema))
    )
    return _with_words(template_df.withColumn("phrases", expr(_REQUIRED_PHRASES)))


def _min_window_similarity(catalog: DataFrame, expected_count: int) -> float:
    """Return the minimum Jaccard similarity of two windows sharing a run of template bigrams."""
    run_length = f"least(size(pairs), {WINDOW_PAIRS - STRIDE + 1})"
    shared_count = f"size(array_distinct(slice(pairs, start, {run_length})))"
    unshared_count = (
        f"{WINDOW_PAIRS} + least(size(pairs), {WINDOW_PAIRS}) - 2 * {run_length}"
    )
    similarity, valid_count = (
        catalog.selectExpr(f"{_BIGRAM_HASHES} AS pairs")
        .selectExpr(
            "pairs", f"explode(sequence(1, size(pairs) - {run_length} + 1)) AS start"
        )
        .selectExpr(
            f"min({shared_count} / ({shared_count} + {unshared_count}))",
            "count_if(start = 1)",
        )
        .first()
    )
    if valid_count < max(expected_count, 1):
        raise ValueError("there must be templates, and each needs at least three words")
    return similarity


def _find_candidates(texts: DataFrame, catalog: DataFrame, bands: int) -> Lookup:
    """Return each text's candidate templates and the word offsets at which they would start.

    Windows that collide on a single bigram share no shingle, so they produce no candidate.
    """
    template_bands = _compute_window_bands(
        catalog, "template", 1, bands
    ).withColumnsRenamed(
        {"start": "own_start"} | {f"p{i}": f"q{i}" for i in range(WINDOW_PAIRS)}
    )
    offset_exprs = ", ".join(
        f"if(p{i} = q{j} AND p{i + 1} = q{j + 1}, start + {i} - own_start - {j}, NULL)"
        for i, j in product(range(WINDOW_PAIRS - 1), repeat=2)
    )
    return Lookup.of(
        _compute_window_bands(_with_words(texts), "key", STRIDE, bands)
        .join(broadcast(template_bands), "band")
        .filter(f"coalesce({offset_exprs}) IS NOT NULL")
        .selectExpr("key", "template", f"explode(array({offset_exprs})) AS first")
        .filter("first IS NOT NULL")
        .groupBy("key")
        .agg(collect_set(struct("template", "first")).alias("found"))
        .selectExpr("key", "found.template", "found.first")
    )


def _match_notices(
    texts: DataFrame, templates: Sequence[dict], least: float, miss_probability: float
):
    """Return text spans with a template's required phrases and shingle containment >= ``least``.

    Spans are padded to allow as many inserted words as the threshold allows missing shingles.
    """
    catalog = _build_template_catalog(texts.sparkSession, templates)
    bands = min_bands_required(
        _min_window_similarity(catalog, len(templates)), miss_probability
    )
    template_shingles = catalog.selectExpr(
        "* EXCEPT (words)",
        f"array_distinct({_SHINGLES.format('words')}) AS wanted",
        "size(words) AS length",
        f"int(size(words) * {double_literal(1 - least)}) AS room",
    )
    span_start = "greatest(first - room, 0)"
    span = f"slice(words, {span_start} + 1, greatest(first + length + room - {span_start}, 0))"
    has_phrases = (
        "forall(phrases, phrase -> contains(concat_ws(' ', '', span, ''), phrase))"
    )
    containment = (
        f"size(array_intersect({_SHINGLES.format('span')}, wanted)) / size(wanted)"
    )
    return (
        _with_words(_find_candidates(texts, catalog, bands).joined_to(texts, ["key"]))
        .selectExpr("key", "doc_id", "words", "inline(arrays_zip(template, first))")
        .join(broadcast(template_shingles), "template")
        .selectExpr("* EXCEPT (words)", f"explode(array({span})) AS span")
        .withColumn(
            "containment",
            expr(f"if(size(span) >= 3 AND {has_phrases}, {containment}, 0D)"),
        )
        .filter(col("containment") >= least)
        .drop("span", "wanted", "phrases", "room")
    )


def _resolve_overlapping_notices(notices: DataFrame) -> DataFrame:
    """Drop notices that are suppressed, have no license, or have their midpoint in a longer one."""
    word_positions = f"explode(sequence(first - {_SUPPRESSION_WORD_THRESHOLD}, first + length - 1)) AS word"
    word_window = over(["key", "word"])
    overlap_cols = columns(
        longest=f"max(if(word >= first, length, 0)) {word_window}",
        granted=f"bool_or(NOT yields) {word_window}",
    )
    exploded = notices.selectExpr("*", word_positions).withColumns(overlap_cols)
    midpoints = exploded.filter("word = first + length div 2")
    return midpoints.filter(
        "length = longest AND license IS NOT NULL AND NOT (yields AND granted)"
    )


def _batch_templates(templates: Sequence[LicenseTemplate]) -> Iterator[list[dict]]:
    batch, char_count = [], 0
    for template_idx, template in enumerate(templates):
        if len(template.text) > _CHARACTERS_PER_SCAN:
            raise ValueError(
                f"a template may have {_CHARACTERS_PER_SCAN} characters at most"
            )
        if char_count + len(template.text) > _CHARACTERS_PER_SCAN:
            yield batch
            batch, char_count = [], 0
        batch.append({"template": template_idx, **asdict(template)})
        char_count += len(template.text)
    yield batch


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.85,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` detected anywhere in the document's ``text``.

    ``containment`` is the fraction of a template's shingles found in a single span of the text, and
    is at least ``min_containment``. ``template`` is the index of the license's best-matching
    template (lowest index on ties). The span must also contain the template's bracketed phrases,
    which distinguish it from similar templates. A notice nested in a longer one is ignored, so
    version 2.1 does not also match version 2. Matching ignores case, punctuation and line breaks.

    If a text contains four consecutive words of a template (or all of a three-word template), LSH
    misses that candidate with probability at most ``miss_probability``. Each additional shared
    passage is another chance to retrieve it.

    Null or empty texts, texts without a notice and empty input produce no rows. Rows with the same
    ``doc_id``, including null, are scanned separately and their results are merged. Other columns
    are ignored.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment must lie in (0, 1] and miss_probability in (0, 1)"
        )
    texts = documents.selectExpr("doc_id", "string(text) AS text")
    texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    match_dfs = (
        _match_notices(texts, batch, min_containment, miss_probability)
        for batch in _batch_templates(templates)
    )
    best_match = F.max(
        struct("containment", (-col("template")).alias("earliness"))
    ).alias("best")
    license_df = (
        _resolve_overlapping_notices(reduce(DataFrame.union, match_dfs))
        .groupBy("doc_id", "license")
        .agg(best_match)
    )
    return license_df.selectExpr(
        "doc_id", "license", "best.containment", "-best.earliness AS template"
    )
