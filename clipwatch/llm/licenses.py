"""Finding license notices in documents, with built-in functions only.

MinHash bands over overlapping windows of each text retrieve the templates that it may hold. The exact containment of
a template's shingles in the text then decides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.llm.documents import DOCUMENT_KEY, join_decisions, key_columns
from clipwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from clipwatch.operators.joins import Lookup, estimate_size_sql
from clipwatch.session import checkpoint_with_metrics
from clipwatch.sources.tables import create_small_dataframe

_WINDOW_SIZE = 8
_STRIDE = 6
_SPLIT_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)"
# As a generator, this is computed once per text. An ordinary column could be inlined into every lambda that uses it.
_WORDS_SQL = f"explode(array({_SPLIT_WORDS_SQL})) AS words"
_TEMPLATE_SCHEMA = "number INT, license STRING, template STRING, text STRING, required ARRAY<STRING>, excluded ARRAY<STRING>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return a row for each document and template that it holds: ``doc_id``, ``license``, ``template`` and so on.

    ``containment`` is ``n_shared`` over ``n_shingles``: the share of the template's distinct shingles that occur
    anywhere in the text. Words are runs of letters and digits, in lower case. A template shorter than a shingle must
    occur whole. So must each of its ``required`` phrases, and none of its ``excluded`` ones may. Every row returned
    meets these rules, and one that meets them is missed with at most ``miss_probability``.

    A null or empty text matches nothing, and nor does a template without words. Repeated rows each get their matches.
    A long text is scanned to its end, other columns are ignored, and no rows give no rows.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    numbered = ((number, *template) for number, template in enumerate(templates))
    table = create_small_dataframe(docs.sparkSession, numbered, _TEMPLATE_SCHEMA)
    phrases = [
        f"transform({name}, text -> {_padded_text_sql(_SPLIT_WORDS_SQL)}) AS {name}"
        for name in ("required", "excluded")
    ]
    worded = table.selectExpr(
        "number", "license", "template", *phrases, _WORDS_SQL
    ).filter("size(words) > 0")
    sized = worded.withColumn("width", F.least(size("words"), lit(shingle_words)))
    shingled = sized.withColumn(
        "shingles", expr(f"array_distinct({_shingles_sql('width')})")
    ).drop("words")
    known, measures = checkpoint_with_metrics(
        shingled, n_bytes=estimate_size_sql(shingled.columns), narrowest="min(width)"
    )

    n_bands = compute_band_count(min_containment, miss_probability)
    candidates = _find_candidate_templates(
        docs, known, measures["narrowest"] or shingle_words, n_bands
    )
    texts = join_decisions(docs, candidates, "inner").select(
        "row.doc_id", "row.text", "wanted"
    )
    pairs = (
        texts.selectExpr("doc_id", "wanted", _WORDS_SQL)
        .selectExpr("*", f"explode(array({_padded_text_sql('words')})) AS spaced")
        .selectExpr("doc_id", "words", "spaced", "explode(wanted) AS number")
    )
    occurs = "phrase -> contains(spaced, phrase)"
    has_phrases = f"forall(required, {occurs}) AND NOT exists(excluded, {occurs})"
    counted = (
        Lookup(known, measures["n_bytes"]).join(pairs, ["number"]).filter(has_phrases)
    )
    counted = counted.selectExpr(
        "doc_id",
        "license",
        "template",
        "size(shingles) AS n_shingles",
        f"explode(array(size(array_intersect({_shingles_sql('width')}, shingles)))) AS n_shared",
    )
    rated = counted.selectExpr("*", "n_shared / n_shingles AS containment")
    return rated.filter(col("containment") >= min_containment)


def compute_band_count(min_containment: float, miss_probability: float) -> int:
    """Return how many bands find a contained template wherever in a text its shingles lie.

    A notice may fill only one place in a window, so the similarity to look for is low, and a band is a single hash.
    At least one tile of the template has ``min_containment`` of its shingles in the text. A band collides if one of
    those is the least both in the tile and in its window. Each has a chance of at least one in the number of shingles
    in the two, and these chances add up to no less than ``per_band``.
    """
    per_band = 1 / (_WINDOW_SIZE + math.floor((1 - min_containment) * _WINDOW_SIZE))
    return math.ceil(math.log(miss_probability) / math.log1p(-per_band))


def _padded_text_sql(words: str) -> str:
    return f"' ' || array_join({words}, ' ') || ' '"


def _shingles_sql(width: str) -> str:
    first_words = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    return f"transform({first_words}, first -> concat_ws(' ', slice(words, first, {width})))"


def _find_candidate_templates(
    docs: DataFrame, known: DataFrame, width: int, n_bands: int
) -> DataFrame:
    """Return the ``KEY`` of each document with the templates ``wanted`` for it: those with which it shares a band.

    Here a shingle is known by its first ``width`` words, so that one pass also serves the shortest template.
    """

    def hash_at(words: str, first: str) -> str:
        return f"xxhash64({', '.join(f'get({words}, {first} + {place})' for place in range(width))})"

    of_text = f"transform(sequence(0, greatest(size(words) - {width}, 0)), first -> {hash_at('words', 'first')})"
    of_template = f"transform(transform(shingles, shingle -> split(shingle, ' ')), words -> {hash_at('words', '0')})"
    texts = docs.select(*key_columns(), expr(_WORDS_SQL)).select(
        *DOCUMENT_KEY, *to_aliased_columns(hashes=of_text)
    )
    tiles = _explode_bands(
        known.select("number", *to_aliased_columns(hashes=of_template)),
        _WINDOW_SIZE,
        n_bands,
    ).distinct()
    collisions = Lookup.of(tiles).join(
        _explode_bands(texts, _STRIDE, n_bands), ["band"]
    )
    return collisions.groupBy(*DOCUMENT_KEY).agg(
        *to_aliased_columns(wanted="collect_set(number)")
    )


def _explode_bands(rows: DataFrame, stride: int, n_bands: int) -> DataFrame:
    """Replace ``hashes`` by one row per window and ``band``, which is the window's least hash under the band's seed.

    The minimum is spelled out, so that windows, bands and the join after them compile into one loop.
    """
    keys = [name for name in rows.columns if name != "hashes"]
    places = range(_WINDOW_SIZE)
    firsts = f"explode(sequence(0, greatest(size(hashes) - {_WINDOW_SIZE - stride + 1}, 0), {stride})) AS first"
    members = [
        f"coalesce(get(hashes, first + {place}), hashes[first], 0L) AS hash{place}"
        for place in places
    ]
    seeds = f"explode(array({', '.join(f'xxhash64({band})' for band in range(n_bands))})) AS seed"
    least = f"least({', '.join(f'xxhash64(hash{place} ^ seed)' for place in places)}) AS band"
    return (
        rows.selectExpr("*", firsts)
        .selectExpr(*keys, *members)
        .selectExpr("*", seeds)
        .selectExpr(*keys, least)
    )
