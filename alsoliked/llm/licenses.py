"""Detect each file's license from its own text or from a license file in an enclosing folder.

Uses only built-in Spark functions. Passages that mention licensing, anywhere in a text, are matched
to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. IDF is
computed over the template licenses, so a file's result does not depend on the rest of the corpus.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.llm.documents import document_id, document_text
from alsoliked.llm.license_templates import ALL_RIGHTS_RESERVED, built_in_templates
from alsoliked.operators.groups import lookup_join, shuffle_partitions
from alsoliked.sources.scratch import materialize

# SPDX value for a license that could not be identified.
UNRECOGNIZED = "NOASSERTION"

# Patterns for license file names and for keywords that mark a licensing passage.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.+-]*|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut|permission (is|to)"
    r"|(released|distributed) under"
)
_LINE_BREAK_PATTERN = r"\R"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"

_LINE, _PARAGRAPH, _ALL_PARAGRAPHS, _WHOLE_FILE = range(4)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the applicable license for each ``doc_id, path, text`` row.

    ``templates`` are ``(license, text)`` pairs and default to the built-in set. Output columns:

    * ``license``, ``similarity``: the best match, ranked by widest passage scope, then similarity,
      then license name. "All rights reserved" is used only if nothing else matches.
    * ``origin``: ``notice`` or ``license_file`` for the row's own text, ``inherited`` for the
      license file in the nearest enclosing folder, or ``none``.
    * ``license_path``: the file that declares the license. ``licenses``: all matches in that file.

    An unmatched license file yields ``NOASSERTION`` and overrides those in ancestor folders. If a
    folder has several, the highest similarity wins. A row with a null path is classified by text
    only, and one with null or empty text by path only. Duplicate rows are each classified.
    """
    scanned = materialize(_extract_license_passages(files))
    matches = _find_best_matches(
        scanned, templates or built_in_templates(), min_similarity
    )
    unrecognized = F.when(F.col("is_license_file"), UNRECOGNIZED)
    file_licenses = materialize(
        scanned.drop("passages")
        .join(matches, "row", "left")
        .withColumn("license", F.coalesce("license", unrecognized))
    )
    finding = F.struct(
        "similarity", "license", F.col("path").alias("license_path"), "licenses"
    )
    file_licenses = file_licenses.withColumn(
        "finding", F.when(F.col("license").isNotNull(), finding)
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("finding").isNotNull(), "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = F.coalesce("finding", "inherited")
    return lookup_join(
        file_licenses, _resolve_folder_licenses(file_licenses), "folder", "left"
    ).select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["license_path"].alias("license_path"),
        F.coalesce(resolved["licenses"], F.array()).alias("licenses"),
    )


def _extract_license_passages(files: DataFrame) -> DataFrame:
    """Replace each row's text with the candidate ``passages`` that may declare a license."""

    def find_license_segments(separator: str) -> Column:
        return F.filter(
            F.split("text", separator),
            lambda part: part.rlike(_LICENSE_KEYWORD_PATTERN),
        )

    def with_scope(scope: int, parts: Column) -> Column:
        return F.transform(
            parts, lambda x: F.struct(F.lit(scope).alias("scope"), x.alias("text"))
        )

    passages = F.concat(
        with_scope(_LINE, find_license_segments(_LINE_BREAK_PATTERN)),
        with_scope(_PARAGRAPH, find_license_segments(_BLANK_LINE_PATTERN)),
        with_scope(
            _ALL_PARAGRAPHS,
            F.array(F.concat_ws("\n", find_license_segments(_BLANK_LINE_PATTERN))),
        ),
        with_scope(
            _WHOLE_FILE, F.array_repeat("text", F.col("is_license_file").cast("int"))
        ),
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    file_name = F.try_element_at(path_parts, F.lit(-1))
    return files.select(
        document_id(),
        document_text(),
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        F.coalesce(file_name.rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "path",
        "folder",
        "is_license_file",
        F.when(
            F.col("is_license_file") | F.col("text").rlike(_LICENSE_KEYWORD_PATTERN),
            passages,
        ).alias("passages"),
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in ``text`` by key."""
    text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    # Normalize "Version 2.0", "v. 2" and "v2" to "2".
    text = F.regexp_replace(text, r"\bversion\b|v\.? ?(?=\d)|(?<=\d)\.0\b", " ")
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+|\d+(\.\d+)?"), 0)
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    return (
        texts.select(*keys, words.alias("words"))
        .select(
            *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of ``term, n_licenses, postings`` with L2-normalized weights."""
    pairs = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    terms = _compute_term_frequencies(
        template_rows.selectExpr(
            "template", "pair[0] AS license", "pair[1] AS text"
        ).coalesce(1),
        "template",
        "license",
    )
    n_licenses = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * _idf(F.col("n_licenses"), templates)
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        terms.withColumn("n_licenses", n_licenses)
        .withColumn("template_weight", weight / norm)
        .groupBy("term", "n_licenses")
        .agg(
            F.collect_list(F.struct("template", "license", "template_weight")).alias(
                "postings"
            )
        )
    )


def _idf(n_licenses: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return 1 + F.log((1 + len(dict(templates))) / (1 + F.zeroifnull(n_licenses)))


def _find_best_matches(
    scanned: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``row, license, similarity, licenses`` for rows with a matching passage."""
    spark = scanned.sparkSession
    index = materialize(_build_template_index(spark, templates))
    # All downstream grouping keys include ``row``, so this is the only shuffle.
    passages = (
        scanned.select("row", F.inline("passages"))
        .repartition(shuffle_partitions(spark), "row")
        .groupBy("row", "text")
        .agg(F.max("scope").alias("scope"))
        .withColumn("passage", F.xxhash64("text"))
    )
    passage_keys = ["row", "passage", "scope"]
    terms = _compute_term_frequencies(passages, *passage_keys)
    weight = (F.col("tf") * _idf(F.col("n_licenses"), templates)).alias("weight")
    # Add a sentinel posting with the term's own weight; its sum is the passage's squared L2 norm.
    self_posting = F.expr(
        "named_struct('template', -1, 'license', '', 'template_weight', weight)"
    )
    dot_products = (
        terms.join(with_join_hint(index, index.count()), "term", "left")
        .select(
            *passage_keys, weight, F.coalesce("postings", F.array()).alias("postings")
        )
        .select(
            *passage_keys,
            "weight",
            F.inline(F.concat("postings", F.array(self_posting)))
        )
        .groupBy(*passage_keys, "template", "license")
        .agg(F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias("dot"))
    )
    is_template = F.col("template") >= 0
    best_match = F.min(
        F.when(is_template, F.struct((-F.col("dot")).alias("gap"), "license"))
    )
    norm = F.sqrt(F.max(F.when(~is_template, F.col("dot"))))
    similarity = F.round(-best_match["gap"] / norm, 6)
    matches = (
        dot_products.groupBy(*passage_keys)
        .agg(best_match["license"].alias("license"), similarity.alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    is_all_rights_reserved = F.col("license") == ALL_RIGHTS_RESERVED
    rank = F.struct(
        is_all_rights_reserved, -F.col("scope"), -F.col("similarity"), "license"
    )
    return matches.groupBy("row").agg(
        F.min_by("license", rank).alias("license"),
        F.min_by("similarity", rank).alias("similarity"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    )


def _resolve_folder_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return each folder's ``inherited`` finding from the nearest license file at or above it."""
    declared_licenses = (
        file_licenses.where("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max("finding").alias("finding"))
    )
    depth = F.explode(F.sequence(F.lit(0), F.size("folder"))).alias("depth")
    ancestors = (
        file_licenses.select("folder")
        .dropna()
        .distinct()
        .select("folder", depth)
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    nearest = F.max_by("finding", "depth").alias("inherited")
    return (
        lookup_join(ancestors, declared_licenses, "ancestor")
        .groupBy("folder")
        .agg(nearest)
    )
