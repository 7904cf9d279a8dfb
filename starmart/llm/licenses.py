"""Detect the licence that applies to each file in a directory tree.

Headers and other notices are matched against every line and paragraph of a text, and a licence file is also matched
as a whole. Each passage becomes a sparse TF-IDF vector, one row per term, and is joined with the template terms to
compute cosine similarities. A file states its own licence before those of bundled components, so its first match
takes precedence. A file without a match inherits from the licence file in its nearest ancestor directory.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from math import hypot, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    lit,
    log1p,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.errors import InvalidRequest
from starmart.llm.license_templates import TEMPLATES, Template
from starmart.operators.combine import join_null_safe, join_skewed
from starmart.sources.folders import Materializer, materialize, scratch_tables

LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"

# Matches words, and version numbers without a trailing zero, so that "2.0" equals "2".
_TERM_PATTERN = r"[a-zÀ-῿][a-z0-9À-῿]*|[1-9][0-9]*(?:\.[1-9][0-9]*)?"
# Matches a line of only whitespace and comment markers, or the start of a numbered, indented or hanging list item.
_PARAGRAPH_BREAK_PATTERN = (
    r"\n[ \t\r#*/;%!-]*+(\n|\d\. )|\n {2,}\* |\n ?[*-] (?=[^\n]*+\n {2,}+\w)"
)
_FILE_KEY = ("doc_id", "path")
_MATCH_COLUMNS = ("license", "similarity", "path", "other_licenses")

Vector = Mapping[str, float]


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _compute_idf(files: DataFrame, unseen_idf: float) -> DataFrame:
    """Compute the smoothed `idf` of every `term` in the files. `unseen_idf` is the IDF of a term found in no file."""
    file_terms = files.select(
        explode(array_distinct(_extract_terms("text"))).alias("term")
    )
    return file_terms.groupBy("term").agg(
        (unseen_idf - log1p(F.count("*"))).alias("idf")
    )


def _unit_vector(term_counts: Mapping[str, int], idf: Vector) -> dict[str, float]:
    weights = {
        term: (1 + log(count)) * idf[term] for term, count in term_counts.items()
    }
    return {term: weight / hypot(*weights.values()) for term, weight in weights.items()}


def select_prefilter_terms(
    vectors: Sequence[Vector], min_similarity: float
) -> list[str]:
    """Return terms such that every matching passage contains at least one of them.

    Each template contributes all but its lowest-weight terms, which together cannot reach `min_similarity`.
    """
    prefilter_terms = set()
    for vector in vectors:
        cumulative_norm = 0.0
        for term in sorted(vector, key=vector.get):
            cumulative_norm = hypot(cumulative_norm, vector[term])
            if cumulative_norm >= min_similarity - 1e-6:
                prefilter_terms.add(term)
    return sorted(prefilter_terms)


def _extract_candidate_passages(
    files: DataFrame, prefilter_terms: Sequence[str]
) -> DataFrame:
    """Return the `terms` of each `passage` that contains a prefilter term.

    A passage is a `paragraph` or one of its lines. The full text of a licence file is paragraph 0.
    """

    def has_prefilter_term(terms: Column) -> Column:
        return exists(terms, lambda term: term.isin(*prefilter_terms))

    candidate_files = files.where(
        has_prefilter_term(_extract_terms("text"))
    ).withColumn("text_hash", xxhash64("text"))
    full_text = array(when(col("path").rlike(LICENSE_FILE), col("text")))
    parts = posexplode(
        concat(full_text, split("text", _PARAGRAPH_BREAK_PATTERN))
    ).alias("paragraph", "part")
    paragraphs = candidate_files.select(*_FILE_KEY, "text_hash", parts)
    lines = when(col("paragraph") > 0, split("part", "\n")).otherwise(array())
    texts = array_union(array("part"), lines)
    candidates = posexplode(
        F.filter(
            transform(texts, lambda text: _extract_terms(text)), has_prefilter_term
        )
    )
    return paragraphs.select(
        *_FILE_KEY, "text_hash", "paragraph", candidates.alias("passage", "terms")
    )


def _select_primary_licenses(matches: DataFrame) -> DataFrame:
    """Take the best match per paragraph, then select each file's earliest licence as primary and list the others."""
    best_match = F.min(
        struct("lag", -col("similarity"), "license", "similarity")
    ).alias("best")
    per_paragraph = matches.groupBy(*_FILE_KEY, "paragraph").agg(best_match)
    per_license = per_paragraph.groupBy(*_FILE_KEY, "best.license").agg(
        F.min(col("paragraph") + col("best.lag")).alias("place"),
        F.max("best.similarity").alias("similarity"),
        F.min("best.lag").alias("lag"),
    )
    primary = F.min(
        struct("place", -col("similarity"), "license", "similarity", "lag")
    ).alias("first")
    zero_lag_licenses = sort_array(
        collect_set(when(col("lag") == 0, col("license")))
    ).alias("outright")
    other_licenses = array_remove("outright", col("first.license")).alias(
        "other_licenses"
    )
    per_file = per_license.groupBy(*_FILE_KEY).agg(primary, zero_lag_licenses)
    return per_file.select(
        *_FILE_KEY, "first.license", "first.similarity", "first.lag", other_licenses
    )


def match_templates(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity` and `other_licenses` for each file that matches a template.

    A match must reach `min_similarity`. Only the best match per paragraph counts, and the earliest determines the
    licence. `similarity` is the highest for that licence. Terms are weighted by their IDF over all files, so a rare
    word found in no template lowers the similarity more than a common one. Ties are broken by licence name. Only the
    template terms are collected or broadcast.
    """
    term_counts = [
        Counter(re.findall(_TERM_PATTERN, template.text.lower()))
        for template in templates
    ]
    if not term_counts or not all(term_counts) or not 0 < min_similarity <= 1:
        raise InvalidRequest(
            "a scan needs templates with words in them, and a similarity above 0 and up to 1"
        )
    vocabulary = sorted(set().union(*term_counts))
    unseen_idf = 1 + log(1 + files.count())
    corpus_idf = materializer(_compute_idf(files, unseen_idf))
    idf = dict.fromkeys(vocabulary, unseen_idf) | dict(
        corpus_idf.where(col("term").isin(vocabulary)).collect()
    )
    vectors = [_unit_vector(counts, idf) for counts in term_counts]
    posting_rows = [
        {
            "term": term,
            "template": template_id,
            "license": template.license,
            "lag": template.lag,
            "unit": unit_weight,
        }
        for template_id, template in enumerate(templates)
        for term, unit_weight in vectors[template_id].items()
    ]
    postings = broadcast(
        files.sparkSession.createDataFrame(pa.Table.from_pylist(posting_rows))
    )

    passage_key = [*_FILE_KEY, "text_hash", "paragraph", "passage"]
    passages = _extract_candidate_passages(
        files, select_prefilter_terms(vectors, min_similarity)
    ).dropDuplicates(passage_key)
    frequencies = (
        passages.select(*passage_key, explode("terms").alias("term"))
        .groupBy(*passage_key, "term")
        .count()
    )
    weight = (1 + F.log("count")) * coalesce("idf", lit(unseen_idf))
    weighted = join_skewed(frequencies, corpus_idf, ["term"]).withColumn(
        "weight", weight
    )
    with_norm = weighted.withColumn(
        "norm",
        expr(
            f"sqrt(sum(weight * weight) over (partition by {', '.join(passage_key)}))"
        ),
    )
    cosine = F.round(F.sum(expr("weight / norm * unit")), 9).alias("similarity")
    scored = (
        with_norm.join(postings, "term")
        .groupBy(*passage_key, "template", "license", "lag")
        .agg(cosine)
    )
    return _select_primary_licenses(scored.where(col("similarity") >= min_similarity))


def _directory(path_col: str) -> Column:
    """Return the path up to and including its last slash, or an empty string for a top-level file."""
    return regexp_extract(path_col, r"(?s)^.*/", 0)


def _find_inherited_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the nearest recognised licence file in or above each `directory`, as `inherited`."""
    best_match = F.min(struct("lag", -col("similarity"), *_MATCH_COLUMNS)).alias(
        "grant"
    )
    license_files = matches.where(col("path").rlike(LICENSE_FILE))
    directory_licenses = license_files.groupBy(
        _directory("path").alias("ancestor")
    ).agg(best_match)
    directories = files.select(_directory("path").alias("directory")).distinct()
    segments = directories.select(
        "directory", posexplode(split("directory", "/")).alias("depth", "name")
    )
    ancestor = expr("if(depth = 0, '', substring_index(directory, '/', depth) || '/')")
    candidates = join_skewed(
        segments.withColumn("ancestor", ancestor),
        directory_licenses,
        ["ancestor"],
        "inner",
    )
    return candidates.groupBy("directory").agg(
        max_by("grant", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return `license`, `similarity`, `origin` and `evidence_path` for each row of `doc_id`, `path` and `text`.

    `origin` is 'license_file' or 'notice' for a match in the file itself and 'inherited' otherwise. `other_licenses`
    lists further licences that the evidence file matches through a template without a `lag`. These need review: they
    can indicate bundled code or dual licensing, but also a passing mention or a similar clause. All five columns are
    null if no licence applies.

    Paths are separated by '/', and a licence file that matches no template is skipped. A file with null or empty text
    can only inherit a licence, and one with a null path never inherits. Rows with the same id and path are treated as
    one file and all get its result. Long texts are not truncated, ties are broken by licence name, other columns are
    ignored, and empty input produces empty output.
    """
    files = files.select(*_FILE_KEY, "text")
    with scratch_tables(files.sparkSession) as materialize_scratch:
        matches = materialize(
            match_templates(files, templates, min_similarity, materialize_scratch)
        )
    direct_matches = matches.select(*_FILE_KEY, struct(*_MATCH_COLUMNS).alias("own"))
    with_direct = join_null_safe(
        files.select(*_FILE_KEY, _directory("path").alias("directory")),
        direct_matches,
        _FILE_KEY,
    )
    with_inherited = join_skewed(
        with_direct.fillna({"directory": "?"}),
        _find_inherited_licenses(files, matches),
        ["directory"],
    )
    resolved = {
        name: coalesce(f"own.{name}", f"inherited.{name}") for name in _MATCH_COLUMNS
    }
    direct_origin = when(col("path").rlike(LICENSE_FILE), "license_file").otherwise(
        "notice"
    )
    origin = when(isnotnull("own"), direct_origin).when(
        isnotnull("inherited"), "inherited"
    )
    return with_inherited.select(
        *_FILE_KEY,
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["path"].alias("evidence_path"),
        resolved["other_licenses"].alias("other_licenses"),
    )
