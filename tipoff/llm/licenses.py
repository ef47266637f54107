"""Detect the license of every file in a directory tree, using only DataFrame functions.

Notices and license files are matched to templates by the cosine similarity of their TF-IDF vectors.
The vectors are sparse, with one row per term, and dot products are computed with a join. A file
without its own notice inherits the license of the nearest ancestor directory with a license file.

Texts are scanned once, keeping only license files and candidate notice passages. Passages are
scored separately, so the surrounding text cannot dilute their similarity. Each distinct notice is
scored once, and each distinct directory is resolved once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tipoff.core.relational import aggregate, allow_skew_join, union_all
from tipoff.core.workspace import Workspace
from tipoff.llm.columns import map_lookup
from tipoff.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_TITLES,
    PROPRIETARY,
    load_full_license_texts,
)

# The SPDX value for a license that could not be determined.
UNKNOWN = "NOASSERTION"

# License file names contain one of these words. Unless the word is uppercase, a lowercase extension
# that is neither a text format nor a license name marks the file as source code.
_LICENSE_NAME = "LICEN[CS]E|COPYING|UNLICENSE"
_TEXT_ENDING = "txt|text|md|markdown|rst|adoc|lib|lesser|[al]?gpl|mit|bsd|apache|mpl"

# Patterns for a lowercase SPDX tag, its license expression and the tokens in that expression.
_TAG_START = "spdx-license-identifier:"
_IDENTIFIER = r"[a-z0-9](?:[-\w.]*\w)?\+?"
_TAG = rf"{_TAG_START}([( \t]*{_IDENTIFIER}[) ]*(?:(?:and|or|with)[( ]+{_IDENTIFIER}[) ]*)*+)"
_TAG_DETAILS = rf" with +{_IDENTIFIER}|-only\b|-or-later\b|\+"
_OPERATORS = {"and": "AND", "or": "OR", "(": "(", ")": ")"}

# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 20_000_000

# Lowercase keywords that identify the sentences of a license notice.
_GRANT = (
    "licen[cs]|warrant|permission|redistribut|merchantab|liab(?<!reliab)(le|ility)|endorse"
    "|public domain|unencumbered|free software|creative commons|mozilla public"
)
_VERSION = r"version \d|^\W*\d\.\d?\W*$"
_RESERVATION = "all rights reserved"
_SENTENCE_END = r"[\r\n]+|(?<=[a-z]{2}[.!?]) +"
_WORD = r"[\p{L}\p{N}]+(?:\.\d+)?"

# Clauses are split at the end of a line, sentence or comment.
_CLAUSE_END = r"[\r\n|]+|[.!?] +|\*/|-->"

# Minimum fraction of a clause's bigrams that must occur in the templates for it to be a candidate.
_FAMILIAR_SHARE = 0.25

# Maximum number of clauses that a line-wrapped, single-sentence notice may span.
_WRAPPED_CLAUSES = 3

# Stricter similarity threshold for cases where a loose match would cause false positives.
_CLOSE_MATCH = 0.8

# Templates of up to this many characters can match prose by chance, so they require a declaration:
# a line that starts with a grant (optionally after a copyright or "this file is"), or that contains
# only a license name.
_BRIEF_TEMPLATE = 200
_GRANTING = (
    "released|licen[cs]ed|distributed|published|provided|available|dedicated|governed"
)
_SPEAKS_OF_ITSELF = (
    r"(this|these)(\W+(?!which|that)\w+){0,3}?\W+(is|are)\W+(\w+ly\W+|dual\W+)?"
)
_NAME_ONLY = r"((?!(is|are|was|not|no|uses?|has)\b)\w++[^\w\n]*+){1,6}$"
_DECLARATION = (
    rf"(?m)^\W*+((copyright\b.*|c\W.*|(use of )?{_SPEAKS_OF_ITSELF})?"
    rf"({_GRANTING}|free|licen[cs]e|{_RESERVATION})\b|{_NAME_ONLY})"
)


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates and SPDX tags as `license`, `text` and `min_similarity`.

    Full license texts all resemble each other, so they use a stricter similarity threshold.
    """
    notices = [
        (name, text, None)
        for name, texts in LICENSE_TEMPLATES.items()
        for text in [f"SPDX-License-Identifier: {name}", *texts]
    ]
    notices += [(name, title, None) for name, title in LICENSE_TITLES.items()]
    notices += [
        (name, text, _CLOSE_MATCH) for name, text in load_full_license_texts().items()
    ]
    rows = [
        struct(lit(name), lit(text), lit(threshold))
        for name, text, threshold in notices
    ]
    templates = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return templates.toDF("license", "text", "min_similarity")


def _is_license_file(path: Column) -> Column:
    name = substring_index(path, "/", -1)
    pattern = rf"(\A|[-_.])({_LICENSE_NAME})(\z|[-_.\d]|v\d)"
    is_code = name.rlike(rf"\.(?!({_TEXT_ENDING})\z)[a-z][a-z\d+]*\z")
    is_uppercase = name.rlike(rf"\A({_LICENSE_NAME})\.")
    return coalesce(
        name.rlike(f"(?i){pattern}") & (is_uppercase | ~is_code), lit(False)
    )


def _parse_spdx_tags(lowered: Column, licenses: list[str]) -> Column:
    """Combine a text's SPDX tags into one expression, mapping unlisted licenses to `UNKNOWN`."""
    canonical = {name.lower(): name for name in licenses} | _OPERATORS

    def normalize(expression: Column) -> Column:
        stripped = regexp_replace(expression, _TAG_DETAILS, "")
        tokens = regexp_extract_all(stripped, lit(f"{_IDENTIFIER}|[()]"), 0)
        mapped = transform(
            tokens, lambda t: coalesce(map_lookup(t, canonical), lit(UNKNOWN))
        )
        return regexp_replace(array_join(mapped, " "), r"(?<=\() | (?=\))", "")

    tags = array_distinct(transform(regexp_extract_all(lowered, lit(_TAG)), normalize))
    parenthesized = transform(
        tags, lambda tag: regexp_replace(tag, r"\A.* OR .*\z", "($0)")
    )
    combined = array_join(when(size(tags) > 1, parenthesized).otherwise(tags), " AND ")
    return when(lowered.contains(_TAG_START), nullif(combined, lit("")))


def _extract_notice(lowered: Column) -> Column:
    """Extract the licensing sentences from anywhere in a text, or return null if there are none."""
    pattern = f"{_GRANT}|{_VERSION}"
    sentences = F.filter(
        split(lowered, _SENTENCE_END), lambda sentence: sentence.rlike(pattern)
    )
    return when(lowered.rlike(_GRANT), array_join(sentences, "\n"))


def _words(lowered: Column) -> Column:
    normalized = replace(lowered, lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(_WORD), 0)


def _matching_clause_runs(clauses: str, vectors: DataFrame) -> Column:
    """Return runs of consecutive `clauses` that resemble the templates, with one line per clause.

    Each clause is an array of words. Single-word clauses are matched on their unigram.
    """
    terms = sorted(row.term for row in vectors.select("term").distinct().collect())
    # Terms contain no quotes. One SQL IN list is much faster to build than a Column per term.
    vocabulary = "', '".join(terms)
    n_bigrams = "greatest(size(c) - 1, 1)"
    bigrams = (
        f"transform(sequence(1, {n_bigrams}), n -> concat_ws(' ', c[n - 1], get(c, n)))"
    )
    n_matched = f"size(filter({bigrams}, pair -> pair IN ('{vocabulary}')))"
    is_candidate = f"{n_matched} >= {_FAMILIAR_SHARE}D * {n_bigrams}"
    lines = expr(
        f"transform({clauses}, c -> IF({is_candidate}, array_join(c, ' '), ''))"
    )
    runs = split(btrim(array_join(lines, "\n"), lit("\n")), r"\n\n+")
    return array_distinct(array_remove(runs, ""))


def _sliding_line_windows(lines: Column) -> Column:
    """Return sliding windows over `lines`, to isolate a short notice from the surrounding text."""

    def windows_at(_: Column, start: Column) -> Column:
        window = [get(lines, start + n) for n in range(_WRAPPED_CLAUSES)]
        return array(
            *(concat_ws("\n", *window[: n + 1]) for n in range(_WRAPPED_CLAUSES))
        )

    return flatten(transform(lines, windows_at))


def _with_notices(files: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace the lowercase `text` with `notices`, an array of (`notice`, `must_be_close`) structs.

    A close match is required for passages without licensing keywords, such as a bare "version 2.0",
    and for all passages of a license file, since licenses mention each other.
    """
    text = col("text")
    is_license_file = col("is_license_file")
    clauses = F.filter(
        transform(split(text, _CLAUSE_END), _words), lambda c: size(c) > 0
    )
    segmented = files.withColumns(
        {"gathered": _extract_notice(text), "clauses": clauses}
    )
    segmented = segmented.withColumn("runs", _matching_clause_runs("clauses", vectors))

    notice_clauses = split(coalesce("gathered", lit("")), _CLAUSE_END)
    passages = concat(
        "runs",
        flatten(
            transform(
                transform("runs", lambda run: split(run, "\n")), _sliding_line_windows
            )
        ),
        F.filter(notice_clauses, lambda clause: clause.rlike(_GRANT)),
        array(when(text.contains(_RESERVATION), _RESERVATION)),
    )
    # "All rights reserved" does not make a license file with unrecognized terms proprietary.
    has_license_terms = is_license_file & col("gathered").isNotNull()
    passages = F.filter(
        passages,
        lambda p: ~(
            has_license_terms & p.contains("rights reserved") & ~p.rlike(_GRANT)
        ),
    )
    full_text = when(has_license_terms, replace(text, lit(_RESERVATION))).when(
        is_license_file, text
    )
    file_level_texts = array("gathered", full_text)

    def to_notice_structs(
        texts: Column, must_be_close: Callable[[Column], Column]
    ) -> Column:
        return transform(
            array_distinct(array_compact(texts)),
            lambda x: struct(
                x.alias("notice"), must_be_close(x).alias("must_be_close")
            ),
        )

    notices = concat(
        to_notice_structs(file_level_texts, lambda _: lit(False)),
        to_notice_structs(
            passages, lambda passage: is_license_file | ~passage.rlike(_GRANT)
        ),
    )
    return segmented.select(*files.drop("text").columns, notices.alias("notices"))


def _term_frequencies(notices: DataFrame, *key: str) -> DataFrame:
    """Return the unigrams and bigrams of each lowercase `notice` with log-scaled frequency `tf`."""
    bigrams = "transform(words, (word, n) -> word || ' ' || get(words, n + 1))"
    terms = notices.select(*key, _words(col("notice")).alias("words")).selectExpr(
        *key, f"explode(concat(words, {bigrams})) AS term"
    )
    return aggregate(
        terms.where("term IS NOT NULL"), terms.columns, "1 + ln(count(1)) AS tf"
    )


def _build_template_vectors(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Build a unit TF-IDF vector per `template`, with `license`, `weight` and `idf` per `term`.

    Each text yields two templates, the full text and its licensing sentences, which share the same
    similarity threshold (`least`) and `is_brief`. IDF is computed over the licenses, so that a
    file's result never depends on other files.
    """
    override = (
        col("min_similarity") if "min_similarity" in templates.columns else lit(None)
    )
    threshold = coalesce(override, lit(min_similarity)).alias("least")
    normalized = (
        templates.select("license", threshold, lower("text").alias("notice"))
        .dropna()
        .distinct()
    )
    variants = array_compact(array("notice", _extract_notice(col("notice"))))
    is_brief = (length("notice") <= _BRIEF_TEMPLATE).alias("is_brief")
    keyed = normalized.select(
        "license", "least", is_brief, explode(variants).alias("notice")
    ).distinct()
    keyed = keyed.withColumn("template", xxhash64(*keyed.columns))
    key = ["license", "template", "least", "is_brief"]
    terms = _term_frequencies(keyed, *key)
    n_licenses = normalized.select("license").distinct().count()
    # Scaled so that an out-of-vocabulary term has an IDF of 1.
    idf = f"(1 + ln({n_licenses + 1} / (count(DISTINCT license) + 1))) / (1 + ln({n_licenses + 1}))"
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    weighted = terms.join(aggregate(terms, ["term"], f"{idf} AS idf"), "term")
    return weighted.select(*key, "term", "idf", (weight / norm).alias("weight"))


def _match_templates(notices: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the best template's `license`, `is_brief` and `similarity` for each `notice_key`.

    The templates are broadcast to avoid shuffling the notice terms.
    """
    terms = _term_frequencies(notices, "notice_key")
    key = ["notice_key"]
    weighted = terms.join(
        broadcast(vectors.select("term", "idf").distinct()), "term", "left"
    )
    norms = aggregate(weighted, key, "sqrt(sum(pow(tf * nvl(idf, 1), 2))) AS length")
    dot_products = aggregate(
        terms.join(broadcast(vectors), "term"),
        [*key, "license", "template", "least", "is_brief"],
        "sum(tf * idf * weight) AS product",
    )
    scores = dot_products.join(norms, key).selectExpr(
        "*", "round(product / length, 6) AS cosine"
    )
    best_match = "min(struct(-cosine, license, is_brief, cosine AS similarity)) AS best"
    matches = aggregate(scores.where("cosine >= least"), key, best_match)
    return matches.select(*key, "best.license", "best.is_brief", "best.similarity")


def _detect_licenses(files: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the `license` and `similarity` of the best declaration for each `notices_key`.

    Many open-source licenses also start with "all rights reserved", so proprietary ranks last.
    Licenses that are matched but not declared are returned in `mentions`.
    """
    notices = files.select("notices_key", "is_license_file", inline("notices"))
    notices = notices.withColumn("notice_key", unhex(md5("notice")))
    distinct_notices = notices.select("notice_key", "notice").dropDuplicates(
        ["notice_key"]
    )
    matches = (
        notices.withColumn("declares", col("notice").rlike(_DECLARATION))
        .drop("notice")
        .join(
            allow_skew_join(_match_templates(distinct_notices, vectors)), "notice_key"
        )
        .where(f"NOT must_be_close OR similarity >= {_CLOSE_MATCH}")
    )
    is_declaration = "(declares OR is_license_file OR NOT is_brief OR similarity = 1)"
    sort_key = f"struct(license = '{PROPRIETARY}', -similarity, license)"
    return aggregate(
        matches,
        ["notices_key"],
        f"min_by(struct(license, similarity), {sort_key}) FILTER (WHERE {is_declaration}) AS best",
        f"sort_array(collect_set(license) FILTER (WHERE NOT {is_declaration})) AS mentions",
    ).select("notices_key", "best.*", "mentions")


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the nearest license file's match as `inherited` for each `directory` that has one."""
    license_match = "struct(license, similarity, path AS license_path)"
    directory_licenses = aggregate(
        license_files.withColumnRenamed("directory", "ancestor"),
        ["ancestor"],
        f"min_by({license_match}, struct(-nvl(similarity, 0), path, license)) AS finding",
    )
    ancestors = (
        files.where("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(1, regexp_count(directory, '/') + 1)) AS depth"
        )
        .withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    )
    candidates = ancestors.join(allow_skew_join(directory_licenses), "ancestor")
    return aggregate(candidates, ["directory"], "max_by(finding, depth) AS inherited")


def _collect_license_names(templates: DataFrame) -> list[str]:
    n_characters = templates.agg(
        F.sum(length(concat_ws("", "license", "text")))
    ).first()[0]
    if (n_characters or 0) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    return [
        name for [name] in templates.select("license").dropna().distinct().collect()
    ]


def _preprocess_files(files: DataFrame, licenses: list[str]) -> DataFrame:
    """Return each file with its `directory`, parsed SPDX tags and remaining lowercase `text`."""
    # Each path segment is prefixed with a slash, so the root directory is the empty string.
    absolute_path = regexp_replace(concat(lit("/"), "path"), r"(/\.?)+/", "/")
    lowered = files.select(
        "doc_id", "path", lower(coalesce("text", lit(""))).alias("text")
    )
    text = col("text")
    untagged = when(
        text.contains(_TAG_START), regexp_replace(text, _TAG, "")
    ).otherwise(text)
    # Rejoin wrapped lines so that a grant stays with its subject or negation.
    unwrapped = regexp_replace(
        untagged, rf" (is|are|was|not) *\r?\n\W*+(?={_GRANTING})", " $1 "
    )
    return lowered.select(
        "doc_id",
        "path",
        regexp_replace(absolute_path, r"/[^/]*\z", "").alias("directory"),
        _is_license_file(col("path")).alias("is_license_file"),
        _parse_spdx_tags(text, licenses).alias("tagged"),
        unwrapped.alias("text"),
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.4
) -> DataFrame:
    """Detect the license of each file.

    Returns `doc_id`, `path`, `origin`, `license`, `similarity`, `license_path` and `mentions`.
    `origin` is `header` for a notice anywhere in the file's own `text`, regardless of length,
    `license_file` for a file named like LICENSE or COPYING, whose full text is also compared, and
    otherwise `inherited`. It and the next three columns are null if no license applies. SPDX tags
    take precedence and report every license they name, as in `MIT AND GPL-3.0`; a license without
    a template becomes `NOASSERTION`. For other notices, the best match is used. A sentence that
    negates a license, or refers to another work's license, only adds it to `mentions`.

    `templates` has `license`, `text` and an optional `min_similarity`, which overrides the argument
    when non-null. A license file with no matching template or a null text yields `NOASSERTION` and
    still overrides those in ancestor directories. Ties are broken by license name for templates,
    and by path for license files in the same directory. Rows with a null path inherit nothing.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows. The
    result is persisted to the shared directory.
    """
    spark = files.sparkSession
    templates = load_standard_templates(spark) if templates is None else templates
    preprocessed = _preprocess_files(files, _collect_license_names(templates))
    with Workspace(spark) as workspace:
        vectors = workspace.store(_build_template_vectors(templates, min_similarity))
        digest = unhex(md5(to_json(struct("is_license_file", "notices"))))
        key = when(expr("size(notices) > 0 OR tagged IS NOT NULL"), digest)
        scanned = workspace.store(
            _with_notices(preprocessed, vectors).withColumn("notices_key", key)
        )
        with_notice = scanned.where("notices_key IS NOT NULL")
        file_columns = ["doc_id", "path", "directory"]
        matches = allow_skew_join(_detect_licenses(with_notice, vectors))
        classified = workspace.store(
            with_notice.join(matches, "notices_key", "left").selectExpr(
                *file_columns,
                "is_license_file",
                f"coalesce(tagged, license, IF(is_license_file, '{UNKNOWN}', NULL)) AS license",
                f"nvl2(tagged, IF(tagged = '{UNKNOWN}', NULL, 1D), similarity) AS similarity",
                "mentions",
            )
        )

        resolved = classified.where("license IS NOT NULL").selectExpr(
            "*",
            "IF(is_license_file, 'license_file', 'header') AS origin",
            "path AS license_path",
        )
        without_notice = scanned.where("notices_key IS NULL").select(*file_columns)
        unresolved = union_all(
            [
                without_notice,
                classified.where("license IS NULL").select(*file_columns, "mentions"),
            ]
        )
        directory_licenses = allow_skew_join(
            _resolve_inherited_licenses(unresolved, classified.where("is_license_file"))
        )
        inherited = unresolved.join(directory_licenses, "directory", "left").selectExpr(
            "*", "IF(inherited IS NULL, NULL, 'inherited') AS origin", "inherited.*"
        )
        columns = ["doc_id", "path", "origin", "license", "similarity", "license_path"]
        mentions = (
            "array_except(coalesce(mentions, array()), array(license)) AS mentions"
        )
        return workspace.keep(
            union_all([resolved, inherited]).selectExpr(*columns, mentions)
        )
