"""PII detection by bootstrapping from the contexts of known entities, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are detected by format and serve as seeds. Any other
identifier-like token is a candidate. Patterns are the context words around seeds and candidates, and their shapes,
such as '+9 (999) 999-9999'. Patterns and instances form a bipartite graph. A pattern is trusted if most of its
instances are; confidence then propagates to its other instances, and from them to more patterns in the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stewardlake.llm.runtime import (
    save,
    save_and_clean_up,
    sanitize_text,
    unique_column_name,
)
from stewardlake.llm.spans import (
    find_all_matches,
    let,
    mask_spans,
    replace_spans,
    exclusive_scan,
)
from stewardlake.operators.salting import hot_keys, salted_join

LEARNED_KIND = "identifier"
# An identifier that directly follows one of these keywords is also a seed.
CONTEXT_KEYWORDS = ("account", "iban", "passport", "password", "secret", "ssn", "token")

_DIALLING_CODES = r"(?:\+(?:[0-9]{1,3} ?(?=\())?)?(?:\([0-9]{2,4}\) ?)?"
# A space joins two digit groups, unless either is long enough to be a standalone number.
_SEPARATOR_PATTERN = r"(?:[_./-]|(?<=[0-9])(?<![0-9]{9}) (?=[0-9])(?![0-9]{9}))"
_JWT_PATTERN = r"(?<![_-])eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++"
# Alphanumeric groups with at least five digits in total. The lookahead for widely spaced digits runs only from the
# first group, which avoids quadratic time on long runs.
_IDENTIFIER_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{_JWT_PATTERN}|{_DIALLING_CODES}"
    r"(?=(?:[A-Za-z_./-]{0,16}+[0-9](?: (?=[0-9]))?){5}"
    r"|(?<![A-Za-z0-9][_./-])(?:[A-Za-z]*+(?:[_./-][A-Za-z]++)*+[_./-]?[0-9]){5})"
    rf"[A-Za-z0-9]++(?:{_SEPARATOR_PATTERN}[A-Za-z0-9]++)*+)"
)
_DATE_PATTERN = r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})$"
_AMOUNT_PATTERN = r"^\+?[0-9]+\.[0-9]+$"
# Masks seeds during the candidate search. As a non-ASCII letter, it counts as context but is never part of a candidate.
_MASK_CHAR = "ø"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"


class PiiType(NamedTuple):
    """A PII type, defined by a prefilter substring (`sign`), a regex and a validator for its matches."""

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds do not change what matches; they avoid quadratic time on long runs.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiType(
        "ip",
        ".",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    PiiType("card", "", r"[0-9](?:[ -]?[0-9]){11,}+", _is_valid_card_number),
    PiiType(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's score is the total confidence of its distinct instances divided by their count plus one. It is trusted
    if it scores at least `min_score` and has at least `min_support` known instances. Seeds have confidence 1; other
    instances take the score of their best trusted pattern. Learning continues until no new instances are found, unless
    limited by `iterations`.
    """

    iterations: int | None = None
    min_score: float = 0.7
    min_support: int = 3
    cue_words: tuple[str, ...] = CONTEXT_KEYWORDS


class BootstrapResult(NamedTuple):
    """Trusted patterns as (pattern, score) rows, and seed and learned instances as (instance, confidence) rows."""

    patterns: DataFrame
    instances: DataFrame


def find_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `spans`: (kind, start, end) structs with code point offsets, sorted by start and then `PII_TYPES` order.

    Spans of different `PII_TYPES` may overlap; a learned 'identifier' never overlaps another span and is flagged at
    every occurrence. Null or empty text has no spans. Duplicate rows all get spans but add no evidence, since each
    instance counts once. Keys only distribute the work and may be null or duplicated. Only rows with a candidate are
    shuffled.
    """
    content = sanitize_text(text)
    temp_col = unique_column_name(documents, "found")
    join_key = struct(
        xxhash64(key, content).alias("hash"), octet_length(content).alias("size")
    )

    def find_learned_spans() -> DataFrame:
        mentions = save(
            extract_mentions(
                documents.select(join_key.alias("document"), content.alias("text"))
            )
        )
        known_instances = learn_patterns(mentions, config).instances
        matched = salted_join(
            mentions.filter(col("rank") == len(PII_TYPES)),
            known_instances,
            "instance",
            "left_semi",
        )
        document_spans = matched.groupBy("document").agg(
            collect_set(struct("start", "rank", "end")).alias("spans")
        )
        return document_spans.withColumn("spans", _drop_nested_spans(col("spans")))

    learned_spans = save_and_clean_up(
        documents.sparkSession, find_learned_spans
    ).select(struct("*").alias(temp_col))
    has_candidate = when(
        content.rlike("[0-9]"), content.rlike(_IDENTIFIER_PATTERN)
    ).otherwise(False)
    joined = documents.filter(has_candidate).join(
        learned_spans, col(temp_col)["document"] == join_key, "left"
    )
    joined = joined.withColumn(temp_col, col(temp_col)["spans"])
    combined = joined.union(
        documents.filter(~has_candidate).withColumn(
            temp_col, lit(None).cast(_SPANS_TYPE)
        )
    )

    type_names = array(
        *(lit(pii_type.name) for pii_type in PII_TYPES), lit(LEARNED_KIND)
    )
    rule_based_spans = transform(
        let(content, _find_valid_matches),
        lambda match: match.dropFields("value", "before", "after"),
    )

    def label_span(span: Column) -> Column:
        return struct(
            type_names[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    spans = sort_array(concat(rule_based_spans, coalesce(temp_col, array())))
    return combined.withColumn("spans", transform(spans, label_span)).drop(temp_col)


def redact_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace spans detected by `find_personal_data` with tags such as <EMAIL>, leaving everything else unchanged."""
    wrapped = documents.select(
        struct("*").alias("row"), col(key).alias("doc_id"), col(text).alias("text")
    )
    annotated = find_personal_data(wrapped, config).select(
        struct("row", "spans").alias("found")
    )

    def redact_record(record: Column) -> Column:
        def replace_with_tags(content: Column) -> Column:
            return replace_spans(
                content,
                record["spans"],
                lambda span: format_string("<%s>", upper(span["kind"])),
            )

        original = record["row"][text]
        redacted = when(
            size(record["spans"]) > 0, let(sanitize_text(original), replace_with_tags)
        ).otherwise(original)
        return record["row"].withField(f"`{text}`", redacted)

    return annotated.select(inline(transform(array("found"), redact_record)))


def extract_mentions(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per seed or candidate, with `start`, `end`, `rank`, `instance` and `patterns`.

    `rank` is the type's index in `PII_TYPES`, or `len(PII_TYPES)` for a candidate. `instance` hashes rank and value.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    mentions = texts.select(
        *other_cols, inline_outer(let(col("text"), _find_seeds_and_candidates))
    ).filter("rank >= 0")
    before, after = (
        regexp_extract_all(lower(side), lit(r"[\p{L}\p{N}]+"), 0)
        for side in ("before", "after")
    )
    previous_word = try_element_at(before, lit(-1))
    placeholder = lit(" _")
    patterns = array(
        concat(previous_word, placeholder),
        concat(try_element_at(before, lit(-2)), lit(" "), previous_word, placeholder),
        concat(previous_word, placeholder, lit(" "), try_element_at(after, lit(1))),
        _value_shape(col("value")),
    )
    instance = xxhash64("rank", lower("value")).alias("instance")
    return mentions.select(
        *other_cols,
        "start",
        "end",
        "rank",
        instance,
        array_compact(patterns).alias("patterns"),
    )


def learn_patterns(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> BootstrapResult:
    """Score the graph of materialized `extract_mentions` rows until no new instances appear or iterations run out."""
    keyword_patterns = lit([f"{word} _" for word in config.cue_words]).cast(
        "array<string>"
    )
    follows_keyword = arrays_overlap("patterns", keyword_patterns)
    seeds = (
        mentions.filter((col("rank") < len(PII_TYPES)) | follows_keyword)
        .select("instance")
        .distinct()
    )
    seeds = save(seeds.withColumn("confidence", lit(1.0)))
    edges = save(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    hot = {column: hot_keys(edges, column) for column in edges.columns}

    result = BootstrapResult(
        edges.select("pattern", lit(0.0).alias("score")).limit(0), seeds
    )
    for _ in count() if config.iterations is None else range(config.iterations):
        weighted_edges = salted_join(
            edges,
            result.instances,
            "instance",
            "left",
            hot=hot["instance"],
            row_id="pattern",
        )
        pattern_scores = weighted_edges.groupBy("pattern").agg(
            # Round so that floating-point summation order cannot move a score across the threshold.
            F.round(F.sum("confidence") / (F.count("*") + 1), 9).alias("score"),
            F.count("confidence").alias("support"),
        )
        is_trusted = (col("score") >= config.min_score) & (
            col("support") >= config.min_support
        )
        patterns = save(pattern_scores.filter(is_trusted).select("pattern", "score"))
        trusted_edges = salted_join(
            edges, patterns, "pattern", hot=hot["pattern"], row_id="instance"
        )
        instances = seeds.union(trusted_edges.select("instance", "score")).groupBy(
            "instance"
        )
        previous = result
        result = BootstrapResult(
            patterns, save(instances.agg(F.max("confidence").alias("confidence")))
        )
        if result.instances.count() == previous.instances.count():
            break
    return result


def _value_shape(value: Column) -> Column:
    """Return a value's shape, or null for emails (no candidate shares their shape) and plain numbers (too generic)."""
    return (
        when(value.contains("@"), None)
        .when(value.rlike("[A-Za-z]"), regexp_replace(value, "[A-Za-z0-9]", "x"))
        .when(
            value.rlike("[+(]") | _is_valid_card_number(value),
            regexp_replace(value, "[0-9]", "9"),
        )
    )


def _find_valid_matches(text: Column) -> Column:
    """Return the validated matches for all `PII_TYPES`."""

    def find_type_matches(rank: int, pii_type: PiiType) -> Column:
        valid = F.filter(
            find_all_matches(text, pii_type.pattern),
            lambda match: pii_type.is_valid(match["value"]),
        )
        return when(text.contains(pii_type.sign), _with_rank(valid, rank)).otherwise(
            array()
        )

    matches = concat(
        *(find_type_matches(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES))
    )
    return when(text.rlike("[0-9@]"), matches).otherwise(array())


def _find_seeds_and_candidates(text: Column) -> Column:
    def is_identifier(match: Column) -> Column:
        return (length(match["value"]) >= 6) & ~match["value"].rlike(
            f"{_DATE_PATTERN}|{_AMOUNT_PATTERN}"
        )

    def append_candidates(seeds: Column) -> Column:
        matches = let(
            mask_spans(text, seeds, _MASK_CHAR),
            lambda masked: find_all_matches(masked, _IDENTIFIER_PATTERN),
        )
        candidates = F.filter(
            flatten(transform(matches, _expand_candidates)), is_identifier
        )
        return concat(seeds, _with_rank(candidates, len(PII_TYPES)))

    return when(
        text.rlike("[0-9@]"),
        let(sort_array(_find_valid_matches(text)), append_candidates),
    )


def _expand_candidates(run: Column) -> Column:
    """Return the match plus each space-separated token with at least five digits, as it may be one number or a list."""

    def to_absolute_offsets(token: Column) -> Column:
        start, end = (run["start"] + token[name] for name in ("start", "end"))
        return token.withField("start", start).withField("end", end)

    tokens = F.filter(
        find_all_matches(run["value"], "[^ ]++"),
        lambda token: length(_extract_digits(token["value"])) >= 5,
    )
    return concat(
        array(run),
        when(
            run["value"].contains(" "), transform(tokens, to_absolute_offsets)
        ).otherwise(array()),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are contained in another span."""

    def keep_outermost(sorted_spans: Column) -> Column:
        prior_max_ends = exclusive_scan(sorted_spans["end"], greatest)
        return array_compact(
            zip_with(
                sorted_spans,
                prior_max_ends,
                lambda span, end: when(span["end"] > end, span),
            )
        )

    keyed = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return let(sort_array(keyed)["span"], keep_outermost)


def _with_rank(matches: Column, rank: int) -> Column:
    """Insert `rank` as the second field of each match, so that matches sort by start and then by PII type."""

    def add_rank(match: Column) -> Column:
        start, *rest = (
            match[name].alias(name)
            for name in ("start", "end", "value", "before", "after")
        )
        return struct(start, lit(rank).alias("rank"), *rest)

    return transform(matches, add_rank)
