"""Detect and redact credentials, including multi-part credentials.

Strong matches are always reported. Weak matches, such as a short password, a user name or a host, are
harmless or ambiguous alone. They are reported only if a complementary part occurs nearby in the same
scope, which is a paragraph or a ``[section]``. All logic is implemented with native Spark expressions.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ordermill.sources.scratch import materialize

ROLES = IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one part of a credential.

    Attributes:
        pattern: a Java regular expression whose first group captures the part and ends the match.
        clues: prefilter substrings. If given, the pattern runs only on texts that contain at least one.
        completed_by: complementary roles, one of which must occur nearby. If empty, the part is always reported.
    """

    kind: str
    role: str | None
    pattern: str
    clues: tuple[str, ...] = ()
    completed_by: tuple[str, ...] = ()
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        (),
        8,
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", ("AKIA",)),
    Rule("hex", SECRET, r"(?<![0-9a-f])([0-9a-f]{32,})"),
)

_LOGIN_NAMES = (
    "user(?:[_ ]?(?:name|id))?|login|client_?id|account_?(?:name|s?id)|key_?id"
)
_SECRET_NAMES = (
    "password|passwd|pass|pwd|secret|token|(?:api|access|account|secret)_?key"
)
_BASE64 = "[A-Za-z0-9+/]"

WEAK_RULES = (
    Rule(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_LOGIN_NAMES}){_ASSIGNMENT}([\w.@+-]+)",
        _ASSIGNMENT_OPERATORS,
        (SECRET,),
    ),
    Rule(
        "login",
        IDENTIFIER,
        r"://([\w.%+-]{1,128})(?=:[^\s/@]{1,256}@)",
        ("://",),
        (SECRET,),
    ),
    Rule("session", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b", ("ASIA",), (SECRET,)),
    Rule(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:{_SECRET_NAMES}){_ASSIGNMENT}(?![\[<$])([^\s"',;]{{4,}})""",
        _ASSIGNMENT_OPERATORS,
        (IDENTIFIER, ENDPOINT),
    ),
    Rule(
        "password",
        SECRET,
        r"://[\w.%+-]{0,128}:([^\s/@]{1,256})(?=@)",
        ("://",),
        (IDENTIFIER, ENDPOINT),
    ),
    Rule(
        "key",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?=.{{0,39}}[A-Z])(?=.{{0,39}}[a-z])(.{{40}})",
        ("AKIA", "ASIA", *_ASSIGNMENT_OPERATORS),
        (IDENTIFIER,),
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        r"://(?:[^\s/@]{1,400}@)?+([\w.-]*\w(?::\d+)?)",
        ("://",),
        (SECRET,),
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?!\w+://)([\w.-]*\w(?::\d+)?)",
        _ASSIGNMENT_OPERATORS,
        (SECRET,),
    ),
)

SCOPE_BREAK = Rule("break", None, r"(\n)(?=[\x20\t\r]*\n|\[[\w .-]{1,80}\]\r?\n)")

# Match a secret's full value, whatever its characters: up to the closing quote, whitespace, or a URL's last @.
_QUOTED = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
VALUE_RULES = (
    Rule(
        "value",
        None,
        rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}+({_QUOTED})",
        _ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "value",
        None,
        rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT}+(?!{_QUOTED})(\S+)",
        _ASSIGNMENT_OPERATORS,
    ),
    Rule("value", None, r"://[\w.%+-]{0,128}:([^\s/]{1,256})(?=@)", ("://",)),
)
RULES = (*STRONG_RULES, *WEAK_RULES, SCOPE_BREAK, *VALUE_RULES)

DOCUMENT_KEY = ["doc_id", "text_hash"]
TEXT_CHUNK_SIZE = 1_024


def _has_match(text: Column, rule: Rule) -> Column:
    passes_prefilter = (
        reduce(operator.or_, map(text.contains, rule.clues))
        if rule.clues
        else lit(True)
    )
    return passes_prefilter & text.rlike(rule.pattern)


def _may_contain_secret(text: Column) -> Column:
    """Check whether a text could produce a finding. Every complementary pair includes a secret."""
    trigger_rules = (
        rule for rule in RULES if rule in STRONG_RULES or rule.role == SECRET
    )
    return text.isNotNull() & reduce(
        operator.or_, (_has_match(text, rule) for rule in trigger_rules)
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return each leftmost, non-overlapping match's end offset from the previous end, length and part length."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split(text, rule.pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("part"),
    )
    match_lengths = transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()),
        lambda match, index: struct(
            lit(RULES.index(rule)).alias("rule"),
            index.alias("number"),
            (length(match["before"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("match_length"),
            length(match["part"]).alias("length"),
        ),
    )
    return when(_has_match(text, rule), match_lengths).otherwise(array())


def _lookup_by_rule(values: list, rule_col: str = "rule") -> Column:
    return get(array(*map(lit, values)), col(rule_col))


def find_credential_parts(
    docs: DataFrame, rules: tuple[Rule, ...] = (*STRONG_RULES, *WEAK_RULES)
) -> DataFrame:
    """Return ``(document, scope, rule, match_start, start, end)`` per candidate, or a null-padded row if a text has none.

    The part begins at ``start`` and its enclosing match at ``match_start``. Both end at ``end``.

    The scan emits only lengths. Running sums convert them to offsets, in time linear in a text's match count.
    """
    text = col("text")
    scanned = docs.select(
        struct("doc_id", xxhash64(text).alias("text_hash")).alias("document"),
        text,
        concat(*(_find_matches(text, rule) for rule in rules)).alias("found"),
    )
    scope_breaks = when(size("found") > 1, _find_matches(text, SCOPE_BREAK)).otherwise(
        array()
    )
    end = F.sum("advance").over(
        Window.partitionBy("document", "rule").orderBy("number")
    )
    scope = count_if(col("rule") == RULES.index(SCOPE_BREAK)).over(
        Window.partitionBy("document").orderBy("end")
    )
    match_start, start = (
        col("end") - col(length_col) for length_col in ("match_length", "length")
    )
    return (
        scanned.select("document", inline_outer(concat("found", scope_breaks)))
        .distinct()
        .repartition("document")
        .withColumn("end", end)
        .select(
            "document",
            scope.alias("scope"),
            "rule",
            match_start.alias("match_start"),
            start.alias("start"),
            "end",
        )
    )


def _is_candidate() -> Column:
    is_long_enough = col("end") - col("start") >= _lookup_by_rule(
        [rule.min_length for rule in RULES]
    )
    return is_long_enough & (col("rule") < RULES.index(SCOPE_BREAK))


def link_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak ``parts`` with a complementary part in the same scope, within ``max_distance`` characters.

    The range join uses bins of ``max_distance`` characters. Matches of one rule do not overlap, so each bin
    holds a bounded number of parts. Parts contained in a strong match are dropped, as it already covers them.
    """

    def explode_bins(margin: int) -> Column:
        return explode(
            sequence(
                *(
                    floor(offset / max_distance)
                    for offset in (col("start") - margin, col("end") + margin)
                )
            )
        )

    def accepts_role(rule_col: str, other_rule_col: str) -> Column:
        accepted_roles = _lookup_by_rule(
            [list(rule.completed_by or ROLES) for rule in RULES], rule_col
        )
        return array_contains(
            accepted_roles,
            _lookup_by_rule([rule.role for rule in RULES], other_rule_col),
        )

    candidates = parts.filter(_is_candidate())
    weak_parts = candidates.filter(col("rule") >= len(STRONG_RULES)).withColumn(
        "cell", explode_bins(max_distance)
    )
    other = struct("start", "end", "rule")
    other_parts = candidates.select(
        "document", "scope", explode_bins(0).alias("cell"), other.alias("other")
    )

    gap = greatest("start", "other.start") - least("end", "other.end")
    is_complementary = (
        gap.between(0, max_distance)
        & accepts_role("rule", "other.rule")
        & accepts_role("other.rule", "rule")
    )
    is_covered = expr(
        f"other.rule < {len(STRONG_RULES)} AND other.start <= start AND other.end >= end"
    )
    return (
        weak_parts.join(other_parts, ["document", "scope", "cell"])
        .groupBy(parts.columns)
        .agg((bool_or(is_complementary) & ~bool_or(is_covered)).alias("reported"))
        .filter("reported")
        .drop("reported")
    )


def find_credentials(
    docs: DataFrame, max_distance: int = 200, with_names: bool = False
) -> DataFrame:
    """Scan the full text of each row in ``docs(doc_id, text)`` and return ``(doc_id, text_hash, spans)``.

    ``spans`` lists ``struct(kind, start, end)`` sorted by start, then by rule order. Offsets are zero-based code
    point positions with an exclusive end. Null and empty texts have no spans. Rows are deduplicated by id and
    text, with a null id treated like any other value. Other columns are ignored.

    An ``assign`` span covers the assigned value or, if ``with_names`` is set, everything from the name to the
    value's end. Either way, ``max_distance`` is measured to the value.
    """
    return _collect_spans(
        materialize(find_credential_parts(docs)), max_distance, with_names
    )


def _collect_spans(
    parts: DataFrame, max_distance: int, with_names: bool = False
) -> DataFrame:
    kinds = [rule.kind for rule in RULES]
    span = struct(
        "start",
        _lookup_by_rule([*map(kinds.index, kinds)]).alias("order"),
        "end",
        _lookup_by_rule(kinds).alias("kind"),
    )
    reported_span = span.withField("start", col("match_start")) if with_names else span
    strong_spans = parts.select(
        "document",
        when(_is_candidate() & (col("rule") < len(STRONG_RULES)), reported_span).alias(
            "span"
        ),
    )
    sorted_spans = transform(
        sort_array(collect_set("span")),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return (
        strong_spans.union(link_parts(parts, max_distance).select("document", span))
        .groupBy("document")
        .agg(sorted_spans.alias("spans"))
        .select("document.*", "spans")
    )


def redact_credentials(
    docs: DataFrame, replacement: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace credential spans in ``text``, merging overlaps. All rows and all other columns are preserved.

    A span that starts in a secret's value is extended to the value's closing quote, or else to the next whitespace.
    This avoids leaking the end of a password, but also redacts any text attached to an unquoted one.

    Texts that cannot produce a finding, including null and empty ones, pass through without a shuffle.
    """
    may_contain_secret = _may_contain_secret(col("text"))
    return docs.filter(~may_contain_secret).union(
        _apply_redactions(docs.filter(may_contain_secret), replacement, max_distance)
    )


def _extend_spans_to_value_ends(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(document, kind, start, end)`` per reported span, extended to the end of any value it starts in."""
    spans = _collect_spans(parts, max_distance).select(
        struct(*DOCUMENT_KEY).alias("document"), inline("spans")
    )
    values = parts.filter(col("rule") >= RULES.index(VALUE_RULES[0])).selectExpr(
        "document", "start", "end AS value_end"
    )
    value_end = F.max("value_end").over(Window.partitionBy("document").orderBy("start"))
    return (
        spans.unionByName(values, allowMissingColumns=True)
        .select("document", "kind", "start", greatest("end", value_end).alias("end"))
        .filter(col("kind").isNotNull())
    )


def _apply_redactions(
    docs: DataFrame, replacement: str, max_distance: int
) -> DataFrame:
    spans = _extend_spans_to_value_ends(
        materialize(
            find_credential_parts(docs, (*STRONG_RULES, *WEAK_RULES, *VALUE_RULES))
        ),
        max_distance,
    )
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_merged_span = col("covered").isNull() | (col("start") > col("covered"))
    gap = struct(coalesce("covered", lit(0)).alias("start"), col("start").alias("end"))
    retained_ranges = materialize(
        spans.withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(starts_merged_span, gap))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )

    text = col("row.text")
    document_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    retained_segments = concat(
        extract_span_texts(text, col("gaps")), array(substr(text, col("rest") + 1))
    )
    redacted = when(col("gaps").isNull(), text).otherwise(
        array_join(retained_segments, replacement)
    )
    return (
        docs.select(document_key.alias("document"), struct("*").alias("row"))
        .join(retained_ranges, "document", "left")
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each ``struct(start, end)``.

    Locating a code point requires scanning a string from the start, so the text is first split into chunks.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            floor(span[name] / TEXT_CHUNK_SIZE).cast("int") for name in ("start", "end")
        )
        chunk_text = array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return substr(
            chunk_text, span["start"] % TEXT_CHUNK_SIZE + 1, span["end"] - span["start"]
        )

    # Wrap the chunks in a one-element array so they are computed once instead of once per span.
    wrapped_chunks = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{TEXT_CHUNK_SIZE}}}"), 0)
    )
    return flatten(
        transform(
            wrapped_chunks,
            lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
        )
    )
