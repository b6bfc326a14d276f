"""Allow or block URLs using explicit rules, falling back to a tree of learned path templates.

Each host's paths form a tree, with numbers and identifiers replaced by placeholders. From the root
down, sibling branches with statistically indistinguishable bad-page rates are merged into a single
wildcard, including their subtrees. A template is blocked if nearly all of its labelled pages are
bad, so labels on a few pages generalize to similar pages.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.corpus import WORD_PATTERN, releasing_shuffles
from martloom.llm.quality import SYMBOL_PATTERN
from martloom.operators.skew import lookup_join
from martloom.scratch import materialize, materialize_and_measure

# Keywords that indicate gambling, pharmacy, adult and loan spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "lottery",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
)

_ADDED_COLUMNS = ("host", "path", "rule", "template", "purity", "verdict")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IDENTIFIER_PATTERN = r"(?i)(?<![0-9a-z])(?=[0-9-]{0,64}[a-f])(?=[a-f-]{0,64}[0-9])[0-9a-f-]{12,}+(?![g-z])"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
_COUNT_COLUMNS = ("labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def looks_like_spam(html: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak spam label, or null if ``html`` is null.

    A page is spam if its visible text has a spam word or a symbol-to-word ratio above 0.2.
    """

    def is_spam(text: Column) -> Column:
        symbol_count, word_count = (
            F.regexp_count(text, F.lit(pattern))
            for pattern in (SYMBOL_PATTERN, WORD_PATTERN)
        )
        return text.rlike(rf"(?i)\b({'|'.join(spam_words)})\b") | (
            5 * symbol_count > word_count
        )

    return F.transform(F.array(F.regexp_replace(html, _MARKUP_PATTERN, " ")), is_spam)[
        0
    ]


def _parse_url() -> list[Column]:
    """Parse ``url`` into ``host``, ``path`` and ``shape`` (the path with placeholders)."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, n) for n in (1, 2)
    )
    shape = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return [
        F.translate(host, _UPPER, _UPPER.lower()).alias("host"),
        path.alias("path"),
        F.btrim(F.regexp_replace(shape, "/+", "/"), F.lit("/")).alias("shape"),
    ]


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, preferring block rules on ties."""
    host, cases = F.col("host"), []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict == "allow", r)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        cases.append(F.when(host_matches & F.col("path").startswith(rule.path), result))
    return F.coalesce(*cases, F.lit(None).cast("array<string>"))


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _find_outlier_branches(branches: DataFrame, min_z: float) -> DataFrame:
    """Return branches that have no siblings or differ significantly from the sibling baseline.

    The baseline pools either the mostly good or the mostly bad siblings, whichever group has more
    branches. This prevents one large bad section from making every good branch an outlier.
    """
    parent_keys = ["host", "template"]
    is_mostly_bad = 2 * F.col("bad") > F.col("labelled")
    pooled_counts = F.struct(
        F.count_if(F.col("labelled") > 0),
        "side",
        *(F.sum(n).alias(n) for n in _COUNT_COLUMNS),
    )
    sibling_stats = (
        branches.withColumn("side", is_mostly_bad)
        .groupBy(*parent_keys, "side")
        .agg(pooled_counts.alias("usual"), F.count("*").alias("branches"))
        .groupBy(*parent_keys)
        .agg(F.max("usual").alias("usual"), F.sum("branches").alias("branches"))
    )
    outside_baseline = (is_mostly_bad != F.col("usual.side")).cast("double")
    branch_labelled, branch_bad = (
        F.col(name).cast("double") for name in _COUNT_COLUMNS
    )
    total_labelled, total_bad = (
        F.col("usual")[name] + outside_baseline * F.col(name) for name in _COUNT_COLUMNS
    )
    # Two-proportion z-test of a branch against the others, squared and rearranged to avoid division.
    variance = (
        branch_labelled
        * (total_labelled - branch_labelled)
        * total_bad
        * (total_labelled - total_bad)
    )
    is_significant = (
        total_labelled
        * (branch_bad * total_labelled - total_bad * branch_labelled) ** 2
        > min_z**2 * variance
    )
    return lookup_join(branches, sibling_stats, parent_keys).filter(
        is_significant | (F.col("branches") == 1)
    )


def _extend_templates(paths: DataFrame, level: int, min_z: float) -> DataFrame:
    """Append the segment at ``level`` to each ``template``, or ``*`` for merged branches."""
    branch_keys = ["host", "template", "segment"]
    paths = paths.withColumn("segment", F.get("segments", level))
    branches = materialize(
        _sum_counts(paths.filter(F.col("segment").isNotNull()), branch_keys), "branches"
    )
    outliers = _find_outlier_branches(branches, min_z)
    joined = lookup_join(
        paths,
        outliers.select(*branch_keys, F.col("segment").alias("name")),
        branch_keys,
        "left",
    )
    next_segment = F.when(F.col("segment").isNotNull(), F.coalesce("name", F.lit("*")))
    extended = joined.withColumn("template", F.concat_ws("/", "template", next_segment))
    return materialize(extended.drop("segment", "name"), "paths")


@releasing_shuffles
def learn_templates(
    pages: DataFrame,
    bad: Column,
    *,
    depth: int = 6,
    min_z: float = 3.0,
    smoothing: float = 2.0,
) -> DataFrame:
    """Learn a ``template`` and its ``purity`` for each ``host`` and path ``shape`` in ``pages``.

    ``bad`` is each page's label, or null if unlabelled. A branch is not merged if it is more than
    ``min_z`` standard errors from its siblings. The tree has ``depth`` levels; the last holds the
    remainder of longer paths. Purity is the bad-page rate, smoothed with ``smoothing`` pseudo-counts
    toward the rate for the rest of the host, which is itself smoothed toward the global rate. All
    rows are counted, including duplicates.
    """
    labels = pages.select(*_parse_url(), bad.cast("int").alias("label"))
    shape_counts = labels.groupBy("host", "shape").agg(
        F.count("label").alias("labelled"), F.zeroifnull(F.sum("label")).alias("bad")
    )
    paths, metrics = materialize_and_measure(
        shape_counts.withColumns(
            {"segments": F.split("shape", "/", depth), "template": F.lit("")}
        ),
        "paths",
        levels=F.max(F.size("segments")),
        share=F.try_divide(F.sum("bad"), F.sum("labelled")),
    )
    for level in range(metrics["levels"] or 0):
        paths = _extend_templates(paths, level, min_z)

    def smooth_rate(prior: Column, labelled: Column, bad: Column) -> Column:
        return (bad + smoothing * prior) / (labelled + smoothing)

    template_counts = materialize(_sum_counts(paths, ["host", "template"]), "counts")
    host_counts = _sum_counts(template_counts, ["host"]).select(
        "host", F.struct(*_COUNT_COLUMNS).alias("all")
    )
    rest_of_host = (F.col("all")[name] - F.col(name) for name in _COUNT_COLUMNS)
    purity = smooth_rate(
        smooth_rate(F.lit(metrics["share"] or 0.0), *rest_of_host),
        *map(F.col, _COUNT_COLUMNS),
    )
    purities = lookup_join(template_counts, host_counts, "host").select(
        "host", "template", purity.alias("purity")
    )
    templates = lookup_join(
        paths.select("host", "shape", "template"), purities, ["host", "template"]
    )
    return materialize(templates, "templates")


def classify_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[Rule] = (),
    max_purity: float = 0.7,
) -> DataFrame:
    """Add a ``verdict`` per ``url`` from its ``rule``, or else block if ``purity >= max_purity``.

    ``host`` is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and ``path`` runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Shapes missing from ``templates`` get a null ``template`` and ``purity`` and are
    allowed by default. All rows are returned regardless of id, and empty input produces empty output.
    """
    parsed = pages.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"), *_parse_url()
    )
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("purity") >= max_purity, "block").otherwise("allow")
    return (
        lookup_join(parsed, templates, ["host", "shape"], "left")
        .withColumns(
            {
                "rule": matched_rule[0],
                "verdict": F.coalesce(matched_rule[1], template_verdict),
            }
        )
        .select("row.*", *_ADDED_COLUMNS)
    )
