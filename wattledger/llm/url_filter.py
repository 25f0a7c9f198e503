"""Filter URLs using static rules and a tree of path templates learned per host.

The tree is built one path segment at a time. Numbers and identifiers become `{n}` and `{id}`, and
infrequent segments become `*`. Siblings whose label rates do not differ significantly from their
parent's are merged into `{alike}`, pooling the counts of their subtrees. A template is blocked if
the smoothed share of bad pages among its labelled pages reaches a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import store, unwrap_rows, wrap_rows
from wattledger.llm.urls import extract_host, extract_path
from wattledger.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """A `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


@dataclass(frozen=True)
class TemplateTree:
    """A learned tree with per-level `branches` and the final `templates` of the training URLs.

    A branch maps a `template` and `segment` to the next `step`. Each template has the counts
    `urls`, `labelled` and `bad`, and the smoothed `bad_share`.
    """

    branches: Sequence[DataFrame]
    templates: DataFrame
    max_depth: int


def learn_template_tree(
    examples: DataFrame,
    *,
    min_urls: int = 5,
    min_labels: int = 5,
    z_score: float = 2.0,
    prior: float = 0.2,
    prior_weight: float = 2.0,
    max_depth: int = 6,
) -> TemplateTree:
    """Learn each host's tree from `examples` with columns `url` and `bad` (null if unlabelled).

    A segment needs `min_urls` URLs to stay literal. It is merged if it has at least `min_labels`
    labels and its bad rate is within `z_score` standard errors of its parent's. The segment at
    `max_depth` contains the remainder of the path. A template's bad share is smoothed towards its
    host's, and the host's towards `prior`, with a pseudocount of `prior_weight`. Input rows are not
    deduplicated.
    """
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    paths = store(
        examples.select(
            extract_host("url").alias("host"),
            _normalize_path(extract_path("url")),
            "bad",
        )
        .groupBy("host", "shape")
        .agg(F.count("*"), F.count("bad"), F.count_if("bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .select("host", *_initial_traversal_columns(max_depth), *_COUNT_COLUMNS)
    )
    (depth,) = paths.select(F.max(F.size("rest"))).first()
    branches = []
    for _ in range(depth or 0):
        active_paths = paths.filter(F.size("rest") > 0)
        children = active_paths.groupBy(
            "template", F.get("rest", 0).alias("segment")
        ).agg(*totals)
        parents = active_paths.groupBy("template").agg(*totals)
        frequent_children = children.filter(F.col("urls") >= min_urls)
        branches.append(
            store(
                _merge_similar_segments(frequent_children, parents, min_labels, z_score)
            )
        )
        paths = (
            _descend_one_level(paths, branches[-1])
            .groupBy("host", "template", "rest")
            .agg(*totals)
        )
        paths = store(paths)

    def smooth_bad_share(prior_share: Column | float) -> Column:
        return (F.col("bad") + prior_weight * prior_share) / (
            F.col("labelled") + prior_weight
        )

    hosts = (
        paths.groupBy("host")
        .agg(*totals)
        .select("host", smooth_bad_share(prior).alias("host_share"))
    )
    templates = lookup(paths, hosts, "host").select(
        "template",
        *_COUNT_COLUMNS,
        smooth_bad_share(F.col("host_share")).alias("bad_share"),
    )
    return TemplateTree(branches, store(templates), max_depth)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    *,
    min_bad_share: float = 0.8,
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL, adding `host`, `path`, `rule`, `verdict`, `template` and `bad_share`.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a URL is blocked when its template's bad share reaches `min_bad_share`; unknown templates are
    allowed. A null URL has an empty host and path, and duplicate rows get the same verdict.
    """
    urls = wrap_rows(
        pages, host=extract_host(url_column), path=extract_path(url_column)
    )
    urls = urls.select("*", _normalize_path(F.col("path")))
    paths = store(urls.select("host", "shape").distinct()).select(
        "*", *_initial_traversal_columns(tree.max_depth)
    )
    for branches in tree.branches:
        paths = store(_descend_one_level(paths, branches))
    wildcard_suffix = F.repeat(F.lit("/*"), F.size("rest"))
    paths = paths.select(
        "host", "shape", F.concat("template", wildcard_suffix).alias("template")
    )
    paths = lookup(
        paths, tree.templates.select("template", "bad_share"), "template", "left"
    )

    matched_rule = F.when(F.lit(False), F.lit(["", ""]))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = rule.fits(F.col("host"), F.col("path"))
        matched_rule = matched_rule.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    template_verdict = F.when(F.col("bad_share") >= min_bad_share, BLOCK).otherwise(
        ALLOW
    )
    classified = lookup(urls, paths, ["host", "shape"]).withColumns(
        {
            "rule": matched_rule[0],
            "verdict": F.coalesce(matched_rule[1], template_verdict),
        }
    )
    return unwrap_rows(
        classified, "host", "path", "rule", "verdict", "template", "bad_share"
    )


def _normalize_path(path: Column) -> Column:
    without_ids = F.regexp_replace(path, "[0-9a-fA-F-]{16,}", "{id}")
    return F.regexp_replace(without_ids, "[0-9]+", "{n}").alias("shape")


def _initial_traversal_columns(max_depth: int) -> list[Column]:
    """Return the initial traversal state: the host as `template` and all segments as `rest`."""
    segments = F.slice(F.split("shape", "/", max_depth + 1), 2, max_depth)
    return [F.col("host").alias("template"), segments.alias("rest")]


def _merge_similar_segments(
    children: DataFrame, parents: DataFrame, min_labels: int, z_score: float
) -> DataFrame:
    labelled, rate = F.col("labelled"), F.col("rate")
    parent_stats = parents.select("template", labelled, F.try_divide("bad", labelled))
    tolerance = z_score * F.sqrt(labelled * rate * (1 - rate))
    is_comparable = (labelled >= min_labels) & (labelled < F.col("pooled"))
    is_similar = is_comparable & (F.abs(F.col("bad") - labelled * rate) <= tolerance)
    return lookup(
        children, parent_stats.toDF("template", "pooled", "rate"), "template"
    ).select(
        "template",
        "segment",
        F.when(is_similar, "{alike}").otherwise(F.col("segment")).alias("step"),
    )


def _descend_one_level(paths: DataFrame, branches: DataFrame) -> DataFrame:
    """Pop each path's next segment, if any, from `rest` and append its step to `template`."""
    paths = paths.withColumn("segment", F.get("rest", 0))
    step = F.when(F.isnotnull("segment"), F.coalesce("step", F.lit("*")))
    updated_columns = {
        "template": F.concat_ws("/", "template", step),
        "rest": F.slice("rest", 2, F.size("rest")),
    }
    joined = lookup(paths, branches, ["template", "segment"], "left")
    return joined.withColumns(updated_columns).drop("segment", "step")
