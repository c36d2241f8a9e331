"""Allows or blocks pages by url: by fixed rules, else by templates learned from the pages they label.

Each host's paths form a tree. Segments that vary are generalised to wildcards, sibling branches
whose labels do not differ significantly are merged, and templates that are labelled "block" nearly
throughout are rejected. Everything is DataFrame expressions; the tree is built from counts per path
shape, so a busy host costs one row per shape and task.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SALTS = 16  # parts into which the pages of one path shape are split for the final join


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to ``?`` or ``#``; else empty."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a domain above it and starts the path."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        choice = F.when(fits, F.lit(rule)).otherwise(choice)
    return choice


def path_shape(path: Column) -> Column:
    """The path with numbers and long hexadecimal names replaced by signs."""
    steps = [(r"/[0-9]+(?=[/.]|$)", "/#"), (r"/(?=[a-f]*[0-9])[0-9a-f-]{8,}(?=[/.]|$)", "/~"), (r"/+$", "")]
    return reduce(lambda p, s: F.regexp_replace(p, *s), steps, path)


def path_templates(shapes: DataFrame, min_branches: int, significance: float) -> DataFrame:
    """Add ``template``: the shape's segments, generalised, and ``**`` for those below a settled node.

    A node is settled once all or none of its pages are blocked; each level above costs a few small jobs.
    Another node's branches become ``*`` if its pages spread as widely as over ``min_branches`` equal ones
    (the inverse of the chance that two pages share a branch), however many pages there are. Otherwise
    labelled branches whose share of blocked pages lies within ``significance`` standard errors of their
    parent's are merged into one branch, ``=``.
    """
    checkpoint_root(shapes.sparkSession)
    counts = ("pages", "labelled", "blocked")
    tree = shapes.withColumns({"template": F.lit(""), "parts": F.split("shape", "/"), "depth": F.lit(0)}).checkpoint()
    for level in itertools.count(1):
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        nodes = tree.where("part is not null").groupBy("host", "template", "part").agg(
            *(F.sum(c).alias(c) for c in counts))
        mixed = nodes.groupBy("host", "template").agg(
            F.sum(F.col("pages").cast("double") ** 2).alias("squares"),
            *(F.sum(c).alias(f"all_{c}") for c in counts)).where("0 < all_blocked and all_blocked < all_pages")
        share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        apart = F.abs((F.col("blocked") + 1) / (F.col("labelled") + 2) - share)
        error = F.sqrt(share * (1 - share) / (F.col("labelled") + 2))
        step = (F.when(F.col("all_pages").cast("double") ** 2 >= min_branches * F.col("squares"), "*")
                .when((F.col("labelled") > 0) & (apart <= significance * error), "=")
                .otherwise(F.col("part")))
        steps = (nodes.join(mixed, ["host", "template"])
                 .select("host", "template", "part", step.alias("step")).checkpoint())
        if steps.isEmpty():
            break
        grown = F.col("step").isNotNull()
        tree = tree.join(steps, ["host", "template", "part"], "left").withColumns({
            "template": F.when(grown, F.concat_ws("/", "template", "step")).otherwise(F.col("template")),
            "depth": F.when(grown, level).otherwise(F.col("depth"))}).drop("part", "step").checkpoint()
    deeper = F.size("parts") > F.col("depth") + 1
    return tree.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**")))
                           .otherwise(F.col("template"))).drop("parts", "part", "depth")


def judge(pages: DataFrame, rules: dict[str, str], min_branches: int = 20,
          significance: float = 2.0, purity: float = 0.9, coverage: float = 0.5, page_id: str = "page_id",
          url: str = "url") -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``template`` and ``verdict``.

    Pages that a rule fits get its verdict and label their template. Other pages are blocked where
    the smoothed share of blocked among labelled pages, (b + 1) / (n + 2), reaches ``purity`` in
    their template, so that a template without labels is allowed. Where a template has a ``*``, which
    joins branches without regard to labels, at least ``coverage`` of its pages must be labelled. Null
    urls and urls without ``://`` have an empty host and path. Repeated rows stay repeated. An empty
    table gives no rows.
    """
    host, path = host_and_path(F.col(url))
    known = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
             .withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules),
                           "shape": path_shape(F.col("path"))}))
    label = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    known = known.withColumn("label", label)
    shapes = known.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"),
        F.count(F.when(F.col("label") == BLOCK, 1)).alias("blocked"))
    templates = path_templates(shapes, min_branches, significance).checkpoint()
    known_enough = ~F.col("template").rlike(r"/\*(/|$)") | (F.col("n") >= coverage * F.col("all"))
    rejected = (templates.groupBy("host", "template")
                .agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"), F.sum("pages").alias("all"))
                .where(((F.col("b") + 1) / (F.col("n") + 2) >= purity) & known_enough).select("host", "template"))
    bad = (templates.join(rejected, ["host", "template"]).select("host", "shape", "template")
           .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = known.withColumn("salt", F.pmod(F.hash("page_id", "path"), F.lit(SALTS)))
    verdict = F.coalesce("label", F.when(F.col("template").isNotNull(), BLOCK), F.lit(ALLOW))
    return salted.join(bad, ["host", "shape", "salt"], "left").select(
        "page_id", "host", "path", "rule", "template", verdict.alias("verdict"))
