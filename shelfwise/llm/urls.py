"""Which pages of a crawl to keep, judged by their address alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty where ``://`` is missing."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``name`` and ``verdict``; null where none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column, levels: int) -> Column:
    """Path segments with those that hold a digit (ids, dates, page numbers) as ``*``.

    Everything below ``levels`` segments is one last segment ``**``.
    """
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    parts = F.when(F.size(parts) == 0, F.array(F.lit(""))).otherwise(parts)
    shape = F.transform(F.slice(parts, 1, levels), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.when(F.size(parts) > levels, F.concat(shape, F.array(F.lit("**")))).otherwise(shape)


def path_templates(shapes: DataFrame, min_pages: int, min_share: float, z: float) -> DataFrame:
    """Generalise the path tree of each host: ``(host, shape)`` to ``template``.

    ``shapes`` holds, per host and shape, the number of ``labelled`` pages and of ``bad`` ones. Only labelled pages
    are compared: a segment keeps its name where they are frequent under its parent and where their share of bad
    ones differs from its siblings' by ``z`` standard errors or more; other segments with labels become ``*`` and
    so merge. Nothing is known about a branch without labels, so its shapes get no template.
    """
    steps = (shapes.select("host", "shape", "labelled", "bad", F.posexplode("shape").alias("level", "segment"))
             .withColumn("parent", F.array_join(F.slice("shape", F.lit(1), F.col("level")), "/")))
    nodes = steps.groupBy("host", "level", "parent", "segment").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
    above = nodes.groupBy("host", "level", "parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    rest, pooled = F.col("all_n") - F.col("n"), F.col("all_b") / F.col("all_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.greatest(rest, F.lit(1))))
    differs = F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / F.greatest(rest, F.lit(1))) >= z * error
    named = ((F.col("n") >= min_pages) & (F.col("n") >= min_share * F.col("all_n"))
             & (pooled > 0) & (pooled < 1) & differs)
    known = (nodes.where("n > 0").join(above, ["host", "level", "parent"])
             .select("host", "level", "parent", "segment", named.alias("named")))
    return (steps.join(known, ["host", "level", "parent", "segment"], "left")
            .groupBy("host", "shape")
            .agg(F.bool_and(F.col("named").isNotNull()).alias("known"),
                 F.sort_array(F.collect_list(F.struct("level", F.when(F.col("named"), F.col("segment")).otherwise("*").alias("s")))).alias("path"))
            .where("known").select("host", "shape", F.concat(F.lit("/"), F.array_join("path.s", "/")).alias("template")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, levels: int = 8, min_pages: int = 10,
               min_share: float = 0.01, z: float = 4.0, min_purity: float = 0.9) -> DataFrame:
    """Allow or block every page by rule, else by what rules say about pages of the same path template.

    Pages that a rule decides serve as labels. A template is rejected when its smoothed share of bad pages
    among labelled ones, ``(bad + 1) / (labelled + 2)``, reaches ``min_purity``; pages in branches without
    labels are allowed. Columns: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``template`` of rejected pages. Repeated rows are judged alike; a null address has
    an empty host and path; other columns are ignored; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
              .select("page_id", "host", "path", F.col("found.name").alias("rule"), F.col("found.verdict").alias("ruled"),
                      path_shape(F.col("path"), levels).alias("shape")))
    shapes = judged.groupBy("host", "shape").agg(F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("bad"))
    templates = shapes.join(path_templates(shapes, min_pages, min_share, z), ["host", "shape"])
    purity = (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    rejected = templates.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") >= min_purity)
    bad_shapes = templates.join(rejected, ["host", "template"]).select("host", "shape", "template")
    return (judged.join(bad_shapes, ["host", "shape"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("template").isNotNull(), "block").otherwise("allow")).alias("verdict"), "template"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its verdict."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
