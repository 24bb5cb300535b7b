"""Allowing and blocking web pages by rules on their URLs.

A rule names a host, which stands for all its subdomains too, and the beginning
of a path; `*` stands for any characters. A long list of rules is not tried on
every URL. Each rule is filed under that one of its words which the fewest URLs
contain; a URL only meets the rules filed under its own words, and only those
run their regular expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

# (host, path, verdict); of the rules that fit a URL the longest counts.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# The verdicts of PAGE_RULES on the table `pages`, in DuckDB SQL.
PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
  SELECT page_id,
         CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest
  FROM pages
), split AS (
  SELECT row_number() OVER () AS n, page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), fitting AS (
  SELECT s.n, arg_max(r.host || r.path, length(r.host || r.path)) AS rule, arg_max(r.verdict, length(r.host || r.path)) AS verdict
  FROM split s JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
  GROUP BY s.n
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM split LEFT JOIN fitting USING (n)
"""

_WORD = "[A-Za-z0-9]"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL. The host begins after the first `://` and has
    A-Z lower-cased; the path ends before `?` or `#`. Both are empty for a null
    and for a text without `://`."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _words(text: Column) -> Column:
    """The distinct words of a text, and the empty one, which every text has."""
    return F.array_distinct(F.array_append(F.regexp_extract_all(text, F.lit(f"({_WORD}+)"), 1), ""))


def _compiled(rules: DataFrame) -> DataFrame:
    """(`rule`, `verdict`, `pattern`, `words`) per rule: its regular expression
    over host and path, and the words that a fitting URL has for certain. Words
    beside a `*` or at the open end of a path may go on in the URL."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))

    def literal(text: Column, star: str) -> Column:
        return F.replace(F.regexp_replace(text, r"(\p{Punct})", r"\\$1"), F.lit(r"\*"), F.lit(star))

    closed = F.regexp_replace(F.concat(host, path), rf"{_WORD}*\*{_WORD}*", " ")
    return rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.concat(
            F.lit(r"(?s)^(?:[^/]*\.)?"),
            literal(host, "[^/]*"),
            F.when(path == "", r"(?:/|\z)").otherwise(literal(path, ".*")),
        ).alias("pattern"),
        _words(F.when(path == "", closed).otherwise(F.regexp_replace(closed, rf"{_WORD}+\z", ""))).alias("words"),
    ).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(`page_id`, `host`, `path`, `rule`, `verdict`) for every row of `pages`.

    `pages` needs `page_id` and `url`, `rules` needs `host`, `path` and
    `verdict`; other columns are ignored. A rule fits its host and all
    subdomains if the path begins with the rule's; a rule without a path fits
    all paths. The longest fitting rule decides, of equally long ones the last
    by code point, and of equal ones the greatest verdict (`block` before
    `allow`). Where none fits, `rule` is null and `verdict` is `default`.

    A null URL counts as empty. Repeated rows and null ids keep their rows.
    Rules with a null host or verdict are ignored. Each distinct URL is judged
    once, so a page that is listed very often costs no more than another."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    host, path = url_parts(F.col("url"))
    urls = rows.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")
    asked = urls.select("url", target.alias("target"), F.explode(_words(target)).alias("word"))
    compiled = _compiled(rules)
    # A rule with a word that no URL has fits none, so it isn't filed at all.
    filed = (
        compiled.select("*", F.explode("words").alias("word"))
        .join(asked.groupBy("word").agg(F.count("*").alias("urls")), "word", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("rarest"))
        .where("rarest.urls > 0")
        .select("rule", "verdict", "pattern", "rarest.word")
    )
    best = (
        asked.join(filed, "word")
        .where(F.rlike("target", F.col("pattern")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    judged = urls.join(best, "url", "left")
    return rows.join(judged, "url").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of `PAGE_RULES` on the URL of every row of `pages`."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
