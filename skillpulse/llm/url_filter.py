"""Judge URLs by host and path rules through hashed expressions.

Every URL is expanded into the host suffixes and path prefixes that a rule
could name.  Expressions and rules meet in an equi-join on a short hash
prefix; the full digest then confirms the match and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: (host, path, verdict): a rule covers its host, all subdomains, and every path that starts with its path.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

HASH_PREFIX_HEX = 8  # 32 bits travel through the join; the rest of the digest confirms

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table with the columns host, path and verdict."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def _expression_digest(host: Column, path: Column) -> Column:
    # A host holds no "/", so the first slash-free part and the rest can't be confused.
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    The longest fitting rule decides (host and path together; at equal length
    the longer host, then ``block`` before ``allow``).  Rows without a fitting
    rule, null URLs and text without ``://`` get a null rule and ``default``.
    Repeated rows stay repeated.  Columns of the input named like a result
    column are replaced.  Rules with a null host, path or verdict are ignored.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rules = rules.dropna().withColumn("labels", F.size(F.split("rule_host", r"\.")))
    # Only suffixes and prefixes as long as some rule's can match: two short lists of small numbers.
    shape = rules.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set(F.length("rule_path")))).first()
    label_counts = F.array(*map(F.lit, shape[0])).cast("array<int>")
    path_lengths = F.array(*map(F.lit, shape[1])).cast("array<int>")

    # A popular URL is expanded and judged once.
    expanded = (
        urls.select(F.col(url_column).alias("judged_url")).dropna().distinct()
        .select("judged_url", host_of(F.col("judged_url")).alias("host"), path_of(F.col("judged_url")).alias("path"))
        .withColumn("parts", F.split("host", r"\."))
        .withColumn("n_parts", F.explode(F.filter(label_counts, lambda n: n <= F.size("parts"))))
        .withColumn("n_path", F.explode(F.filter(path_lengths, lambda n: n <= F.length("path"))))
        .select(
            "judged_url",
            _expression_digest(
                F.array_join(F.slice("parts", F.size("parts") - F.col("n_parts") + 1, F.col("n_parts")), "."),
                F.substring(F.col("path"), F.lit(1), F.col("n_path")),
            ).alias("digest"),
        )
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX_HEX))
    )
    hashed_rules = rules.withColumn("rule_digest", _expression_digest(F.col("rule_host"), F.col("rule_path"))).select(
        F.substring("rule_digest", 1, HASH_PREFIX_HEX).alias("short"),
        "rule_digest",
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"),
            F.length("rule_host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("rule_host", "rule_path").alias("rule"),
            "verdict",
        ).alias("candidate"),
    )
    decided = (
        expanded.join(hashed_rules, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("judged_url")
        .agg(F.max("candidate").alias("decision"))
    )
    added = ("host", "path", "rule", "verdict")
    # The input row travels as one struct, so its column names can't clash with the join's.
    return (
        urls.select(F.struct("*").alias("row"), F.col(url_column).alias("judged_url"))
        .join(decided, "judged_url", "left")
        .select(
            *[F.col(f"row.`{c}`") for c in urls.columns if c.lower() not in added],
            host_of(F.col("judged_url")).alias("host"),
            path_of(F.col("judged_url")).alias("path"),
            F.col("decision.rule").alias("rule"),
            F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, DEFAULT_RULES)).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT page_id,
           CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
    FROM parsed
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), fitting AS (
    SELECT page_id, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS place
    FROM split JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT s.page_id, s.host, s.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM split s LEFT JOIN fitting f ON f.page_id = s.page_id AND f.place = 1
"""
