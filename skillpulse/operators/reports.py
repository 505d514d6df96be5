"""Report tables behind the market, city, salary and distribution views."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import salary as salary_fn
from .quantiles import quantiles

# The eleven weekly measures compared in the correlation report.
CORRELATION_MEASURES = [
    "vacancy_count", "avg_salary", "unique_cities", "unique_employers", "vacancy_score", "salary_score",
    "employer_score", "geo_score", "growth_score", "competition_score", "demand_index",
]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SHARE_DIMENSIONS = {"city": "city_clean", "experience": "experience_clean", "schedule": "schedule",
                    "employment": "employment"}


def city_stats(clean: DataFrame, n: int = 8) -> DataFrame:
    """Row count and mean parsed salary (no range mask) of the ``n`` busiest cities."""
    return (
        clean.where(F.col("city_clean").isNotNull())
        .groupBy(F.col("city_clean").alias("city"))
        .agg(F.count(F.lit(1)).alias("vacancies"), F.avg(salary_fn.parse_salary("salary")).alias("avg_salary"))
        .orderBy(F.desc("vacancies"), F.asc("city"))
        .limit(n)
    )


def city_salary(clean: DataFrame, floor: float = 50_000, min_rows: int = 5, n: int = 10) -> DataFrame:
    """Mean salary above ``floor`` per trimmed city with at least ``min_rows`` such salaries; top ``n``."""
    sal = salary_fn.parse_salary("salary")
    return (
        clean.withColumn("__s", sal)
        .where((F.col("__s") > floor) & F.col("city_clean").isNotNull())
        .groupBy(F.col("city_clean").alias("city"))
        .agg(F.avg("__s").alias("avg_salary"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_rows)
        .orderBy(F.desc("avg_salary"), F.asc("city"))
        .limit(n)
    )


def salary_box_stats(clean: DataFrame, group: str = "experience_clean", floor: float = 50_000,
                     min_rows: int = 10) -> DataFrame:
    """Quartiles, whiskers, mean and deviation of salaries above ``floor`` per group.

    Quartiles are exact interpolated percentiles; the per-group statistics
    (one row per group) are joined back to find the whisker extremes.
    """
    base = clean.withColumn("__s", salary_fn.parse_salary("salary")).where(F.col("__s") > floor)
    moments = base.groupBy(F.col(group).alias("__g")).agg(F.avg("__s").alias("mean"), F.stddev_samp("__s").alias("sd"))
    keyed = quantiles(base, "__s", QUARTILES, [group]).where(F.col("n") >= min_rows).withColumnRenamed(group, "__k")
    keyed = keyed.join(moments, F.col("__k").eqNullSafe(F.col("__g"))).drop("__g")
    iqr = F.col("q3") - F.col("q1")
    within = base.join(keyed, base[group].eqNullSafe(keyed["__k"])).where(
        (F.col("__s") >= F.col("q1") - 1.5 * iqr) & (F.col("__s") <= F.col("q3") + 1.5 * iqr)
    )
    whiskers = within.groupBy("__k").agg(
        F.min("__s").alias("lower_whisker"), F.max("__s").alias("upper_whisker")
    )
    return (
        keyed.join(whiskers, "__k", "left").withColumnRenamed("__k", group)
        .select(group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "mean", "sd")
        .orderBy(F.desc("median"))
    )


def salary_by_experience_city(clean: DataFrame, floor: float = 50_000) -> DataFrame:
    """Quartiles of the parsed salaries above ``floor`` for each city and experience level that has any."""
    paid = clean.select(F.col("city_clean").alias("city"), "experience_clean", salary_fn.parse_salary("salary").alias("parsed_salary"))
    return quantiles(paid.where((F.col("parsed_salary") > floor) & F.col("city").isNotNull()), "parsed_salary", QUARTILES, ["city", "experience_clean"])


def city_map_points(clean: DataFrame, geo: DataFrame) -> DataFrame:
    """Vacancies per known city with coordinates, share of the matched total and a bubble size."""
    counts = clean.where(F.col("city_clean").isNotNull()).groupBy(F.col("city_clean").alias("city")).agg(
        F.count(F.lit(1)).alias("vacancies")
    )
    matched = counts.join(F.broadcast(geo.select("city", "lat", "lon")), "city")
    totals = matched.agg(F.sum("vacancies").alias("__total"), F.max("vacancies").alias("__max"))
    return matched.crossJoin(F.broadcast(totals)).select(
        "city", "vacancies", "lat", "lon",
        F.round(100.0 * F.col("vacancies") / F.col("__total"), 1).alias("pct"),
        (10 + 55.0 * F.col("vacancies") / F.col("__max")).alias("bubble_size"),
    )


def category_shares(clean: DataFrame, dimensions: dict[str, str] = SHARE_DIMENSIONS) -> DataFrame:
    """Count and percent of rows per value of each dimension (null values left out)."""
    stacked = clean.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("value"))
        for name, col in dimensions.items()
    ])).alias("d")).select("d.dimension", "d.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("vacancies"))
    # One partition per dimension over the already aggregated (value-sized) table.
    total = F.sum("vacancies").over(Window.partitionBy("dimension"))
    return counts.withColumn("pct", 100.0 * F.col("vacancies") / total)


def correlation_matrix(indexed: DataFrame, measures: list[str] = CORRELATION_MEASURES) -> DataFrame:
    """Pearson r of every ordered pair of measures over rows where both are set, 2 decimals.

    Each weekly row is unpivoted into one (a, b, x, y) row per unordered
    pair of measures and grouped by pair, so the aggregate stays small and
    code-generated.  Constant or too-short pairs give null.
    """
    entries = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(measures) for j, b in enumerate(measures) if j >= i
    ]
    long = indexed.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    stats = long.groupBy("a", "b").agg(
        F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sa"), F.stddev_samp("y").alias("sb")
    )
    r = F.when((F.col("sa") > 0) & (F.col("sb") > 0),
               F.least(F.greatest(F.round(F.col("c") / (F.col("sa") * F.col("sb")), 2), F.lit(-1.0)), F.lit(1.0)))
    upper = stats.select("a", "b", r.alias("r"))
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    names = indexed.sparkSession.createDataFrame([(a, b) for a in measures for b in measures], "a string, b string")
    return names.join(F.broadcast(upper.unionByName(lower)), ["a", "b"], "left")


def histogram(values: DataFrame, column: str = "vacancy_count", bins: int = 40) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; empty bins count 0."""
    stats = values.agg(F.min(column).cast("double").alias("__lo"), F.max(column).cast("double").alias("__hi"))
    nb = F.when(F.col("__lo") == F.col("__hi"), F.lit(1)).otherwise(F.lit(bins))
    stats = stats.withColumn("__nb", nb).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.col("__nb"))
    idx = F.when(F.col("__w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col(column) - F.col("__lo")) / F.col("__w")).cast("int"), F.col("__nb") - 1)
    )
    counts = (
        values.where(F.col(column).isNotNull()).crossJoin(F.broadcast(stats))
        .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.where(F.col("__lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col("__nb") - 1)).alias("bin"), "__lo", "__w"
    )
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lo"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def density(values: DataFrame, column: str = "demand_index", points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid of ``points`` values.

    Each value contributes to every grid point; the per-point sums are
    partially aggregated inside each task, so only ``points`` rows per task
    reach the shuffle.
    """
    x = F.col(column).cast("double")
    stats = values.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp(x).alias("__s"), F.min(x).alias("__min"), F.max(x).alias("__max")
    ).withColumn("__h", F.col("__s") * F.pow(F.col("__n"), -0.2))
    stats = stats.withColumns({
        "__g0": F.col("__min") - 3 * F.col("__h"),
        "__step": F.when(F.lit(points) > 1, (F.col("__max") - F.col("__min") + 6 * F.col("__h")) / (points - 1)).otherwise(0.0),
    })
    g = F.col("__g0") + F.col("i") * F.col("__step")
    z = (g - x) / F.col("__h")
    kernel = F.exp(-0.5 * z * z) / (F.col("__h") * math.sqrt(2 * math.pi))
    contrib = (
        values.where(x.isNotNull()).select(x.alias(column)).crossJoin(F.broadcast(stats))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy("i").agg(F.avg(kernel).alias("density"), F.first(g).alias("x"))
    )
    return contrib.select(F.col("i").cast("int").alias("i"), "x", "density")


def classify_titles(raw: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    from ..functions.skills import classify_title

    return raw.select("vacancy_id", "title", classify_title("title", rules).alias("category"))
