"""Weekly skill demand: the central table and everything scored on it.

The weekly table has one row per (ISO week, skill).  Its size is bounded by
weeks x dictionary skills, however many postings feed it, so whole-table
statistics are one-row aggregates broadcast back, and per-skill windows
partition by skill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates

WEIGHTS = {
    "vacancy_score": 0.30,
    "salary_score": 0.25,
    "employer_score": 0.15,
    "geo_score": 0.10,
    "growth_score": 0.10,
    "competition_score": 0.10,
}

# Display names of the demand levels, lowest first.
LEVEL_LABELS_5 = ["Очень низкий", "Низкий", "Средний", "Высокий", "Очень высокий"]
LEVEL_LABELS_3 = ["Низкий", "Средний", "Высокий"]

WEEKLY_COLUMNS = [
    "year_week", "year", "week", "skill", "vacancy_count", "avg_salary",
    "unique_cities", "unique_employers", "has_salary_ratio",
]

# The 24 model inputs of the weekly table, in order.
DEMAND_FEATURES = [
    "year", "week", "avg_salary", "unique_cities", "unique_employers", "has_salary_ratio",
    "month", "quarter", "skill_encoded",
    "vacancy_count_lag1", "vacancy_count_lag2", "vacancy_count_lag3", "vacancy_count_lag4",
    "vacancy_count_rolling_2", "vacancy_count_rolling_4", "vacancy_count_rolling_8",
    "skill_avg_vacancies", "skill_std_vacancies", "skill_max_vacancies", "skill_min_vacancies",
    "skill_avg_salary", "skill_avg_employers", "vacancy_growth", "is_growing",
]


def series_window(key: str | list[str] = "skill") -> Window:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy("year", "week")


def weekly_demand(mentions: DataFrame, week_year: str = "iso") -> DataFrame:
    """Per (week, skill): count, mean salary, distinct cities and employers, salary share.

    Undated mentions are dropped.  ``week_year='calendar'`` pairs the
    calendar year with the ISO week instead of the ISO week-year.  Cities are
    a small domain, so rows are added up by city before they are shuffled.
    Distinct employers are counted on their own, from the few columns that
    this needs.
    """
    dated = mentions.where(F.col("publish_date").isNotNull())
    year = F.year("publish_date") if week_year == "calendar" else dates.iso_year("publish_date")
    dated = dated.withColumns({"year": year.cast("int"), "week": dates.iso_week("publish_date")})
    key = ["year", "week", "skill"]
    by_city = dated.groupBy(*key, "city").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("salary_numeric").alias("salaries"), F.count("salary_numeric").alias("paid"),
        F.lit(0).cast("long").alias("employers"),
    )
    employers = dated.groupBy(*key).agg(F.countDistinct("employer").alias("employers"))
    agg = by_city.unionByName(employers, allowMissingColumns=True).groupBy(*key).agg(
        F.sum("rows").alias("vacancy_count"),
        F.try_divide(F.sum("salaries"), F.sum("paid")).alias("avg_salary"),
        F.count("city").alias("unique_cities"),
        F.sum("employers").alias("unique_employers"),
        (F.sum("paid") / F.sum("rows")).alias("has_salary_ratio"),
    )
    return agg.withColumn("year_week", dates.week_label("year", "week")).select(*WEEKLY_COLUMNS)


def approx_weekly_employers(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employers per (week, skill); fully partial-aggregated."""
    dated = mentions.where(F.col("publish_date").isNotNull())
    return (
        dated.withColumns({"year": dates.iso_year("publish_date"), "week": dates.iso_week("publish_date")})
        .groupBy("year", "week", "skill")
        .agg(F.approx_count_distinct("employer", rsd).cast("long").alias("approx_employers"))
    )


def city_skill_demand(mentions: DataFrame) -> DataFrame:
    """Weekly demand split by trimmed city, the input of per-city series."""
    dated = mentions.where(F.col("publish_date").isNotNull() & F.trim("city").isNotNull())
    return (
        dated.withColumns({
            "year": dates.iso_year("publish_date"),
            "week": dates.iso_week("publish_date"),
            "city_t": F.trim("city"),
        })
        .groupBy("year", "week", F.col("city_t").alias("city"), "skill")
        .agg(
            F.count(F.lit(1)).alias("vacancy_count"),
            F.avg("salary_numeric").alias("avg_salary"),
            F.countDistinct("employer").alias("unique_employers"),
        )
    )


def _clip(c: Column, lo: float, hi: float) -> Column:
    # least/greatest skip nulls, so keep nulls explicitly.
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def demand_index(weekly: DataFrame, key: str = "skill") -> DataFrame:
    """Six sub-scores and the weighted demand index of every weekly row.

    Minimum, maximum and median run over the whole weekly table and reach
    every row through a broadcast one-row join; the previous count comes
    from a lag over each skill's rows.
    """
    v, s = F.col("vacancy_count"), F.col("avg_salary")
    e, c = F.col("unique_employers"), F.col("unique_cities")
    stats = weekly.agg(
        F.min(v).alias("__min_v"), F.max(v).alias("__max_v"),
        F.median(s).alias("__med_s"), F.max(e).alias("__max_e"), F.max(c).alias("__max_c"),
        F.max(v / (e + 1)).alias("__max_r"),
    )
    prev = F.lag(v, 1).over(series_window(key))
    df = weekly.crossJoin(F.broadcast(stats)).withColumn("__prev", prev)
    growth = ((v - F.col("__prev")) / (F.col("__prev") + 1) + 1) / 2
    df = df.withColumns({
        "vacancy_score": (v - F.col("__min_v")) / (F.col("__max_v") - F.col("__min_v") + 1),
        "salary_score": F.coalesce(_clip(s / (F.col("__med_s") + 1), 0.0, 2.0) / 2, F.lit(0.5)),
        "employer_score": F.coalesce(F.log1p(e) / F.log(F.col("__max_e") + 2), F.lit(0.0)),
        "geo_score": F.coalesce(c / (F.col("__max_c") + 1), F.lit(0.0)),
        "growth_score": F.coalesce(_clip(growth, 0.0, 1.0), F.lit(0.5)),
        "competition_score": F.coalesce(
            _clip(1 - (v / (e + 1)) / (F.col("__max_r") + 1), 0.0, 1.0), F.lit(0.5)
        ),
    })
    index = None
    for name, weight in WEIGHTS.items():
        term = F.col(name) * F.lit(weight)
        index = term if index is None else index + term
    return df.withColumn("demand_index", index).drop(
        "__min_v", "__max_v", "__med_s", "__max_e", "__max_c", "__max_r", "__prev"
    )


def level_quantiles(n_classes: int = 5) -> list[float]:
    return [0.2, 0.4, 0.6, 0.8] if n_classes == 5 else [0.33, 0.67]


def demand_level(indexed: DataFrame, n_classes: int = 5) -> DataFrame:
    """Class of each row: how many index quantile thresholds lie strictly below it."""
    qs = level_quantiles(n_classes)
    th = indexed.where(F.col("demand_index").isNotNull()).agg(
        F.percentile("demand_index", qs).alias("__th")
    )
    labels = LEVEL_LABELS_5 if n_classes == 5 else LEVEL_LABELS_3
    level = F.aggregate(
        F.col("__th"), F.lit(0), lambda acc, t: acc + F.when(t < F.col("demand_index"), 1).otherwise(0)
    )
    df = indexed.crossJoin(F.broadcast(th)).withColumn("demand_level", level.cast("int"))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.least(F.col("demand_level"), F.lit(len(labels) - 1)) + 1)
    return df.withColumn("level_label", label).drop("__th")


def demand_lags(weekly: DataFrame, lags: int = 4, key: str = "skill", prefix: str = "lag_") -> DataFrame:
    w = series_window(key)
    return weekly.withColumns({f"{prefix}{k}": F.lag("vacancy_count", k).over(w) for k in range(1, lags + 1)})


def demand_rolling(weekly: DataFrame, sizes=(2, 4, 8), key: str = "skill", prefix: str = "rolling_") -> DataFrame:
    w = series_window(key)
    return weekly.withColumns({
        f"{prefix}{k}": F.avg("vacancy_count").over(w.rowsBetween(1 - k, 0)) for k in sizes
    })


def demand_growth(weekly: DataFrame, key: str = "skill") -> DataFrame:
    prev = F.lag("vacancy_count", 1).over(series_window(key))
    growth = F.coalesce(F.try_divide(F.col("vacancy_count"), prev) - 1, F.lit(0.0))
    return weekly.withColumn("vacancy_growth", growth.cast("double")).withColumn(
        "is_growing", (F.col("vacancy_growth") > 0).cast("int")
    )


def skill_stats(weekly: DataFrame, key: str = "skill") -> DataFrame:
    """Per-skill statistics of the weekly rows joined back to each row.

    The per-skill table is bounded by the dictionary, so it is broadcast.
    """
    stats = weekly.groupBy(key).agg(
        F.avg("vacancy_count").alias("skill_avg_vacancies"),
        F.stddev_samp("vacancy_count").alias("skill_std_vacancies"),
        F.max("vacancy_count").alias("skill_max_vacancies"),
        F.min("vacancy_count").alias("skill_min_vacancies"),
        F.avg("avg_salary").alias("skill_avg_salary"),
        F.avg("unique_employers").alias("skill_avg_employers"),
    )
    return weekly.join(F.broadcast(stats), key, "left")


def skill_codes(weekly: DataFrame, key: str = "skill") -> DataFrame:
    """0-based alphabetical code of every skill (a dictionary-sized table)."""
    distinct = weekly.select(key).distinct()
    # The distinct skills are bounded by the dictionary, so one ordered
    # window over them is cheap.
    return distinct.withColumn("skill_encoded", (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def demand_features(weekly: DataFrame, n_classes: int = 5) -> DataFrame:
    """The weekly model table: index, level, lags, rolling means, skill statistics and growth.

    All windows share one partitioning on ``skill``.  Missing values become 0
    after ``skill_avg_salary`` is taken.
    """
    df = demand_level(demand_index(weekly), n_classes)
    df = df.withColumns({
        "month": (F.col("week") / 4).cast("int") + 1,
        "quarter": (F.col("week") / 13).cast("int") + 1,
    }).join(F.broadcast(skill_codes(df)), "skill", "left")
    df = demand_lags(df, 4, prefix="vacancy_count_lag")
    df = demand_rolling(df, (2, 4, 8), prefix="vacancy_count_rolling_")
    df = skill_stats(df)
    df = demand_growth(df)
    numeric = [c for c, t in df.dtypes if t in ("double", "int", "bigint", "float") and c not in ("year", "week")]
    return df.fillna(0, subset=numeric)


def temporal_split(weekly: DataFrame, n_test_weeks: int = 4) -> DataFrame:
    """Tag rows 'test' when their week is among the latest ``n_test_weeks`` observed weeks.

    Raises ``ValueError`` when there are not more distinct weeks than that.
    """
    weeks = weekly.select("year", "week").distinct()
    latest = weeks.orderBy(F.desc("year"), F.desc("week")).limit(n_test_weeks + 1).collect()
    if len(latest) <= n_test_weeks:
        raise ValueError(f"need more than {n_test_weeks} distinct weeks, found {len(latest)}")
    cut = latest[n_test_weeks - 1] if n_test_weeks > 0 else None
    if cut is None:
        return weekly.withColumn("split", F.lit("train"))
    is_test = (F.col("year") > cut["year"]) | ((F.col("year") == cut["year"]) & (F.col("week") >= cut["week"]))
    return weekly.withColumn("split", F.when(is_test, "test").otherwise("train"))


def skill_trends(levels: DataFrame, high_level: int = 3, missing_salary: str = "skip") -> DataFrame:
    """Per skill: total and mean weekly count, mean weekly salary, weeks at a high level.

    ``missing_salary='zero'`` counts weeks without a salary as 0.
    """
    sal = F.col("avg_salary") if missing_salary == "skip" else F.coalesce("avg_salary", F.lit(0.0))
    return (
        levels.groupBy("skill").agg(
            F.sum("vacancy_count").cast("long").alias("total_vacancies"),
            F.avg("vacancy_count").alias("avg_weekly_vacancies"),
            F.avg(sal).alias("avg_salary"),
            F.count_if(F.col("demand_level") >= high_level).cast("long").alias("high_demand_weeks"),
        )
        .orderBy(F.desc("total_vacancies"), F.asc("skill"))
    )


def skill_profiles(levels: DataFrame, high_level: int = 3) -> DataFrame:
    """Trend measures plus mean demand index; weeks without a salary count as 0."""
    return levels.groupBy("skill").agg(
        F.sum("vacancy_count").cast("long").alias("total_vacancies"),
        F.avg("vacancy_count").alias("avg_weekly_vacancies"),
        F.avg(F.coalesce("avg_salary", F.lit(0.0))).alias("avg_salary"),
        F.count_if(F.col("demand_level") >= high_level).cast("long").alias("high_demand_weeks"),
        F.avg("demand_index").alias("avg_demand_index"),
    )


def top_skills(weekly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` skills with the largest total weekly count, ranked from 1."""
    totals = weekly.groupBy("skill").agg(F.sum("vacancy_count").cast("long").alias("total_vacancies"))
    top = totals.orderBy(F.desc("total_vacancies"), F.asc("skill")).limit(n)
    # At most n rows remain, so a global ranking window is cheap here.
    w = Window.orderBy(F.desc("total_vacancies"), F.asc("skill"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "skill", "total_vacancies")


def top_skill_series(indexed: DataFrame, skills: list[str] | None = None, n: int = 8) -> DataFrame:
    """Demand index series of the given skills, or of the top ``n`` by total count."""
    chosen = (
        indexed.sparkSession.createDataFrame([(s,) for s in skills], "skill string")
        if skills is not None else top_skills(indexed, n).select("skill")
    )
    return indexed.join(F.broadcast(chosen), "skill", "left_semi").select(
        "year_week", "year", "week", "skill", "demand_index"
    )
