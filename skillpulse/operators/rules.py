"""What skills go together, and what they pay."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.writer import write_and_reload


def skill_rules(with_skills: DataFrame, min_support: float = 0.002, min_confidence: float = 0.2) -> DataFrame:
    """Rules (known skills, suggested skill) over frequent skill sets of any size.

    ``with_skills`` has one row for each vacancy with its array ``skills``;
    rows without skills count towards the shares.  MLlib's FP-growth finds
    the frequent sets, each in many tasks at once.  Returns known (names in
    code-point order, joined by ', '), suggested, vacancies (rows naming all
    of them), confidence and lift.
    """
    rows = with_skills.select(F.array_distinct("skills").alias("items"))
    n = rows.count()
    if n == 0:
        return rows.sparkSession.createDataFrame([], "known string, suggested string, vacancies long, confidence double, lift double")
    # Half a row below the least count keeps rounding from losing a set; the exact bound follows.
    least = math.ceil(min_support * n)
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / n), minConfidence=0.0).fit(rows)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("vacancies")).where(F.col("vacancies") >= min_support * n)
    sets = write_and_reload(sets, "skill-rules", "sets")
    split = sets.where(F.size("items") > 1).select("items", "vacancies", F.explode("items").alias("suggested")).withColumn(
        "known", F.array_remove("items", F.col("suggested"))
    )
    confidence = F.col("vacancies") / F.col("known_rows")
    return (
        split.join(sets.select(F.col("items").alias("known"), F.col("vacancies").alias("known_rows")), "known")
        .join(sets.where(F.size("items") == 1).select(F.col("items")[0].alias("suggested"), F.col("vacancies").alias("suggested_rows")), "suggested")
        .where(confidence >= min_confidence)
        .select(F.array_join("known", ", ").alias("known"), "suggested", "vacancies", confidence.alias("confidence"),
                (confidence / (F.col("suggested_rows") / F.lit(n))).alias("lift"))
    )


def skill_salary_premium(with_skills: DataFrame, min_frequency: int = 10) -> DataFrame:
    """Pay where a skill is named against pay without it at equal experience.

    One pass counts rows and salaries for each experience level and skill, and
    for each level as a whole; what doesn't name a skill is the difference, so
    no row is repeated for skills it lacks.  A level counts for a skill only if
    it has paid rows with and without it.  Returns skill, vacancies (paid rows
    naming it there), avg_salary, expected_salary (mean pay without the skill,
    weighted alike) and premium.
    """
    salary = F.col("salary_numeric")
    # The null skill stands for the row itself.
    sums = (
        with_skills.select("experience_clean", "salary_numeric", F.explode(F.concat(F.array(F.lit(None).cast("string")), "skills")).alias("skill"))
        .groupBy("experience_clean", "skill").agg(F.count(F.lit(1)).alias("mentions"), F.count(salary).alias("paid"), F.sum(salary).alias("pay"))
    )
    sums = write_and_reload(sums, "skill-premium", "sums")
    levels = sums.where("skill IS NULL").select("experience_clean", F.col("paid").alias("all_paid"), F.col("pay").alias("all_pay"))
    named = sums.where("skill IS NOT NULL")
    frequent = named.groupBy("skill").agg(F.sum("mentions").alias("mentions")).where(F.col("mentions") >= min_frequency).select("skill")
    without = (F.col("all_pay") - F.col("pay")) / (F.col("all_paid") - F.col("paid"))
    return (
        named.join(levels, "experience_clean").join(frequent, "skill").where("paid > 0 AND all_paid > paid")
        .groupBy("skill").agg(F.sum("paid").alias("vacancies"), F.sum("pay").alias("pay"), F.sum(F.col("paid") * without).alias("expected"))
        .select("skill", "vacancies", (F.col("pay") / F.col("vacancies")).alias("avg_salary"), (F.col("expected") / F.col("vacancies")).alias("expected_salary"),
                (F.col("pay") / F.col("expected") - 1).alias("premium"))
    )
