"""Per-vacancy features: experience flags, skill flags, TF-IDF, encoders, scaling, group context.

Fitted state (the flag vocabulary, TF-IDF vocabulary, category codes,
medians) is a bounded summary: its size is set by a parameter or by a
categorical column's domain, never by the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import quantiles, value_places
from .skills import explode_skills

EXPERIENCE_LEVELS = {"No experience": 0, "1-3 years": 1, "3-6 years": 2, "6+ years": 3}
LABEL_COLUMNS = ["experience_clean", "city_clean", "employment", "schedule"]
ONE_HOT_COLUMNS = ["experience_clean", "schedule"]
SCALE_COLUMNS = ["salary_numeric", "text_length", "word_count"]
TOKEN = r"(?U)\w\w+"


def experience_features(clean: DataFrame) -> DataFrame:
    """Numeric experience level (unknown -1) with junior (level <= 1) and senior (>= 2) flags."""
    levels = F.create_map(*[F.lit(x) for kv in EXPERIENCE_LEVELS.items() for x in kv])
    level = F.coalesce(F.try_element_at(levels, F.col("experience_clean")), F.lit(-1)).cast("int")
    return clean.withColumn("experience_level", level).withColumns({
        "is_junior": (F.col("experience_level") <= 1).cast("int"),
        "is_senior": (F.col("experience_level") >= 2).cast("int"),
    })


def flag_name(skill: str) -> str:
    return "has_" + skill.replace(" ", "_").replace("/", "_")


def top_skill_vocabulary(with_skills: DataFrame, n: int = 30) -> list[str]:
    """The ``n`` skills named in most rows, ties by name (collected: at most ``n`` names)."""
    counts = explode_skills(with_skills.select("skills")).groupBy("skill").agg(F.count(F.lit(1)).alias("c"))
    return [r["skill"] for r in counts.orderBy(F.desc("c"), F.asc("skill")).limit(n).collect()]


def skill_flags(with_skills: DataFrame, n: int = 30, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """``skills_count`` and one 0/1 ``has_<skill>`` column per common skill."""
    vocab = list(vocabulary) if vocabulary is not None else top_skill_vocabulary(with_skills, n)
    return with_skills.withColumns({
        "skills_count": F.size("skills").cast("int"),
        **{flag_name(s): F.array_contains("skills", s).cast("int") for s in vocab},
    })


def with_terms(docs: DataFrame, text_column: str, output: str = "__terms") -> DataFrame:
    """Add unigrams (runs of two or more word characters) and adjacent-token bigrams.

    The tokens are their own column first, so the bigram lambda reads an
    array instead of re-running the tokenizer for every position.
    """
    staged = docs.withColumn("__tok", F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(TOKEN), 0))
    n = F.greatest(F.size("__tok") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("__tok", 1, n).alias("a"), F.slice("__tok", 2, n).alias("b"))
    bigrams = F.transform(pairs, lambda z: F.concat(z.getField("a"), F.lit(" "), z.getField("b")))
    return staged.withColumn(output, F.concat(F.col("__tok"), bigrams)).drop("__tok")


def tfidf_vocabulary(docs: DataFrame, text_column: str = "clean_text", max_features: int = 100,
                     min_df: int = 3, max_df: float = 0.95) -> tuple[list[tuple[str, float]], int]:
    """Fit the vocabulary: (term, idf) of the ``max_features`` most frequent kept terms, and n.

    Document and corpus frequencies come from one partial aggregate over
    the exploded terms: each row's terms are sorted and the first of every
    run of equal terms counts towards the document frequency, so the text
    is tokenized once and the terms are shuffled once.  Only the chosen
    terms reach the driver.
    """
    termed = with_terms(docs.select(text_column), text_column, "t").select(F.sort_array("t").alias("t"))
    n = docs.select(text_column).count()
    marked = F.transform("t", lambda x, i: F.struct(
        x.alias("term"), ((i == 0) | (F.col("t")[i - 1] != x)).cast("long").alias("first")))
    counts = termed.select(F.explode(marked).alias("e")).groupBy(F.col("e.term").alias("term")).agg(
        F.sum("e.first").alias("df"), F.count(F.lit(1)).alias("tf")
    )
    kept = counts.where((F.col("df") >= min_df) & (F.col("df") <= max_df * n))
    top = kept.orderBy(F.desc("tf"), F.asc("term")).limit(max_features).collect()
    vocab = sorted(
        (r["term"], math.log((1 + n) / (1 + r["df"])) + 1.0) for r in top
    )
    return vocab, n


def with_tfidf_weights(docs: DataFrame, vocab: Sequence[tuple[str, float]], text_column: str = "clean_text",
                       output: str = "__tfidf") -> DataFrame:
    """Add an array of (term, weight) structs per row, L2-normalized, weight > 0 only.

    Counting happens inside the row against the fixed vocabulary, so no
    document id or shuffle of the tokens is needed.  Each stage is its own
    column so the tokens are computed once per row.
    """
    if not vocab:
        return docs.withColumn(output, F.array().cast("array<struct<term:string,weight:double>>"))
    terms = [v for v, _ in vocab]
    staged = with_terms(docs, text_column).withColumn("__known", F.filter("__terms", lambda t: t.isin(terms))) \
        .drop("__terms").withColumn("__named", F.sort_array(F.array_distinct("__known")))
    # Only terms that the row holds are counted, not the whole vocabulary.
    idf = F.create_map(*[F.lit(x) for pair in vocab for x in pair])
    staged = staged.withColumn("__raw", F.transform("__named", lambda v: F.struct(
        v.alias("term"), (F.size(F.filter("__known", lambda t: t == v)) * F.element_at(idf, v)).alias("w")
    )))
    staged = staged.withColumn("__norm", F.sqrt(F.aggregate(
        "__raw", F.lit(0.0), lambda acc, x: acc + x.getField("w") * x.getField("w")
    )))
    weights = F.filter(
        F.transform("__raw", lambda x: F.struct(x.getField("term").alias("term"),
                                                F.try_divide(x.getField("w"), F.col("__norm")).alias("weight"))),
        lambda x: x.getField("weight") > 0,
    )
    return staged.withColumn(output, weights).drop("__known", "__named", "__raw", "__norm")


def tfidf(docs: DataFrame, max_features: int = 100, text_column: str = "clean_text") -> DataFrame:
    """Long form (vacancy_id, term, weight), one row per row and kept term with weight > 0."""
    vocab, _ = tfidf_vocabulary(docs, text_column, max_features)
    weighted = with_tfidf_weights(docs.select("vacancy_id", text_column), vocab, text_column)
    return weighted.select("vacancy_id", F.explode_outer("__tfidf").alias("e")).where(F.col("e").isNotNull()).select(
        "vacancy_id", F.col("e.term").alias("term"), F.col("e.weight").alias("weight")
    )


def tfidf_dense(docs: DataFrame, vocab: Sequence[tuple[str, float]], text_column: str = "clean_text",
                output: str = "tfidf") -> DataFrame:
    """Dense TF-IDF weight array in vocabulary order (for model inputs)."""
    weighted = with_tfidf_weights(docs, vocab, text_column)
    weighted = weighted.withColumn("__map", F.map_from_entries(
        F.transform("__tfidf", lambda x: F.struct(x.getField("term"), x.getField("weight")))
    ))
    dense = F.array(*[F.coalesce(F.try_element_at("__map", F.lit(v)), F.lit(0.0)) for v, _ in vocab]) \
        if vocab else F.array().cast("array<double>")
    return weighted.withColumn(output, dense).drop("__tfidf", "__map")


def category_codes(df: DataFrame, column: str) -> DataFrame:
    """0-based code of each distinct value in code-point order (null is the value 'nan')."""
    values = df.select(F.coalesce(F.col(column), F.lit("nan")).alias("category"))
    return value_places(values, "category").select("value", (F.col("rank") - 1).cast("int").alias("code"))


def label_encode(clean: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    out = clean
    for c in columns:
        codes = category_codes(clean, c).withColumnRenamed("value", f"__v_{c}").withColumnRenamed("code", f"{c}_encoded")
        out = out.withColumn(f"__v_{c}", F.coalesce(F.col(c), F.lit("nan"))).join(
            codes, f"__v_{c}", "left"
        ).drop(f"__v_{c}")
    return out


def one_hot(clean: DataFrame, columns: Sequence[str] = ONE_HOT_COLUMNS) -> DataFrame:
    """Long form (vacancy_id, column_name, value, flag) over every distinct non-null value."""
    parts = []
    for c in columns:
        values = clean.select(F.col(c).alias("value")).where(F.col("value").isNotNull()).distinct()
        # The result has a row for each vacancy and value, so this product is its size.
        parts.append(clean.select("vacancy_id", F.col(c).alias("own")).crossJoin(values).select(
            "vacancy_id", F.lit(c).alias("column_name"), "value", F.col("own").eqNullSafe(F.col("value")).cast("int").alias("flag")
        ))
    return reduce(DataFrame.union, parts)


def scale_numeric(clean: DataFrame, columns: Sequence[str] = SCALE_COLUMNS, method: str = "standard",
                  suffix: str = "_scaled") -> DataFrame:
    """Median fill, then z-score with population deviation (or min-max); constant columns give 0."""
    stacked = clean.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)])).alias("s"))
    medians = quantiles(stacked.select("s.*"), "x", {"median": 0.5}, ["i"]).agg(*[
        F.max(F.when(F.col("i") == i, F.col("median"))).alias(f"__med_{i}") for i in range(len(columns))
    ])
    filled = clean.crossJoin(F.broadcast(medians)).withColumns({
        f"__f_{i}": F.coalesce(F.col(c).cast("double"), F.col(f"__med_{i}")) for i, c in enumerate(columns)
    })
    stats = filled.agg(*[
        agg for i in range(len(columns)) for agg in (
            F.avg(f"__f_{i}").alias(f"__mean_{i}"), F.stddev_pop(f"__f_{i}").alias(f"__sd_{i}"),
            F.min(f"__f_{i}").alias(f"__min_{i}"), F.max(f"__f_{i}").alias(f"__max_{i}"),
        )
    ])
    out = filled.crossJoin(F.broadcast(stats))
    scaled = {}
    for i, c in enumerate(columns):
        x = F.col(f"__f_{i}")
        if method == "minmax":
            span = F.col(f"__max_{i}") - F.col(f"__min_{i}")
            scaled[c + suffix] = F.when(span > 0, (x - F.col(f"__min_{i}")) / span).otherwise(F.lit(0.0))
        else:
            sd = F.col(f"__sd_{i}")
            scaled[c + suffix] = F.when(sd > 0, (x - F.col(f"__mean_{i}")) / sd).otherwise(F.lit(0.0))
    out = out.withColumns(scaled)
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def group_context(clean: DataFrame) -> DataFrame:
    """Category and city salary statistics, category size and share, employer size, per row.

    Each statistic is a partial aggregate joined back on its key, so hot
    keys are combined map-side; adaptive execution picks broadcast or
    shuffle joins from the measured sizes.
    """
    total = clean.agg(F.count(F.lit(1)).alias("__total"))
    cat = clean.groupBy("job_category").agg(
        F.avg("salary_numeric").alias("category_salary_mean"),
        F.stddev_samp("salary_numeric").alias("category_salary_std"),
        F.count(F.lit(1)).alias("category_count"),
    ).where(F.col("job_category").isNotNull())
    city = clean.groupBy("city_clean").agg(F.avg("salary_numeric").alias("city_salary_mean")).where(
        F.col("city_clean").isNotNull()
    )
    emp = clean.groupBy("employer").agg(F.count(F.lit(1)).alias("employer_count")).where(F.col("employer").isNotNull())
    out = clean.join(cat, "job_category", "left").join(city, "city_clean", "left").join(emp, "employer", "left")
    out = out.crossJoin(F.broadcast(total)).withColumn("category_freq", F.col("category_count") / F.col("__total"))
    return out.drop("__total")


def seeded_rank(df: DataFrame, class_column: str, seed: int = 42, key_columns: Sequence[str] | None = None,
                bucket_bits: int = 16) -> DataFrame:
    """Exact 1-based rank of each row within its class in a seeded pseudo-random order.

    A 64-bit hash orders the rows.  Its top ``bucket_bits`` bits form
    buckets: bucket counts per class (a table of classes x buckets) give the
    rank offset of each bucket, and only rows of the same (class, bucket)
    are sorted together, so even a class holding a third of the rows is
    ranked by many tasks.  Adds ``__rank`` and ``__m`` (the class size).
    """
    cols = list(key_columns) if key_columns else df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumns({
        "__cls": F.coalesce(F.col(class_column).cast("string"), F.lit("\u0000null")),
        "__h": h,
        "__b": F.shiftright(h, 64 - bucket_bits),
    })
    counts = keyed.groupBy("__cls", "__b").agg(F.count(F.lit(1)).alias("__bn"))
    per_class = Window.partitionBy("__cls").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns({
        "__off": F.coalesce(F.sum("__bn").over(per_class), F.lit(0)),
        "__m": F.sum("__bn").over(Window.partitionBy("__cls")),
    }).drop("__bn")
    within = F.row_number().over(Window.partitionBy("__cls", "__b").orderBy("__h"))
    ranked = keyed.join(offsets, ["__cls", "__b"]).withColumn("__rank", F.col("__off") + within)
    return ranked.drop("__h", "__b", "__off")


def stratified_split(df: DataFrame, class_column: str = "job_category", test_size: float = 0.2,
                     seed: int = 42, key_columns: Sequence[str] | None = None) -> DataFrame:
    """Seeded split that puts exactly round(test_size * m) rows of every class of m rows in test."""
    ranked = seeded_rank(df, class_column, seed, key_columns)
    k = F.round(F.col("__m") * test_size, 0)
    return ranked.withColumn("split", F.when(F.col("__rank") <= k, "test").otherwise("train")).drop(
        "__rank", "__m", "__cls"
    )


def stratified_folds(df: DataFrame, class_column: str, folds: int = 5, seed: int = 42,
                     key_columns: Sequence[str] | None = None) -> DataFrame:
    """Fold 0..folds-1 per row; each class is spread over folds as evenly as possible."""
    ranked = seeded_rank(df, class_column, seed, key_columns)
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % folds).cast("int")).drop("__rank", "__m", "__cls")
