from pyspark.sql import functions as F

from skillpulse.functions import dates, salary, skills, text

TERMS = [("node.js", "nodejs"), ("node", "nodejs"), ("js", "javascript"), ("mysql", "mysql"), ("sql", "sql"),
         ("k8s", "kubernetes"), ("kubernetes", "kubernetes"), ("c++", "c++"), ("ci/cd", "cicd"),
         ("machine learning", "machine learning")]


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_salary(spark):
    got = _one(spark, salary.parse_salary("s"),
               ["300000 - 500000 KZT", "от 300 000 KZT", "по договорённости", None, ""])
    assert got == [400000.0, 150.0, None, None, None]


def test_mask_outliers(spark):
    df = spark.createDataFrame([(49999.0,), (50000.0,), (10000000.0,), (10000001.0,), (None,)], "x double")
    assert [r[0] for r in df.select(salary.mask_outliers("x")).collect()] == [None, 50000.0, 10000000.0, None, None]


def test_format_salary(spark):
    df = spark.createDataFrame([((0, 500000, "KZT"),), ((100, 200, "USD"),), ((300, None, "KZT"),), (None,)],
                               "s struct<`from`:bigint,`to`:bigint,currency:string>")
    got = [r[0] for r in df.select(salary.format_salary("s")).collect()]
    assert got == ["до 500000 KZT", "100 - 200 USD", "от 300 KZT", ""]


def test_parse_publish_date(spark):
    got = _one(spark, dates.parse_publish_date("s"), ["5-3-2024", "05-03-2024", "31-02-2024", "2024-03-05", "вчера", None])
    assert [str(d) if d else None for d in got] == ["2024-03-05", "2024-03-05", None, None, None, None]


def test_iso_week_year(spark):
    df = spark.createDataFrame([("2024-12-30",), ("2024-01-01",)], "s string").select(F.to_date("s").alias("d"))
    rows = df.select(dates.iso_year("d"), dates.iso_week("d")).collect()
    assert [tuple(r) for r in rows] == [(2025, 1), (2024, 1)]


def test_iso_timestamp_to_day_month_year(spark):
    got = _one(spark, dates.iso_to_day_month_year("s"), ["2024-03-05T01:30:00+0500", "soon", None])
    assert got == ["05-03-2024", "soon", ""]


def test_strip_html_and_normalize(spark):
    assert _one(spark, text.strip_html("s"), ["<li>java</li><li>sql</li>", None, " a   b "]) == ["javasql", "", "a b"]
    assert _one(spark, text.normalize_text("s"), ["CI/CD, C++ & C#", "Ёлка  <b>SQL</b>"]) == ["ci cd c++ c#", "лка sql"]


def test_word_count(spark):
    assert _one(spark, text.word_count("s"), ["", "a b  c".replace("  ", " ")]) == [0, 3]


def test_match_skills(spark):
    got = _one(spark, skills.match_skills("s", TERMS),
               ["node.js", "mysql", "k8s kubernetes", "c++17", "ci/cd", "", "big machine learning team"])
    assert got == [["javascript", "nodejs"], ["mysql"], ["kubernetes"], [], ["cicd"], [], ["machine learning"]]


def test_classify_title(spark):
    rules = [("ui", "Designer"), ("разработчик", "Developer"), ("ml", "ML Engineer"), ("recruiter", "HR Manager")]
    got = _one(spark, skills.classify_title("s", rules), ["Recruiter", "ML РАЗРАБОТЧИК", "Повар", None])
    assert got == ["Designer", "Developer", "Other", "Other"]


def test_words_of_normalized_text_are_cut_at_every_other_character(spark):
    kept = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+#.") | {chr(c) for c in range(0x410, 0x450)}
    points = [*range(1, 0xD800), *range(0xE000, 0x10000), 0x1F600, 0x10FFFF]
    found = _one(spark, text.normalize_text("s"), [f"x{chr(c)}x" for c in points])
    assert found == [f"x{chr(c).lower() if chr(c) in kept else ' '}x" for c in points]
    assert "[^" not in text.SEPARATORS  # Java tests a negated class several times slower


def test_plain_terms_are_looked_up_at_once(spark):
    terms = [*TERMS, *[(f"term{i}", f"skill{i % 7}") for i in range(50)], ("go", "golang"), ("go", "game of go")]
    df = spark.createDataFrame([("go term3 термin xterm4 term11.",), ("Xgo, node.js",), ("no",), (None,)], "s string")
    found = df.select(skills.match_skills("s", terms).alias("x"))
    assert found.collect()[0]["x"] == ["game of go", "golang", "skill3", "skill4"]
    assert found.collect()[1]["x"] == ["game of go", "golang", "javascript", "nodejs"]
    assert found.collect()[3]["x"] == []
    # Only terms with other characters than letters and digits have a regex of their own.
    assert found._jdf.queryExecution().analyzed().toString().count("RLIKE") == 4


def test_only_words_of_the_dictionary_are_taken_from_a_text(spark):
    terms = [("java", "java"), ("javascript", "js"), ("go", "golang"), ("c", "c"), ("питон", "python")]
    texts = ["javascript", "java script", "xjava java1 питоны", "c++ go.c", "go go питон\njava", "ago"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    found = df.select(skills.match_skills("s", terms).alias("x"))
    assert [r["x"] for r in found.collect()] == [["js"], ["java"], [], ["c", "golang"], ["golang", "java", "python"], []]
    # Comparing every word of a text with the whole dictionary took a third of the time of matching.
    assert "array_intersect" not in found._jdf.queryExecution().analyzed().toString()
