"""Tables with deviating files, made up for the tests."""

import pytest

from skillpulse.sources import vacancies

FIELDS = [f"{f.name} {f.dataType.simpleString()}" for f in vacancies.RAW_SCHEMA.fields]


def write(spark, path, row, fields=FIELDS):
    spark.createDataFrame([row], ", ".join(fields)).write.mode("append").parquet(path)


def test_every_file_must_have_all_columns(spark, scratch):
    row = (1, "", *["x"] * 11)
    write(spark, f"{scratch}/good", row), write(spark, f"{scratch}/good", row)
    assert [r.title for r in vacancies.read_vacancies(spark, f"{scratch}/good").collect()] == [None, None]
    for name, values, fields in [
        ("lacks", row[:2] + row[3:], FIELDS[:2] + FIELDS[3:]), ("more", (*row, "y"), [*FIELDS, "extra string"]),
        ("type", (1, "", 5, *row[3:]), [*FIELDS[:2], "salary bigint", *FIELDS[3:]]), ("no_id", row[1:], FIELDS[1:]),
    ]:
        write(spark, f"{scratch}/{name}", row), write(spark, f"{scratch}/{name}", values, fields)
        with pytest.raises(Exception, match="column"):
            vacancies.read_vacancies(spark, f"{scratch}/{name}").collect()
