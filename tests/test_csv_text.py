from pyspark.sql import functions as F

from fleetgauge.functions.csv_text import NULL_VALUES, LENIENT, to_csv_record
from fleetgauge.plans.staging import create_small_dataframe
from tests.support import INF, NAN, day, physical_plan


def test_quoting_regex_applies_only_to_string_columns(spark):
    rows = [
        ("a,b", 1.5, 2, day("2024-02-29")),
        ("NA", NAN, None, None),
        (None, -INF, 0, None),
        ("", None, -1, None),
    ]
    df = create_small_dataframe(
        spark, rows, "text string, amount double, number int, date date"
    )
    records_df = df.select(to_csv_record(df, df.columns, NULL_VALUES).alias("record"))
    assert physical_plan(records_df).count("RLIKE") == 1
    expected = ['"a,b",1.5,2,2024-02-29', '"NA","NaN",,', ",-Infinity,0,", '"",,-1,']
    assert [row.record for row in records_df.collect()] == expected


def test_lenient_date_parsing_allows_only_a_single_time_suffix(spark):
    valid_dates = [
        "2024-02-29",
        "2024-02-29 3:05",
        "2024-02-29T23:30:00.5+05:30",
        "2024-02-29 23:30:00 Z",
    ]
    invalid_dates = [
        "2023-02-29 10:00",
        "2024-02-29 ",
        "2024-02-29 10:00 10:00",
        "2024-02-290",
        "0000-01-01",
        "NA",
    ]
    df = create_small_dataframe(
        spark, [[text] for text in valid_dates + invalid_dates], "text string"
    )
    parsed_dates = [row[0] for row in df.select(LENIENT.date(F.col("text"))).collect()]
    assert parsed_dates == [day("2024-02-29")] * len(valid_dates) + [None] * len(
        invalid_dates
    )
