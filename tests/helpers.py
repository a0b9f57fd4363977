import datetime

import duckdb

TABLES = ["registry_lines", "legacy_lines", "company_lines", "record_updates", "export_archives"]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_bag(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


def lines_df(spark, text_lines, file_name="f.csv"):
    """A raw-lines table from a list of text lines, numbered from 1."""
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(text_lines)],
                                 "file_name string, line_no bigint, line string")
