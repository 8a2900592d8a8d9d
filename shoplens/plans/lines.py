"""Word jobs over ``text_lines`` (line_id, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import text as TX
from ..sources.tables import read_table


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.word_counts(read_table(spark, tables_dir, "text_lines"))


def running_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.running_word_counts(read_table(spark, tables_dir, "text_lines"))


# Words: split on single spaces with trailing empty pieces dropped (DuckDB dialect).
_WORDS_CTE = """
p AS (SELECT line_id, string_split(value, ' ') AS parts, value FROM text_lines),
k AS (SELECT line_id, parts,
        CASE WHEN value = '' THEN 1
             ELSE coalesce(len(parts) + 1 - nullif(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), 0), 0)
        END AS keep FROM p),
occ AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS position, parts[i] AS word FROM k, range(1, keep + 1) AS r(i))"""

WORD_OCCURRENCES_SQL = "WITH " + _WORDS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM occ GROUP BY word"""

RUNNING_WORD_OCCURRENCES_SQL = "WITH " + _WORDS_CTE + """
SELECT line_id, position, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS BIGINT) AS running
FROM occ"""
