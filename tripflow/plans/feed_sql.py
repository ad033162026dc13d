"""Expected-result SQL (DuckDB dialect) for the text-feed plans, used to test them."""

from __future__ import annotations

WORD_COUNT_SQL = """SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_feed) GROUP BY word"""

TOP_WORDS_SQL = WORD_COUNT_SQL + " ORDER BY count DESC, word LIMIT 20"

FEED_TOKENS_SQL = """SELECT file_name, line_no, CAST(i AS INTEGER) AS position, pieces[i + 1] AS word
FROM (SELECT file_name, line_no, string_split(value, ' ') AS pieces,
             unnest(range(len(string_split(value, ' ')))) AS i FROM text_feed)"""

WORD_COUNT_PER_FILE_SQL = """SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_feed) GROUP BY file_name, word"""

LINES_BY_ARRIVAL_BATCH_SQL = """SELECT f.file_name, CAST(b.batch_id AS BIGINT) AS batch_id, f.value
FROM text_feed f JOIN (
  SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) - 1 AS batch_id
  FROM (SELECT file_name, min(arrived_at) AS arrived_at FROM text_feed GROUP BY file_name)
) b ON f.file_name = b.file_name"""
