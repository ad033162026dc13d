"""Expected-result SQL (DuckDB dialect) for the person, line and JSON plans, used to test them."""

from __future__ import annotations

PEOPLE_SQL = "SELECT id, name, age, favorite_color, comments FROM people"
PEOPLE_COLOUR_LAST_SQL = "SELECT id, name, age, comments, favorite_color FROM people"
NAMES_SQL = "SELECT name FROM people"
NAME_AND_COLOUR_SQL = "SELECT name, favorite_color FROM people"
AGE_PLUS_ONE_SQL = "SELECT name, age + 1 AS age_plus_one FROM people"
OLDER_THAN_21_SQL = "SELECT id, name, age, favorite_color, comments FROM people WHERE age > 21"
TEENAGER_NAMES_SQL = "SELECT name FROM people WHERE age BETWEEN 13 AND 19"
COUNT_BY_AGE_SQL = "SELECT age, count(*) AS count FROM people GROUP BY age"

_SECOND_PIECE = "trim(string_split(value, ',')[2], ' ' || chr(9))"

TYPED_LINES_SQL = f"""SELECT string_split(value, ',')[1] AS name,
  CASE WHEN regexp_full_match({_SECOND_PIECE}, '[+-]?[0-9]+') THEN TRY_CAST({_SECOND_PIECE} AS BIGINT) END AS age
FROM people_lines"""

DYNAMIC_LINES_SQL = f"""SELECT string_split(value, ',')[1] AS name, {_SECOND_PIECE} AS age FROM people_lines"""

TEEN_LINES_SQL = f"""SELECT 'Name: ' || name AS value FROM ({TYPED_LINES_SQL}) WHERE age BETWEEN 13 AND 19"""

PROFILES_SQL = """SELECT
  CASE WHEN json_valid(value) AND json_type(value, '$.address') = 'OBJECT'
       THEN struct_pack(city := json_extract_string(value, '$.address.city'),
                        state := json_extract_string(value, '$.address.state')) END AS address,
  CASE WHEN json_valid(value) THEN json_extract_string(value, '$.name') END AS name
FROM profile_json"""
