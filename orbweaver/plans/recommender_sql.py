"""Reference SQL (DuckDB dialect) for the play-count jobs in ``recommender``.

Written independently of the Spark code: validity is checked field by field,
and the alias map is reduced with ``GROUP BY ... HAVING``.
"""

CANONICAL_LINES_CTE = r"""
dedup AS (
    SELECT * FROM play_log QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_no) = 1
),
cleaned AS (
    SELECT line_id, file_name, line_no,
           regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS c
    FROM dedup WHERE line IS NOT NULL
),
valid AS (
    SELECT line_id, file_name, line_no,
           CAST(string_split(c, ' ')[1] AS INTEGER) AS "user",
           CAST(string_split(c, ' ')[2] AS INTEGER) AS artist,
           CAST(string_split(c, ' ')[3] AS INTEGER) AS plays
    FROM cleaned
    WHERE len(string_split(c, ' ')) = 3
      AND list_aggregate(list_transform(string_split(c, ' '), lambda x: regexp_full_match(x, '[+-]?[0-9]+')), 'bool_and')
      AND list_aggregate(list_transform(string_split(c, ' '),
                                        lambda x: TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647), 'bool_and')
),
alias_rows AS (SELECT DISTINCT bad_id, good_id FROM artist_alias),
amap AS (
    SELECT bad_id, min(good_id) AS good_id
    FROM alias_rows
    WHERE bad_id IS NOT NULL AND good_id IS NOT NULL AND bad_id <> good_id
    GROUP BY bad_id HAVING count(DISTINCT good_id) = 1
),
canon AS (
    SELECT v.line_id, v.file_name, v.line_no, v."user", CAST(coalesce(a.good_id, v.artist) AS INTEGER) AS artist, v.plays
    FROM valid v LEFT JOIN amap a ON v.artist = a.bad_id
)"""

INGEST_PLAY_COUNTS = f"""WITH {CANONICAL_LINES_CTE}
SELECT line_id, file_name, line_no, "user", artist, plays FROM valid"""

VALIDATED_ARTIST_ALIASES = f"""WITH {CANONICAL_LINES_CTE}
SELECT bad_id, good_id FROM amap"""

CANONICAL_ARTIST_LINES = f"""WITH {CANONICAL_LINES_CTE}
SELECT line_id, "user", artist, plays FROM canon"""

DISTINCT_ITEMS = f"""WITH {CANONICAL_LINES_CTE}
SELECT artist, CAST(row_number() OVER (ORDER BY artist) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT artist FROM canon)"""

ITEM_POPULARITY = f"""WITH {CANONICAL_LINES_CTE}
SELECT artist, CAST(sum(plays) AS DOUBLE) AS total FROM canon GROUP BY artist"""

USER_ITEM_SETS = f"""WITH {CANONICAL_LINES_CTE}
SELECT "user", list(artist ORDER BY artist) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM (SELECT DISTINCT "user", artist FROM canon) GROUP BY "user\""""

TAKE_USERS = f"""WITH {CANONICAL_LINES_CTE}
SELECT DISTINCT "user" FROM canon ORDER BY "user" LIMIT 20"""

HEAD_SAMPLE_LINES = """SELECT line_id, line
FROM (SELECT line_id, any_value(line) AS line FROM play_log GROUP BY line_id)
ORDER BY line_id LIMIT 1000000"""

EXPORTED_PLAY_LINES = f"""WITH {CANONICAL_LINES_CTE}
SELECT concat_ws(' ', "user", artist, plays) AS value FROM canon"""

TOP_ARTISTS = f"""WITH {CANONICAL_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY total DESC, artist) AS INTEGER) AS rank, artist, total
FROM (SELECT artist, CAST(sum(plays) AS DOUBLE) AS total FROM canon GROUP BY artist)
ORDER BY total DESC, artist LIMIT 100"""

PLAY_TOTALS_BY_USER_ARTIST = f"""WITH {CANONICAL_LINES_CTE}
SELECT "user", artist, CAST(sum(plays) AS BIGINT) AS plays_total, count(*) AS n_lines, max(file_name) AS last_file
FROM canon GROUP BY "user", artist"""

ARTIST_PLAY_TOTALS = f"""WITH {CANONICAL_LINES_CTE}
SELECT artist, CAST(sum(plays) AS DOUBLE) AS total, count(*) AS n_lines FROM canon GROUP BY artist"""

USER_TOP_ARTISTS = f"""WITH {CANONICAL_LINES_CTE}
SELECT "user", rank, artist, plays FROM (
    SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY plays DESC, artist) AS INTEGER) AS rank,
           artist, plays
    FROM (SELECT "user", artist, CAST(sum(plays) AS BIGINT) AS plays FROM canon GROUP BY "user", artist))
WHERE rank <= 10"""

SIMILAR_ARTISTS = f"""WITH {CANONICAL_LINES_CTE},
fans AS (SELECT DISTINCT "user", artist FROM canon),
sizes AS (SELECT artist, count(*) AS n FROM fans GROUP BY artist),
both_heard AS (
    SELECT a.artist, b.artist AS similar_artist, count(*) AS shared
    FROM fans a JOIN fans b ON a."user" = b."user" AND a.artist <> b.artist GROUP BY ALL
)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist) AS INTEGER) AS rank,
       similar_artist, shared, similarity
FROM (SELECT p.*, p.shared / (x.n + y.n - p.shared) AS similarity
      FROM both_heard p JOIN sizes x ON x.artist = p.artist JOIN sizes y ON y.artist = p.similar_artist)
QUALIFY rank <= 10"""

RECOMMENDED_WITH_REASONS = f"""WITH lists AS ({SIMILAR_ARTISTS}), {CANONICAL_LINES_CTE},
own AS (SELECT DISTINCT "user", artist FROM canon),
scored AS (
    SELECT o."user", l.similar_artist AS artist, sum(l.similarity) AS score,
           first(o.artist ORDER BY l.similarity DESC, o.artist) AS because
    FROM own o JOIN lists l ON l.artist = o.artist GROUP BY ALL
)
SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY round(score, 9) DESC, artist) AS INTEGER) AS rank, artist, score, because
FROM scored ANTI JOIN own USING ("user", artist)
QUALIFY rank <= 5"""

ARTIST_NAME_CONFLICTS = rf"""WITH {CANONICAL_LINES_CTE},
busy AS (
    SELECT artist, CAST(sum(plays) AS BIGINT) AS plays FROM valid GROUP BY artist HAVING sum(plays) >= 100
),
named AS (
    SELECT DISTINCT artist_id, trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' ') AS name_key FROM artist_names WHERE name IS NOT NULL
),
rivals AS (
    SELECT artist_id, name_key, plays FROM named JOIN busy ON artist = artist_id WHERE name_key <> ''
)
SELECT r.artist_id, r.name_key, r.plays, a.good_id AS mapped_to
FROM rivals r LEFT JOIN amap a ON a.bad_id = r.artist_id
WHERE EXISTS (SELECT 1 FROM rivals o WHERE o.name_key = r.name_key AND o.artist_id <> r.artist_id)"""
