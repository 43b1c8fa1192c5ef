"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a complete query over views named after the input tables (posts, comments,
threads, lexicon, modifiers). The test suite runs them in DuckDB and compares the results with the
Spark jobs. Doubles are rounded to six places on the Spark side before comparison.
"""

# Unicode white space for RE2 (DuckDB): \s misses \v, U+0085 and the space separators.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"

CURRENT_POSTS_CTE = """
current_posts AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY snapshot_ts DESC, post_row_id DESC) = 1
)"""

CLEANED_POSTS_CTE = CURRENT_POSTS_CTE + """,
cleaned AS (
  SELECT post_id, subreddit, title, text, author, score, num_comments, created_utc, url, permalink,
         concat(coalesce(title, ''), ' ', coalesce(text, '')) AS full_text,
         coalesce(trim(regexp_replace(regexp_replace(lower(concat(coalesce(title, ''), ' ', coalesce(text, ''))),
                  '<[^>\\n]*>', '', 'g'), '""" + _WS + """+', ' ', 'g')), '') AS clean_text
  FROM current_posts
),
cleaned_posts AS (
  SELECT *,
         trim(nullif(regexp_extract(clean_text, '"([^"]+)"', 1), '')) AS song,
         trim(nullif(regexp_extract(clean_text, '(?:by|from) ([a-z0-9 .''ıſ-]+)', 1), '')) AS artist
  FROM cleaned
)"""

TREND_CTE = CLEANED_POSTS_CTE + """,
tagged AS (
  SELECT *,
         array_to_string(list_filter(['trend', 'trending', 'viral', 'tiktok', 'blowing up', 'blow up',
           'charting', 'billboard', 'hit', 'popular', 'streaming boost', 'going viral', 'exploding',
           'hot', 'number one', 'rising', 'breakout', 'new hit', 'buzz', 'hype', 'hyped', 'fresh'],
           lambda k: contains(clean_text, k)), ', ') AS trend_keywords,
         CASE WHEN score > 500 OR num_comments > 200 THEN 'TRENDING'
              WHEN score > 200 OR num_comments > 80 THEN 'EMERGING'
              WHEN score > 50 THEN 'STABLE' ELSE 'LOW' END AS engagement_label,
         CAST(0.7 AS DOUBLE) * CAST(score AS DOUBLE) + CAST(0.3 AS DOUBLE) * CAST(num_comments AS DOUBLE)
           AS engagement_score
  FROM cleaned_posts
),
trend AS (
  SELECT post_id, subreddit, title, text, author, score, num_comments, created_utc, url, permalink,
         full_text, clean_text, song, artist, trend_keywords, engagement_label, engagement_score
  FROM tagged WHERE song IS NOT NULL OR trend_keywords <> ''
)"""

TREND_DATASET_SQL = "WITH " + TREND_CTE + "\nSELECT * FROM trend"

CLEAN_POSTS_SQL = ("WITH " + CLEANED_POSTS_CTE +
                   "\nSELECT post_id, full_text, clean_text, song, artist FROM cleaned_posts")

POST_ENGAGEMENT_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT post_id, score, num_comments,
       CASE WHEN score > 500 OR num_comments > 200 THEN 'TRENDING'
            WHEN score > 200 OR num_comments > 80 THEN 'EMERGING'
            WHEN score > 50 THEN 'STABLE' ELSE 'LOW' END AS engagement_label,
       CAST(0.7 AS DOUBLE) * CAST(score AS DOUBLE) + CAST(0.3 AS DOUBLE) * CAST(num_comments AS DOUBLE)
         AS engagement_score
FROM current_posts"""


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm_permalink(expr: str) -> str:
    p = _strip(expr)
    return f"coalesce(CASE WHEN starts_with({p}, '/') THEN 'https://www.reddit.com' || {p} ELSE {p} END, '')"


LATEST_COMMENTS_CTE = """
latest_comments AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) = 1
)"""

TREND_COMMENTS_CTE = TREND_CTE + "," + LATEST_COMMENTS_CTE + """,
trend_comments AS (
  SELECT t.post_id, """ + _norm_permalink("t.permalink") + """ AS permalink, c.comment_id,
         CASE WHEN c.comment_author IS NULL OR c.comment_author = '' THEN '[deleted]'
              ELSE c.comment_author END AS comment_author
  FROM trend t JOIN latest_comments c ON c.post_id = t.post_id
)"""

COLLECT_LISTINGS_SQL = """
WITH chosen AS (SELECT * FROM posts WHERE subreddit IN ('Music', 'PopHeads', 'HipHopHeads')),
latest AS (SELECT subreddit, max(snapshot_ts) AS snapshot_ts FROM chosen GROUP BY subreddit),
listed AS (SELECT c.* FROM chosen c JOIN latest l ON c.subreddit = l.subreddit AND c.snapshot_ts = l.snapshot_ts
           WHERE c.listing_rank <= 200)
SELECT subreddit, title, score, num_comments, created_utc, url, post_id, author, text, permalink, listing_rank
FROM listed QUALIFY row_number() OVER (PARTITION BY subreddit, post_id ORDER BY post_row_id DESC) = 1"""

VALIDATE_POSTS_SQL = """
SELECT post_row_id, post_id, reason IS NULL AS valid, reason FROM (
  SELECT post_row_id, post_id,
         nullif(concat_ws(', ',
           CASE WHEN subreddit IS NULL THEN 'subreddit' END,
           CASE WHEN title IS NULL THEN 'title' END,
           CASE WHEN score IS NULL THEN 'score' END,
           CASE WHEN num_comments IS NULL THEN 'num_comments' END,
           CASE WHEN permalink IS NULL OR """ + _strip("permalink") + """ = '' THEN 'permalink' END), '') AS reason
  FROM posts)"""

UPSERT_LATEST_POSTS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
seen AS (SELECT post_id, min(snapshot_ts) AS first_seen, count(DISTINCT snapshot_ts) AS times_seen
         FROM posts GROUP BY post_id)
SELECT c.post_id, post_row_id, subreddit, title, text, author, score, num_comments, created_utc, url,
       permalink, listing_rank, snapshot_ts, first_seen, times_seen
FROM current_posts c JOIN seen s ON c.post_id = s.post_id"""

CONFORM_POSTS_SQL = ("SELECT post_row_id, " + _strip("post_id") +
                     " AS post_id, coalesce(author, '[deleted]') AS post_author FROM posts")

REPEATED_POST_URLS_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT url, count(DISTINCT post_id) AS posts, count(DISTINCT subreddit) AS communities
FROM current_posts WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT post_id) >= 2"""

CONFORM_COMMENTS_SQL = ("SELECT DISTINCT comment_id, ingested_at, " + _strip("post_id") +
                        " AS post_id, coalesce(comment_author, '[deleted]') AS comment_author FROM comments")

RESOLVE_POST_KEY_SQL = "SELECT DISTINCT comment_id, ingested_at, comment_id AS permalink FROM comments"

TREND_COMMENTS_SQL = "WITH " + TREND_COMMENTS_CTE + "\nSELECT * FROM trend_comments"

ATTACH_POST_AUTHOR_SQL = "WITH " + CURRENT_POSTS_CTE + "," + LATEST_COMMENTS_CTE + """
SELECT c.comment_id, c.post_id, coalesce(p.author, '[deleted]') AS post_author,
       coalesce(c.comment_author, '[deleted]') AS comment_author
FROM latest_comments c LEFT JOIN current_posts p ON p.post_id = c.post_id"""

ORPHAN_COMMENTS_SQL = """
SELECT post_id, count(DISTINCT comment_id) AS comments, count(DISTINCT comment_author) AS commenters,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM comments c WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = c.post_id)
GROUP BY post_id"""

USER_ACTIVITY_SQL = "WITH " + CURRENT_POSTS_CTE + "," + LATEST_COMMENTS_CTE + """,
authored AS (SELECT author AS u, count(*) AS posts_authored FROM current_posts
             WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author),
mine AS (SELECT comment_author AS u, post_id, subreddit, created_utc FROM latest_comments
         WHERE comment_author IS NOT NULL AND comment_author <> '[deleted]'),
commented AS (SELECT u, count(*) AS comments, count(DISTINCT post_id) AS posts_commented,
                     count(DISTINCT subreddit) AS communities, min(created_utc) AS first_comment,
                     max(created_utc) AS last_comment FROM mine GROUP BY u),
own AS (SELECT m.u, count(*) AS self_comments FROM mine m
        JOIN current_posts p ON p.post_id = m.post_id AND p.author = m.u GROUP BY m.u),
users AS (SELECT u FROM authored UNION SELECT u FROM commented)
SELECT users.u AS "user", coalesce(posts_authored, 0) AS posts_authored, coalesce(comments, 0) AS comments,
       coalesce(posts_commented, 0) AS posts_commented, coalesce(communities, 0) AS communities,
       first_comment, last_comment, coalesce(self_comments, 0) AS self_comments
FROM users LEFT JOIN authored a ON a.u = users.u LEFT JOIN commented c ON c.u = users.u
LEFT JOIN own o ON o.u = users.u"""

REPLY_DEPTH_SQL = "WITH RECURSIVE " + LATEST_COMMENTS_CTE + """,
tree AS (
  SELECT comment_id, 0 AS depth, comment_id AS root_id FROM latest_comments WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.comment_id, t.depth + 1, t.root_id
  FROM latest_comments c JOIN tree t ON c.parent_id = 't1_' || t.comment_id
)
SELECT c.comment_id, c.post_id, t.depth, t.root_id, t.comment_id IS NULL AS broken
FROM latest_comments c LEFT JOIN tree t ON t.comment_id = c.comment_id"""

DAILY_TREND_POSTS_SQL = "WITH " + TREND_CTE + """
SELECT subreddit, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day,
       count(*) AS posts, count(song) AS with_song, avg(engagement_score) AS avg_engagement,
       count(*) FILTER (WHERE engagement_label = 'TRENDING') AS trending
FROM trend GROUP BY ALL"""

SONG_ARTIST_MENTIONS_SQL = "WITH " + TREND_CTE + """
SELECT song, artist, count(*) AS mentions, count(DISTINCT subreddit) AS communities,
       avg(engagement_score) AS avg_engagement
FROM trend WHERE song IS NOT NULL AND song <> '' GROUP BY song, artist"""

GRAPH_CTE = TREND_COMMENTS_CTE + """,
post_authors AS (SELECT post_id, coalesce(author, '[deleted]') AS post_author FROM current_posts),
graph_nodes AS (
  SELECT u AS "user", bool_or(a) AS is_author, bool_or(c) AS is_commenter FROM (
    SELECT post_author AS u, true AS a, false AS c FROM post_authors
    UNION ALL SELECT comment_author, false, true FROM trend_comments) GROUP BY u),
directed AS (
  SELECT coalesce(pa.post_author, '[deleted]') AS author, tc.comment_author AS commenter, count(*) AS n
  FROM trend_comments tc LEFT JOIN post_authors pa ON pa.post_id = tc.post_id
  WHERE tc.comment_author <> '[deleted]' AND tc.comment_author <> ''
    AND tc.comment_author <> coalesce(pa.post_author, '[deleted]')
  GROUP BY ALL),
author_edges AS (
  SELECT least(author, commenter) AS src, greatest(author, commenter) AS dst, CAST(sum(n) AS BIGINT) AS weight
  FROM directed GROUP BY ALL),
members AS (SELECT DISTINCT post_id, comment_author AS u FROM trend_comments),
co_edges AS (
  SELECT a.u AS src, b.u AS dst, count(*) AS weight
  FROM members a JOIN members b ON a.post_id = b.post_id AND a.u < b.u GROUP BY ALL),
edges AS (
  SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight, min(type) AS type FROM (
    SELECT src, dst, weight, 'author_comment' AS type FROM author_edges
    UNION ALL SELECT src, dst, weight, 'co_comment' FROM co_edges) GROUP BY src, dst)"""

GRAPH_NODES_SQL = "WITH " + GRAPH_CTE + "\nSELECT * FROM graph_nodes"
AUTHOR_COMMENT_EDGES_SQL = "WITH " + GRAPH_CTE + "\nSELECT * FROM author_edges"
CO_COMMENT_EDGES_SQL = "WITH " + GRAPH_CTE + "\nSELECT * FROM co_edges"
INTERACTION_EDGES_SQL = "WITH " + GRAPH_CTE + "\nSELECT * FROM edges"
GRAPH_SIZE_SQL = "WITH " + GRAPH_CTE + """
SELECT (SELECT count(*) FROM graph_nodes) AS nodes, (SELECT count(*) FROM edges) AS edges"""

# Sentiment rules restated in SQL (see trendlens.operators.sentiment for the rules).
_PUNCT = "".join("\\" + ch for ch in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~").replace("'", "''")
SCORED_RECORDS_CTE = """
records AS (SELECT DISTINCT comment_id, ingested_at, post_id, body FROM comments),
prepared AS (
  SELECT comment_id, ingested_at, post_id, body,
         body IS NULL OR """ + _strip("body") + """ = '' AS blank,
         coalesce(regexp_matches(body, '\\p{Ll}'), false) AS has_lower,
         coalesce(least(length(body) - length(replace(body, '!', '')), 4) * 0.292
           + CASE WHEN length(body) - length(replace(body, '?', '')) BETWEEN 2 AND 3
                  THEN (length(body) - length(replace(body, '?', ''))) * 0.18
                  WHEN length(body) - length(replace(body, '?', '')) > 3 THEN 0.96 ELSE 0 END, 0) AS e,
         list_filter(list_transform(regexp_split_to_array(coalesce(body, ''), '""" + _WS + """+'),
                     lambda t: regexp_replace(t, '^[""" + _PUNCT + """]+|[""" + _PUNCT + """]+$', '', 'g')),
                     lambda t: t <> '') AS raw
  FROM records),
tokens AS (
  SELECT comment_id, ingested_at, post_id, blank, has_lower, e, len(raw) AS ntok,
         coalesce(list_position(list_transform(raw, lambda t: lower(t)), 'but'), 0) AS but_pos,
         unnest(raw) AS word, unnest(generate_series(1, len(raw))) AS i, raw
  FROM prepared),
valued AS (
  SELECT t.comment_id, t.ingested_at, t.post_id, t.i, lx.valence AS v0,
         CASE WHEN lx.valence < 0 THEN -1.0 ELSE 1.0 END
         * (abs(lx.valence)
            + CASE WHEN t.has_lower AND t.word = upper(t.word) AND t.word <> lower(t.word) THEN 0.733 ELSE 0 END
            + CASE WHEN m1.kind IN ('booster', 'dampener') THEN m1.weight ELSE 0 END
            + CASE WHEN m2.kind IN ('booster', 'dampener') THEN m2.weight * 0.95 ELSE 0 END
            + CASE WHEN m3.kind IN ('booster', 'dampener') THEN m3.weight * 0.9 ELSE 0 END)
         * CASE WHEN m1.kind = 'negator' THEN m1.weight ELSE 1 END
         * CASE WHEN m2.kind = 'negator' THEN m2.weight ELSE 1 END
         * CASE WHEN m3.kind = 'negator' THEN m3.weight ELSE 1 END
         * CASE WHEN t.but_pos > 0 AND t.i < t.but_pos THEN 0.5
                WHEN t.but_pos > 0 AND t.i > t.but_pos THEN 1.5 ELSE 1 END AS v
  FROM tokens t JOIN lexicon lx ON lx.token = lower(t.word)
  LEFT JOIN modifiers m1 ON t.i > 1 AND m1.token = lower(t.raw[t.i - 1])
  LEFT JOIN modifiers m2 ON t.i > 2 AND m2.token = lower(t.raw[t.i - 2])
  LEFT JOIN modifiers m3 ON t.i > 3 AND m3.token = lower(t.raw[t.i - 3])),
sums AS (
  SELECT p.comment_id, p.ingested_at, p.post_id, p.blank, p.e, len(p.raw) AS ntok,
         round(coalesce(sum(v.v), 0), 9) AS s,
         coalesce(sum(CASE WHEN v.v > 0 THEN v.v + 1 END), 0) AS pm,
         coalesce(sum(CASE WHEN v.v < 0 THEN -v.v + 1 END), 0) AS nm,
         count(CASE WHEN v.v <> 0 THEN 1 END) AS hits
  FROM prepared p LEFT JOIN valued v ON v.comment_id = p.comment_id AND v.ingested_at = p.ingested_at
  GROUP BY ALL),
masses AS (
  SELECT *, CASE WHEN s > 0 THEN s + e WHEN s < 0 THEN s - e ELSE s END AS se,
         CASE WHEN round(pm, 9) > round(nm, 9) THEN pm + e ELSE pm END AS pos_m,
         CASE WHEN round(nm, 9) > round(pm, 9) THEN nm + e ELSE nm END AS neg_m,
         CAST(ntok - hits AS DOUBLE) AS neu_m
  FROM sums),
scored_records AS (
  SELECT comment_id, ingested_at, post_id,
         CASE WHEN blank THEN 0 WHEN pos_m + neg_m + neu_m > 0 THEN round(neg_m / (pos_m + neg_m + neu_m), 3) ELSE 0 END AS neg,
         CASE WHEN blank THEN 1 WHEN pos_m + neg_m + neu_m > 0 THEN round(neu_m / (pos_m + neg_m + neu_m), 3) ELSE 0 END AS neu,
         CASE WHEN blank THEN 0 WHEN pos_m + neg_m + neu_m > 0 THEN round(pos_m / (pos_m + neg_m + neu_m), 3) ELSE 0 END AS pos,
         CASE WHEN blank THEN 0 ELSE round(se / sqrt(se * se + 15), 4) END AS compound
  FROM masses)"""

SCORE_COMMENTS_SQL = "WITH " + SCORED_RECORDS_CTE + "\nSELECT * FROM scored_records"

SENTIMENT_CTE = TREND_CTE + "," + SCORED_RECORDS_CTE + """,
latest_scores AS (
  SELECT * FROM scored_records
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) = 1),
per_post AS (
  SELECT post_id, count(*) AS comments, avg(neg) AS avg_neg, avg(neu) AS avg_neu, avg(pos) AS avg_pos,
         avg(compound) AS avg_compound FROM latest_scores GROUP BY post_id),
sentiment AS (
  SELECT t.post_id, """ + _norm_permalink("t.permalink") + """ AS permalink, t.title, t.song, t.artist,
         coalesce(p.avg_neg, 0.0) AS avg_neg, coalesce(p.avg_neu, 0.0) AS avg_neu,
         coalesce(p.avg_pos, 0.0) AS avg_pos, coalesce(p.avg_compound, 0.0) AS avg_compound,
         CASE WHEN coalesce(p.avg_compound, 0) > 0.1 THEN 'positive'
              WHEN coalesce(p.avg_compound, 0) < -0.1 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
         p.comments
  FROM trend t LEFT JOIN per_post p ON p.post_id = t.post_id),
joined AS (
  SELECT t.post_id AS post_id_x, s.post_id AS post_id_y, """ + _norm_permalink("t.permalink") + """ AS permalink,
         t.subreddit, t.title AS title_x, s.title AS title_y, t.song AS song_x, s.song AS song_y,
         t.artist AS artist_x, s.artist AS artist_y, t.score, t.num_comments, t.trend_keywords,
         t.engagement_label, t.engagement_score, s.avg_neg, s.avg_neu, s.avg_pos, s.avg_compound,
         s.sentiment_label
  FROM trend t LEFT JOIN sentiment s
    ON s.permalink = """ + _norm_permalink("t.permalink") + """ AND """ + _norm_permalink("t.permalink") + """ <> ''),
report AS (
  SELECT post_id_x, post_id_y, subreddit, song_x AS song, artist_x AS artist, trend_keywords, engagement_label,
         coalesce(CAST(score AS DOUBLE), 0) AS score, coalesce(CAST(num_comments AS DOUBLE), 0) AS num_comments,
         coalesce(engagement_score, 0) AS engagement_score, coalesce(avg_neg, 0) AS avg_neg,
         coalesce(avg_neu, 0) AS avg_neu, coalesce(avg_pos, 0) AS avg_pos, coalesce(avg_compound, 0) AS avg_compound
  FROM joined)"""

SENTIMENT_DATASET_SQL = "WITH " + SENTIMENT_CTE + """
SELECT post_id, permalink, title, song, artist, avg_neg, avg_neu, avg_pos, avg_compound, sentiment_label
FROM sentiment"""

JOIN_TREND_SENTIMENT_SQL = "WITH " + SENTIMENT_CTE + "\nSELECT * FROM joined"

COERCE_NUMERIC_SQL = "WITH " + SENTIMENT_CTE + """
SELECT post_id_x, post_id_y, score, num_comments, engagement_score, avg_neg, avg_neu, avg_pos, avg_compound
FROM report"""


def _top(key: str, count_name: str, where: str, source: str = "report") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {count_name} DESC, {key}) AS INTEGER) AS rank, {key}, {count_name}
FROM (SELECT {key}, count(*) AS {count_name} FROM {source} WHERE {where} GROUP BY {key})
ORDER BY rank LIMIT 15"""


TOP_SONGS_SQL = "WITH " + SENTIMENT_CTE + _top("song", "mentions", "song IS NOT NULL AND song <> ''")
TOP_ARTISTS_SQL = "WITH " + SENTIMENT_CTE + _top("artist", "mentions", "artist IS NOT NULL AND artist <> ''")
KEYWORD_FREQUENCY_SQL = ("WITH " + SENTIMENT_CTE + """,
tags AS (SELECT unnest(string_split(trend_keywords, ', ')) AS keyword FROM report
         WHERE trend_keywords IS NOT NULL AND trend_keywords <> '')""" + _top("keyword", "rows", "true", "tags"))
COMMUNITY_AVG_SCORE_SQL = "WITH " + SENTIMENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, subreddit) AS INTEGER) AS rank, subreddit, avg_score
FROM (SELECT subreddit, avg(score) AS avg_score FROM report WHERE subreddit IS NOT NULL GROUP BY subreddit)
ORDER BY rank LIMIT 15"""

ENGAGEMENT_SCATTER_SQL = "WITH " + SENTIMENT_CTE + """
SELECT score, num_comments, engagement_label, count(*) AS count FROM report GROUP BY ALL"""

SENTIMENT_HISTOGRAM_SQL = "WITH " + SENTIMENT_CTE + """,
bounds AS (SELECT CASE WHEN min(avg_compound) = max(avg_compound) THEN min(avg_compound) - 0.5 ELSE min(avg_compound) END AS lo,
                  CASE WHEN min(avg_compound) = max(avg_compound) THEN max(avg_compound) + 0.5 ELSE max(avg_compound) END AS hi
           FROM report HAVING count(*) > 0),
binned AS (SELECT CAST(least(greatest(floor((avg_compound - lo) / ((hi - lo) / 20)) + 1, 1), 20) AS INTEGER) AS bin
           FROM report, bounds),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 20) AS lower, lo + b.bin * ((hi - lo) / 20) AS upper,
       coalesce(n, 0) AS count
FROM bounds, (SELECT unnest(generate_series(1, 20)) AS bin) b LEFT JOIN counts c ON c.bin = b.bin"""

ENGAGEMENT_BOX_STATS_SQL = "WITH " + SENTIMENT_CTE + """,
q AS (SELECT engagement_label, count(*) AS n,
             quantile_cont(engagement_score, 0.25) AS q1, quantile_cont(engagement_score, 0.5) AS median,
             quantile_cont(engagement_score, 0.75) AS q3
      FROM report GROUP BY engagement_label)
SELECT q.engagement_label, n, q1, median, q3,
       min(CASE WHEN engagement_score >= q1 - 1.5 * (q3 - q1) THEN engagement_score END) AS whisker_low,
       max(CASE WHEN engagement_score <= q3 + 1.5 * (q3 - q1) THEN engagement_score END) AS whisker_high,
       count(CASE WHEN engagement_score < q1 - 1.5 * (q3 - q1) OR engagement_score > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM report r JOIN q ON q.engagement_label = r.engagement_label
GROUP BY q.engagement_label, n, q1, median, q3"""

_FEATURES = ["score", "num_comments", "engagement_score", "avg_neg", "avg_neu", "avg_pos", "avg_compound"]
CORRELATION_MATRIX_SQL = "WITH " + SENTIMENT_CTE + "\nSELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
    f"{'1.0' if a == b else f'corr({a}, {b})'} END AS corr FROM report"
    for a in _FEATURES for b in _FEATURES) + ")"

COMMUNITY_SENTIMENT_SUMMARY_SQL = "WITH " + SENTIMENT_CTE + """
SELECT t.subreddit, count(*) AS trend_posts, count(CASE WHEN s.comments > 0 THEN 1 END) AS scored_posts,
       avg(s.avg_compound) AS avg_compound,
       count(*) FILTER (WHERE s.sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE s.sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE s.sentiment_label = 'negative') AS negative
FROM sentiment s JOIN trend t ON t.post_id = s.post_id GROUP BY t.subreddit"""

ARTIST_SENTIMENT_SQL = "WITH " + SENTIMENT_CTE + """
SELECT t.artist, count(*) AS posts, count(CASE WHEN s.comments > 0 THEN 1 END) AS scored_posts,
       avg(CASE WHEN s.comments > 0 THEN s.avg_compound END) AS avg_compound,
       count(*) FILTER (WHERE s.comments > 0 AND s.sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE s.comments > 0 AND s.sentiment_label = 'negative') AS negative,
       avg(t.engagement_score) AS avg_engagement
FROM sentiment s JOIN trend t ON t.post_id = s.post_id
WHERE t.artist IS NOT NULL AND t.artist <> '' GROUP BY t.artist"""

KEYWORD_ENGAGEMENT_SQL = "WITH " + SENTIMENT_CTE + """
SELECT keyword, count(*) AS posts, avg(engagement_score) AS avg_engagement, avg(avg_compound) AS avg_compound,
       avg(CASE WHEN engagement_label = 'TRENDING' THEN 1.0 ELSE 0.0 END) AS share_trending
FROM (SELECT unnest(string_split(t.trend_keywords, ', ')) AS keyword, t.engagement_score, t.engagement_label,
             s.avg_compound
      FROM trend t JOIN sentiment s ON s.post_id = t.post_id WHERE t.trend_keywords <> '')
GROUP BY keyword"""

STREAM_TREND_TAGGING_SQL = """
WITH cleaned AS (
  SELECT post_row_id, post_id, subreddit, snapshot_ts, score, num_comments,
         coalesce(trim(regexp_replace(regexp_replace(lower(concat(coalesce(title, ''), ' ', coalesce(text, ''))),
                  '<[^>\\n]*>', '', 'g'), '""" + _WS + """+', ' ', 'g')), '') AS clean_text
  FROM posts),
tagged AS (
  SELECT *, trim(nullif(regexp_extract(clean_text, '"([^"]+)"', 1), '')) AS song,
         trim(nullif(regexp_extract(clean_text, '(?:by|from) ([a-z0-9 .''ıſ-]+)', 1), '')) AS artist,
         array_to_string(list_filter(['trend', 'trending', 'viral', 'tiktok', 'blowing up', 'blow up',
           'charting', 'billboard', 'hit', 'popular', 'streaming boost', 'going viral', 'exploding',
           'hot', 'number one', 'rising', 'breakout', 'new hit', 'buzz', 'hype', 'hyped', 'fresh'],
           lambda k: contains(clean_text, k)), ', ') AS trend_keywords
  FROM cleaned)
SELECT post_row_id, post_id, subreddit, snapshot_ts, song, artist, trend_keywords,
       CASE WHEN score > 500 OR num_comments > 200 THEN 'TRENDING'
            WHEN score > 200 OR num_comments > 80 THEN 'EMERGING'
            WHEN score > 50 THEN 'STABLE' ELSE 'LOW' END AS engagement_label,
       CAST(0.7 AS DOUBLE) * CAST(score AS DOUBLE) + CAST(0.3 AS DOUBLE) * CAST(num_comments AS DOUBLE)
         AS engagement_score
FROM tagged WHERE song IS NOT NULL OR trend_keywords <> ''"""

INGEST_COMMENTS_INCREMENTAL_SQL = LATEST_COMMENTS_CTE.replace("latest_comments AS", "WITH latest AS", 1) + """,
versions AS (SELECT comment_id, count(DISTINCT ingested_at) AS versions FROM comments GROUP BY comment_id)
SELECT l.*, v.versions FROM latest l JOIN versions v ON v.comment_id = l.comment_id"""

STREAM_POST_SENTIMENT_SQL = "WITH " + SCORED_RECORDS_CTE + """,
latest_scores AS (
  SELECT * FROM scored_records
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) = 1)
SELECT post_id, count(*) AS comments, avg(neg) AS avg_neg, avg(neu) AS avg_neu, avg(pos) AS avg_pos,
       avg(compound) AS avg_compound,
       CASE WHEN avg(compound) > 0.1 THEN 'positive' WHEN avg(compound) < -0.1 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
FROM latest_scores GROUP BY post_id"""

COMMENT_SENTIMENT_DAILY_SQL = "WITH " + SCORED_RECORDS_CTE + """,
latest_scores AS (
  SELECT * FROM scored_records
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) = 1),
facts AS (SELECT DISTINCT comment_id, ingested_at, subreddit, created_utc FROM comments)
SELECT f.subreddit, DATE '1970-01-01' + CAST(floor(f.created_utc / 86400) AS INTEGER) AS day,
       count(*) AS comments, avg(s.compound) AS avg_compound,
       avg(CASE WHEN s.compound > 0.1 THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN s.compound < -0.1 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM latest_scores s JOIN facts f ON f.comment_id = s.comment_id AND f.ingested_at = s.ingested_at
GROUP BY ALL"""

STREAM_UPSERT_POSTS_SQL = "SELECT post_id, post_row_id, subreddit, title, score, num_comments, snapshot_ts, " \
    "first_seen, times_seen FROM (" + UPSERT_LATEST_POSTS_SQL + ")"

_KEYWORD_LIST = """['trend', 'trending', 'viral', 'tiktok', 'blowing up', 'blow up', 'charting', 'billboard',
  'hit', 'popular', 'streaming boost', 'going viral', 'exploding', 'hot', 'number one', 'rising',
  'breakout', 'new hit', 'buzz', 'hype', 'hyped', 'fresh']"""

STREAM_KEYWORD_MENTIONS_DAILY_SQL = "WITH " + LATEST_COMMENTS_CTE + """
SELECT day, keyword, count(*) AS comments, count(DISTINCT subreddit) AS communities FROM (
  SELECT comment_id, subreddit, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day,
         unnest(list_filter(""" + _KEYWORD_LIST + """, lambda k: contains(lower(coalesce(body, '')), k))) AS keyword
  FROM latest_comments)
GROUP BY day, keyword"""

_ON_TIME = "epoch_us(ingested_at) <= (created_utc + 86400) * 1000000"
_HOUR_START = "TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(created_utc / 3600) * 3600 AS BIGINT))"

STREAM_SONG_MENTIONS_HOURLY_SQL = """
WITH on_time AS (
  SELECT * FROM comments WHERE """ + _ON_TIME + """
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) = 1),
songs AS (
  SELECT comment_id, post_id, """ + _HOUR_START + """ AS window_start,
         trim(nullif(regexp_extract(
           coalesce(trim(regexp_replace(regexp_replace(lower(body), '<[^>\\n]*>', '', 'g'), '""" + _WS + """+', ' ', 'g')), ''),
           '"([^"]+)"', 1), '')) AS song
  FROM on_time)
SELECT window_start, song, count(*) AS comments, count(DISTINCT post_id) AS posts
FROM songs WHERE song IS NOT NULL AND song <> '' GROUP BY window_start, song"""

STREAM_COMMENT_COUNTS_HOURLY_SQL = """
WITH per_comment AS (
  SELECT comment_id, bool_or(""" + _ON_TIME + """) AS on_time, max(subreddit) AS subreddit,
         min(created_utc) AS created_utc
  FROM comments GROUP BY comment_id),
authors AS (SELECT DISTINCT comment_id, comment_author FROM comments
            WHERE """ + _ON_TIME + """ AND comment_author IS NOT NULL),
windowed AS (SELECT *, """ + _HOUR_START + """ AS window_start FROM per_comment),
on_counts AS (SELECT subreddit, window_start, count(*) AS comments FROM windowed WHERE on_time GROUP BY ALL),
commenters AS (SELECT w.subreddit, w.window_start, count(DISTINCT a.comment_author) AS commenters
               FROM windowed w JOIN authors a ON a.comment_id = w.comment_id WHERE w.on_time GROUP BY ALL),
late AS (SELECT subreddit, window_start, count(*) AS late FROM windowed WHERE NOT on_time GROUP BY ALL)
SELECT o.subreddit, o.window_start, o.comments, coalesce(c.commenters, 0) AS commenters,
       coalesce(l.late, 0) AS late
FROM on_counts o
LEFT JOIN commenters c ON c.subreddit IS NOT DISTINCT FROM o.subreddit AND c.window_start = o.window_start
LEFT JOIN late l ON l.subreddit IS NOT DISTINCT FROM o.subreddit AND l.window_start = o.window_start"""

JOIN_ON_TITLE_SQL = "WITH " + SENTIMENT_CTE + """
SELECT t.post_id AS post_id_x, s.post_id AS post_id_y, t.title, t.song AS song_x, t.artist AS artist_x,
       t.score, t.num_comments, t.engagement_score, s.avg_compound, s.sentiment_label
FROM trend t LEFT JOIN sentiment s ON s.title = t.title"""

JOIN_ON_ORDINAL_SQL = "WITH " + SENTIMENT_CTE + """,
l AS (SELECT row_number() OVER (ORDER BY post_id) AS ordinal, post_id, title, engagement_score FROM trend),
r AS (SELECT row_number() OVER (ORDER BY post_id) AS ordinal, post_id, title, avg_compound, sentiment_label
      FROM sentiment)
SELECT coalesce(l.ordinal, r.ordinal) AS ordinal, l.post_id, l.title, l.engagement_score,
       r.post_id AS post_id_sent, r.title AS title_sent, r.avg_compound AS avg_compound_sent,
       r.sentiment_label AS sentiment_label_sent
FROM l FULL JOIN r ON l.ordinal = r.ordinal"""

CONFORM_REPORT_COLUMNS_SQL = "WITH " + SENTIMENT_CTE + """
SELECT post_id_x, post_id_y, song_x AS song, artist_x AS artist, trend_keywords FROM joined"""

_COMMUNITY_VEC = """
categories AS (
  SELECT list_sort(list_distinct(list(subreddit)))
         || CASE WHEN count(*) FILTER (WHERE subreddit IS NULL) > 0 THEN [NULL] ELSE [] END AS cats
  FROM joined),
encoded AS (
  SELECT j.*, list_transform(c.cats, lambda k: CASE WHEN k IS NOT DISTINCT FROM j.subreddit THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
           AS community_vec
  FROM joined j, categories c)"""

ONE_HOT_COMMUNITY_SQL = "WITH " + SENTIMENT_CTE + "," + _COMMUNITY_VEC + """
SELECT post_id_x, post_id_y, subreddit, community_vec FROM encoded"""

ASSEMBLE_FEATURES_SQL = "WITH " + SENTIMENT_CTE + "," + _COMMUNITY_VEC + """
SELECT post_id_x, post_id_y,
       [coalesce(CAST(score AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(num_comments AS DOUBLE), 'NaN'::DOUBLE),
        coalesce(engagement_score, 'NaN'::DOUBLE), coalesce(avg_neg, 'NaN'::DOUBLE),
        coalesce(avg_neu, 'NaN'::DOUBLE), coalesce(avg_pos, 'NaN'::DOUBLE),
        coalesce(avg_compound, 'NaN'::DOUBLE)] || community_vec AS features,
       engagement_label AS label
FROM encoded"""

SENTIMENT_KDE_SQL = "WITH " + SENTIMENT_CTE + """,
stats AS (SELECT count(*) AS n, stddev_samp(avg_compound) * pow(count(*), -0.2) AS h,
                 min(avg_compound) AS lo, max(avg_compound) AS hi FROM report),
grid AS (SELECT CAST(p AS INTEGER) AS point,
                CASE WHEN p = 200 THEN hi ELSE lo + (p - 1) * (hi - lo) / 199 END AS x
         FROM stats, (SELECT unnest(generate_series(1, 200)) AS p) WHERE n >= 2 AND hi > lo)
SELECT g.point, g.x,
       sum(exp(-pow(g.x - r.avg_compound, 2) / (2 * s.h * s.h))) / (s.h * sqrt(2 * pi())) * (s.hi - s.lo) / 20
         AS density
FROM grid g, report r, stats s GROUP BY g.point, g.x, s.h, s.hi, s.lo"""

SONG_MENTIONS_CTE = CLEANED_POSTS_CTE + "," + LATEST_COMMENTS_CTE + """,
clean_bodies AS (
  SELECT *, trim(regexp_replace(regexp_replace(lower(coalesce(body, '')), '<[^>\\n]*>', '', 'g'), '""" + _WS + """+', ' ', 'g')) AS clean_body
  FROM latest_comments
),
song_mentions AS (
  SELECT * FROM (
    SELECT song, author AS user_name, subreddit, created_utc FROM cleaned_posts
    UNION ALL
    SELECT trim(nullif(regexp_extract(clean_body, '"([^"]+)"', 1), '')), comment_author, subreddit, created_utc FROM clean_bodies)
  WHERE song <> ''
)"""

WEEKLY_SONG_CHART_SQL = "WITH " + SONG_MENTIONS_CTE + """,
counts AS (SELECT CAST(date_trunc('week', TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(created_utc) AS BIGINT))) AS DATE) AS week,
                  song, count(*) AS mentions FROM song_mentions GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY mentions DESC) AS INTEGER) AS rank FROM counts)
SELECT r.week, r.song, r.mentions, r.rank,
       (SELECT min(p.rank) FROM ranked p WHERE p.song = r.song AND p.week = r.week - 7) AS previous_rank,
       (SELECT min(p.rank) FROM ranked p WHERE p.song = r.song AND p.week <= r.week) AS best_rank,
       (SELECT count(*) FROM ranked p WHERE p.song = r.song AND p.week <= r.week) AS weeks
FROM ranked r"""

SONG_SPREAD_SQL = "WITH " + SONG_MENTIONS_CTE + """,
firsts AS (SELECT song, subreddit, count(*) AS mentions, min(created_utc) AS first_mention
           FROM song_mentions WHERE subreddit IS NOT NULL GROUP BY ALL)
SELECT *, CAST((SELECT 1 + count(*) FROM firsts e WHERE e.song = f.song AND e.first_mention < f.first_mention) AS INTEGER) AS position,
       (first_mention - min(first_mention) OVER (PARTITION BY song)) / 3600 AS delay_hours
FROM firsts f"""

SONG_LEADERS_SQL = "WITH " + SONG_MENTIONS_CTE + """,
times AS (SELECT user_name, song, min(created_utc) AS t FROM song_mentions
          WHERE user_name NOT IN ('', '[deleted]') GROUP BY ALL),
counted AS (SELECT a.user_name, a.song, count(*) FILTER (WHERE b.t < a.t) AS earlier, count(*) FILTER (WHERE b.t > a.t) AS later
            FROM times a JOIN times b ON a.song = b.song GROUP BY ALL)
SELECT user_name AS "user", count(*) AS songs, count(*) FILTER (WHERE earlier = 0) AS started, CAST(sum(later) AS BIGINT) AS followers
FROM counted GROUP BY ALL"""

POST_GROWTH_SQL = """
WITH sightings AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id, snapshot_ts ORDER BY post_row_id DESC) = 1),
speeds AS (
  SELECT post_id, (score - lag(score) OVER w) / (epoch_us(snapshot_ts) - lag(epoch_us(snapshot_ts)) OVER w) * 3600000000 AS speed
  FROM sightings WHERE score IS NOT NULL WINDOW w AS (PARTITION BY post_id ORDER BY snapshot_ts)),
top AS (SELECT post_id, max(speed) AS top_speed FROM speeds GROUP BY ALL)
SELECT post_id, count(*) AS sightings, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       arg_max(score, snapshot_ts) FILTER (WHERE score IS NOT NULL) - arg_min(score, snapshot_ts) FILTER (WHERE score IS NOT NULL) AS score_gain,
       arg_max(num_comments, snapshot_ts) FILTER (WHERE num_comments IS NOT NULL)
         - arg_min(num_comments, snapshot_ts) FILTER (WHERE num_comments IS NOT NULL) AS comments_gain,
       any_value(top_speed) AS top_speed, min(snapshot_ts) FILTER (WHERE score > 500 OR num_comments > 200) AS trending_since
FROM sightings LEFT JOIN top USING (post_id) GROUP BY post_id"""
