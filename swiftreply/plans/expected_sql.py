"""DuckDB statements that state what the jobs return, used to test them.

Each constant is one DuckDB query over views named after the tables
(``posts``, ``users``, ``post_types``, ``post_feed``).  They restate every rule
independently of the Spark code: the exact date shape, integer arithmetic,
pairs from an inner join on the accepted answer id, repeats kept.  Creation
times lie after 1970, so integer division by 1000 rounds down.
"""

_DATE_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}"


def _ms(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{_DATE_SHAPE}') "
        f"THEN epoch_ms(try_strptime({column}, '%Y-%m-%dT%H:%M:%S.%g')) END"
    )


def _pairs_prefix(source: str = "posts") -> str:
    return f"""
WITH p AS (SELECT *, {_ms('creationdate')} AS ms FROM {source}),
q AS (SELECT id AS question_id, acceptedanswerid, ms AS q_ms, tags FROM p WHERE posttypeid = 1),
a AS (SELECT id AS answer_id, owneruserid, ms AS a_ms FROM p WHERE posttypeid = 2),
pairs AS (SELECT question_id, answer_id, owneruserid, q_ms, a_ms, tags
          FROM q JOIN a ON q.acceptedanswerid = a.answer_id),
kept AS (SELECT question_id, answer_id, owneruserid, q_ms, a_ms, tags,
                a_ms // 1000 - q_ms // 1000 AS delay_seconds
         FROM pairs WHERE owneruserid IS NOT NULL AND a_ms // 1000 - q_ms // 1000 > 18),
kept_ms AS (SELECT question_id, answer_id, owneruserid, a_ms, a_ms - q_ms AS delay_ms
            FROM pairs WHERE owneruserid IS NOT NULL AND a_ms - q_ms > 18000)
"""


_PAIRS = _pairs_prefix()

# The newest version of each feed post, shaped as posts.
_FEED_LATEST = """
WITH latest AS (
  SELECT * FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY version DESC) = 1
), feed_posts AS (
  SELECT post_id AS id, posttypeid, acceptedanswerid, creationdate, owneruserid, tags FROM latest
)
"""


def _ranking(kept: str = "kept", delay: str = "delay_seconds", per_minute: int = 60, min_answers: int = 2) -> str:
    return f"""
, stats AS (
  SELECT owneruserid, CAST(sum({delay}) AS DOUBLE) / ({per_minute} * count(*)) AS mean_time_delta,
         count(*) AS answers_count
  FROM {kept} GROUP BY owneruserid HAVING count(*) >= {min_answers}
)
SELECT s.owneruserid, s.mean_time_delta, s.answers_count, u.displayname, u.reputation
FROM stats s JOIN users u ON u.id = s.owneruserid
ORDER BY s.mean_time_delta, s.owneruserid
"""


def _owner_stats(kept: str, delay: str, per_minute: int) -> str:
    return f"""
SELECT owneruserid, count(*) AS answers_count, CAST(sum({delay}) AS BIGINT) AS delay_sum,
       CAST(sum({delay}) AS DOUBLE) / ({per_minute} * count(*)) AS mean_time_delta
FROM {kept} GROUP BY owneruserid
"""


QUESTIONS = f"""
WITH p AS (SELECT *, {_ms('creationdate')} AS ms FROM posts)
SELECT id AS question_id, acceptedanswerid, ms // 1000 AS q_creationdate FROM p WHERE posttypeid = 1
"""

ANSWERS = f"""
WITH p AS (SELECT *, {_ms('creationdate')} AS ms FROM posts)
SELECT id AS answer_id, ms // 1000 AS a_creationdate, owneruserid FROM p WHERE posttypeid = 2
"""

POST_TIMES = f"""
WITH p AS (SELECT *, {_ms('creationdate')} AS ms FROM posts)
SELECT id, creationdate, make_timestamp(ms * 1000) AS created_at, ms // 1000 AS epoch_seconds, ms AS epoch_ms FROM p
"""

ACCEPTED_PAIRS = _PAIRS + "SELECT question_id, answer_id, owneruserid, q_ms, a_ms FROM pairs"

RESPONSE_DELAYS = _PAIRS + (
    "SELECT question_id, answer_id, owneruserid, delay_seconds, delay_seconds / 60 AS delay_minutes FROM kept"
)

RESPONSE_DELAYS_MS = _PAIRS + (
    "SELECT question_id, answer_id, owneruserid, delay_ms, delay_ms / 60000 AS delay_minutes FROM kept_ms"
)

OWNER_STATS = _PAIRS + _owner_stats("kept", "delay_seconds", 60)

OWNER_STATS_MS = _PAIRS + _owner_stats("kept_ms", "delay_ms", 60000)

REPEAT_ANSWERERS = _PAIRS + _owner_stats("kept", "delay_seconds", 60) + " HAVING count(*) >= 2"

LEADERBOARD = _PAIRS + _ranking()

LEADERBOARD_MS = _PAIRS + _ranking("kept_ms", "delay_ms", 60000)

LEADERBOARD_TOP20 = LEADERBOARD + " LIMIT 20"

LEADERBOARD_THRESHOLDS = _PAIRS + """
, kept60 AS (SELECT * FROM kept WHERE delay_seconds > 60)
""" + _ranking("kept60", min_answers=5)

TSV_EXPORT = _PAIRS + _ranking("kept_ms", "delay_ms", 60000).replace(
    "SELECT s.owneruserid, s.mean_time_delta, s.answers_count, u.displayname, u.reputation",
    """SELECT row_number() OVER (ORDER BY s.mean_time_delta, s.owneruserid) AS line_number,
       concat_ws(chr(9), CAST(s.mean_time_delta AS VARCHAR), CAST(s.owneruserid AS VARCHAR),
                 CASE WHEN u.displayname IS NULL THEN ''
                      WHEN regexp_matches(u.displayname, '[\\t"\\r\\n]')
                      THEN '"' || replace(u.displayname, '"', '""') || '"'
                      ELSE u.displayname END,
                 CAST(s.answers_count AS VARCHAR)) AS line""",
)

FIRST_ANSWER_DELAYS = f"""
WITH p AS (SELECT *, {_ms('creationdate')} AS ms FROM posts),
by_parent AS (
  SELECT parentid AS question_id, count(*) AS answers, min(ms) AS first_ms
  FROM p WHERE posttypeid = 2 AND parentid IS NOT NULL GROUP BY parentid
),
accepted AS (SELECT id, min(ms) AS acc_ms FROM p WHERE posttypeid = 2 AND id IS NOT NULL GROUP BY id)
SELECT q.id AS question_id, b.answers,
       b.first_ms // 1000 - q.ms // 1000 AS first_answer_seconds,
       a.acc_ms // 1000 - q.ms // 1000 AS accepted_seconds
FROM p q JOIN by_parent b ON b.question_id = q.id
LEFT JOIN accepted a ON a.id = q.acceptedanswerid
WHERE q.posttypeid = 1
"""

CATALOG_SCAN = "SELECT * FROM posts"

_POST_COLUMNS = ("posttypeid", "parentid", "acceptedanswerid", "creationdate", "score", "viewcount", "body",
                 "owneruserid", "lasteditoruserid", "lasteditdate", "lastactivitydate", "title", "tags",
                 "answercount", "commentcount", "favoritecount")

POSTS_LATEST = f"""
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY
  ({_ms('lastactivitydate')}) DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in _POST_COLUMNS)}) = 1
"""

ACCEPT_WAIT_BY_TAG = f"""
WITH p AS (SELECT *, ({_ms('creationdate')}) // 1000 AS s FROM posts),
accepted AS (SELECT id, min(s) AS s FROM p WHERE posttypeid = 2 GROUP BY id),
q AS (SELECT p.tags, p.acceptedanswerid IS NOT NULL AS answered,
             CASE WHEN p.acceptedanswerid IS NULL THEN (SELECT max(s) FROM p) ELSE a.s END - p.s AS wait
      FROM p LEFT JOIN accepted a ON a.id = p.acceptedanswerid WHERE p.posttypeid = 1 AND p.s IS NOT NULL),
t AS (SELECT unnest(list_distinct(regexp_extract_all(tags, '<([^<>]*)>', 1))) AS tag, answered, wait
      FROM q WHERE NOT answered OR wait > 18),
done AS (SELECT tag, wait, count(*) AS n FROM t WHERE answered GROUP BY tag, wait),
stay AS (SELECT d.tag, d.wait, 1 - any_value(d.n) / count(*) AS stay
         FROM done d JOIN t ON t.tag = d.tag AND t.wait >= d.wait GROUP BY d.tag, d.wait),
shares AS (SELECT tag, product(stay) FILTER (wait <= 3600) AS h, product(stay) FILTER (wait <= 86400) AS d,
                  product(stay) FILTER (wait <= 604800) AS w FROM stay GROUP BY tag)
SELECT tag, count(*) AS questions, count(*) FILTER (answered) AS answered, coalesce(any_value(h), 1) AS waiting_1h,
       coalesce(any_value(d), 1) AS waiting_1d, coalesce(any_value(w), 1) AS waiting_7d
FROM t LEFT JOIN shares USING (tag) GROUP BY tag
"""

USERS_SCAN = "SELECT id, displayname, reputation FROM users"

BAD_DATES = f"SELECT id, posttypeid, creationdate FROM posts WHERE ({_ms('creationdate')}) IS NULL"


def _duplicates(table: str) -> str:
    return f"""
WITH v AS (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS variants FROM v GROUP BY id HAVING sum(n) >= 2
"""


DUPLICATE_POSTS = _duplicates("posts")

DUPLICATE_USER_IDS = _duplicates("users")

DANGLING_ACCEPTED = """
SELECT q.id AS question_id, q.acceptedanswerid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM posts x WHERE x.id = q.acceptedanswerid) THEN 'missing'
            ELSE 'not_answer' END AS reason
FROM posts q
WHERE q.posttypeid = 1 AND q.acceptedanswerid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.posttypeid = 2 AND a.id = q.acceptedanswerid)
"""

ACCEPTED_TWICE = """
SELECT acceptedanswerid AS answer_id, count(DISTINCT id) AS questions
FROM posts
WHERE posttypeid = 1 AND acceptedanswerid IN (SELECT id FROM posts WHERE posttypeid = 2)
GROUP BY acceptedanswerid HAVING count(DISTINCT id) >= 2
"""

NEGATIVE_DELAYS = _PAIRS + (
    "SELECT question_id, answer_id, owneruserid, a_ms - q_ms AS delay_ms FROM pairs WHERE a_ms < q_ms"
)

UNKNOWN_OWNERS = _PAIRS + """
SELECT owneruserid, count(*) AS pairs FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = k.owneruserid)
GROUP BY owneruserid
"""

POST_TYPE_COUNTS = """
SELECT p.posttypeid, t.name, count(*) AS rows
FROM posts p LEFT JOIN post_types t ON t.id = p.posttypeid
GROUP BY p.posttypeid, t.name
"""

MONTHLY_OWNER_STATS = _PAIRS + """
SELECT strftime(make_timestamp(a_ms * 1000), '%Y-%m') AS month, owneruserid, count(*) AS answers_count,
       CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
FROM kept GROUP BY 1, 2
"""

MONTHLY_LEADERBOARD = _PAIRS + """
, monthly AS (
  SELECT strftime(make_timestamp(a_ms * 1000), '%Y-%m') AS month, owneruserid, count(*) AS answers_count,
         CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
  FROM kept GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, owneruserid, answers_count, mean_time_delta FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY mean_time_delta, owneruserid) AS rank FROM monthly
) WHERE rank <= 10
"""

DELAY_BY_QUESTION_HOUR = _PAIRS + """
SELECT CAST(hour(make_timestamp(q_ms * 1000)) AS INTEGER) AS hour, count(*) AS pairs,
       count(DISTINCT owneruserid) AS owners,
       CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
FROM kept GROUP BY 1
"""

DELAY_HISTOGRAM = _PAIRS + """
, buckets(lower_seconds, upper_seconds) AS (
  VALUES (18, 60), (60, 300), (300, 900), (900, 3600), (3600, 86400), (86400, 604800), (604800, NULL)
)
SELECT CAST(b.lower_seconds AS BIGINT) AS lower_seconds, CAST(b.upper_seconds AS BIGINT) AS upper_seconds,
       count(k.delay_seconds) AS pairs, count(DISTINCT k.owneruserid) AS owners
FROM buckets b LEFT JOIN kept k
  ON k.delay_seconds > b.lower_seconds AND (b.upper_seconds IS NULL OR k.delay_seconds <= b.upper_seconds)
GROUP BY 1, 2 ORDER BY 1
"""

_TAGGED = """
, tagged AS (
  SELECT unnest(list_distinct(regexp_extract_all(coalesce(tags, ''), '<([^<>]*)>', 1))) AS tag,
         owneruserid, delay_seconds
  FROM kept
)
"""

LEADERBOARD_BY_TAG = _PAIRS + _TAGGED + """
SELECT tag, owneruserid, count(*) AS answers_count,
       CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
FROM tagged GROUP BY tag, owneruserid HAVING count(*) >= 2
"""

TAG_DELAY_STATS = _PAIRS + _TAGGED + """
SELECT tag, count(*) AS pairs, count(DISTINCT owneruserid) AS owners,
       CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
FROM tagged GROUP BY tag
"""

FEED_UPSERT_POSTS = _FEED_LATEST + """
SELECT post_id, version, arrived_at, posttypeid, parentid, acceptedanswerid, creationdate, owneruserid,
       score, title, tags FROM latest
"""

_FEED_PAIRS = _FEED_LATEST + _pairs_prefix("feed_posts").replace("WITH p AS", ", p AS", 1)

FEED_RESPONSE_DELAYS = _FEED_PAIRS + "SELECT question_id, answer_id, owneruserid, delay_seconds FROM kept"

FEED_DAILY_DELAYS = _FEED_PAIRS + """
SELECT CAST(make_timestamp(a_ms * 1000) AS DATE) AS day, count(*) AS pairs,
       CAST(sum(delay_seconds) AS DOUBLE) / (60 * count(*)) AS mean_time_delta
FROM kept GROUP BY 1
"""

LEADERBOARD_FEED = _FEED_PAIRS + _ranking()

FEED_ARRIVALS_HOURLY = """
SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS window_start, count(*) AS deliveries,
       count(DISTINCT post_id) AS posts
FROM post_feed GROUP BY 1
"""

FEED_DUPLICATES = """
SELECT post_id, version, count(*) AS deliveries FROM post_feed GROUP BY post_id, version HAVING count(*) >= 2
"""

FEED_LATE_ROWS = f"""
WITH f AS (SELECT *, {_ms('creationdate')} AS ms FROM post_feed WHERE version = 1)
SELECT post_id, arrived_at, make_timestamp(ms * 1000) AS created_at,
       CAST(floor((epoch_us(arrived_at) - ms * 1000) / 1000000) AS BIGINT) AS late_seconds
FROM f WHERE ms IS NOT NULL AND epoch_us(arrived_at) - ms * 1000 > CAST(3600 AS BIGINT) * 1000000
"""


# --- XML dumps ---------------------------------------------------------------------
# Attributes are peeled one pair at a time from the start of the rest of the line (a recursive
# scan), a repeated name keeps its later value, then each line gets its reject reason.


def _strict(column: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '-?[0-9]+') THEN TRY_CAST({column} AS {kind}) END"


_DUMP_FIELDS = {
    "Id": "a_id", "PostTypeId": "a_type", "AcceptedAnswerId": "a_accepted", "CreationDate": "a_created",
    "OwnerUserId": "a_owner", "DisplayName": "a_name", "Reputation": "a_reputation",
}

_PICKS = ",\n    ".join(f"max(a.value) FILTER (WHERE a.name = '{k}') AS {v}" for k, v in _DUMP_FIELDS.items())

_DUMP = r"""
WITH RECURSIVE raw AS (
  SELECT 'post_dump' AS source, file, line_no, line FROM post_dump
  UNION ALL
  SELECT 'user_dump' AS source, file, line_no, line FROM user_dump
), stripped AS (
  SELECT source, file, line_no, line, regexp_replace(line, '^[\x{FEFF}\s]+', '') AS text FROM raw
), row_lines AS (
  SELECT source, file, line_no, line, substr(text, 5) AS rest FROM stripped WHERE regexp_matches(text, '^<row[ /]')
), scan AS (
  SELECT source, file, line_no, 0 AS pos, rest, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS value
  FROM row_lines
  UNION ALL
  SELECT source, file, line_no, pos + 1,
         substr(rest, length(regexp_extract(rest, '^\s*[\w:.-]+="[^"]*"')) + 1),
         regexp_extract(rest, '^\s*([\w:.-]+)="', 1),
         regexp_extract(rest, '^\s*[\w:.-]+="([^"]*)"', 1)
  FROM scan WHERE regexp_matches(rest, '^\s*[\w:.-]+="[^"]*"')
), attrs AS (
  SELECT source, file, line_no, name, arg_max(value, pos) AS value
  FROM scan WHERE pos > 0 GROUP BY source, file, line_no, name
), wide AS (
  SELECT r.source, r.file, r.line_no, r.line,
    PICKS
  FROM row_lines r LEFT JOIN attrs a ON a.source = r.source AND a.file = r.file AND a.line_no = r.line_no
  GROUP BY r.source, r.file, r.line_no, r.line
), typed AS (
  SELECT source, file, line_no, line,
         CASE WHEN NOT regexp_matches(line, '/>\s*$') THEN 'unterminated'
              WHEN (ID) IS NULL THEN 'bad_id'
              WHEN source = 'post_dump' AND (MS) IS NULL THEN 'bad_date' END AS reason,
         ID AS id, TYPE AS posttypeid, ACCEPTED AS acceptedanswerid, a_created AS creationdate,
         OWNER AS owneruserid, a_name AS displayname, REPUTATION AS reputation
  FROM wide
), dump_posts AS (
  SELECT id, posttypeid, acceptedanswerid, creationdate, owneruserid, CAST(NULL AS VARCHAR) AS tags
  FROM typed WHERE source = 'post_dump' AND reason IS NULL
), dump_users AS (
  SELECT id, displayname, reputation FROM typed WHERE source = 'user_dump' AND reason IS NULL
)
"""
_DUMP = (
    _DUMP.replace("PICKS", _PICKS)
    .replace("(MS)", f"({_ms('a_created')})")
    .replace("(ID)", f"({_strict('a_id', 'BIGINT')})")
    .replace("ID AS id", f"{_strict('a_id', 'BIGINT')} AS id")
    .replace("TYPE AS", f"{_strict('a_type', 'INTEGER')} AS")
    .replace("ACCEPTED AS", f"{_strict('a_accepted', 'BIGINT')} AS")
    .replace("OWNER AS", f"{_strict('a_owner', 'BIGINT')} AS")
    .replace("REPUTATION AS", f"{_strict('a_reputation', 'INTEGER')} AS")
)

_DUMP_PAIRS = _DUMP + _pairs_prefix("dump_posts").replace("WITH p AS", ", p AS", 1)

DUMP_POSTS = _DUMP + "SELECT id, posttypeid, acceptedanswerid, creationdate, owneruserid FROM dump_posts"

DUMP_USERS = _DUMP + "SELECT id, displayname, reputation FROM dump_users"

DUMP_REJECTS = _DUMP + "SELECT source, file, line_no, reason, line FROM typed WHERE reason IS NOT NULL"

DUMP_REJECT_SUMMARY = _DUMP + (
    "SELECT source, reason, count(*) AS lines FROM typed WHERE reason IS NOT NULL GROUP BY source, reason"
)

DUMP_DUPLICATE_IDS = _DUMP + (
    "SELECT source, id, count(*) AS lines FROM typed WHERE reason IS NULL GROUP BY source, id HAVING count(*) >= 2"
)

DELAYS_FROM_DUMP = _DUMP_PAIRS + "SELECT owneruserid, delay_ms FROM kept_ms"

DELAYS_WITH_USERS = _DUMP_PAIRS + """
SELECT k.owneruserid, k.delay_ms, u.displayname FROM kept_ms k JOIN dump_users u ON u.id = k.owneruserid
"""

LEADERBOARD_FROM_DUMP = _DUMP_PAIRS + """
, stats AS (
  SELECT owneruserid, CAST(sum(delay_ms) AS DOUBLE) / (60000 * count(*)) AS mean_time_delta, count(*) AS answers_count
  FROM kept_ms GROUP BY owneruserid HAVING count(*) >= 2
)
SELECT s.mean_time_delta, s.owneruserid, u.displayname, s.answers_count
FROM stats s JOIN dump_users u ON u.id = s.owneruserid
ORDER BY s.mean_time_delta, s.owneruserid
"""

DUMP_TO_TABLES = _DUMP + """
SELECT CASE source WHEN 'post_dump' THEN 'posts' ELSE 'users' END AS table_name,
       count(*) FILTER (WHERE reason IS NULL) AS rows_written,
       count(*) FILTER (WHERE reason IS NOT NULL) AS lines_rejected
FROM typed GROUP BY source
"""

DUMP_ATTRIBUTES = _DUMP + """
SELECT r.source, r.file, r.line_no,
       COALESCE(map_from_entries(list({'key': a.name, 'value': a.value}) FILTER (WHERE a.name IS NOT NULL)),
                MAP {}::MAP(VARCHAR, VARCHAR)) AS attrs
FROM row_lines r LEFT JOIN attrs a ON a.source = r.source AND a.file = r.file AND a.line_no = r.line_no
GROUP BY r.source, r.file, r.line_no
"""

# One row per post id, for the reports that count each post once.
_LATEST = f"""
latest AS (SELECT *, ({_ms('creationdate')}) AS ms FROM ({POSTS_LATEST})),
kept_once AS (SELECT q.id AS question_id, q.tags, a.owneruserid, a.ms AS a_ms, a.ms // 1000 - q.ms // 1000 AS delay
              FROM latest q JOIN latest a ON q.acceptedanswerid = a.id
              WHERE q.posttypeid = 1 AND a.posttypeid = 2 AND a.owneruserid IS NOT NULL AND a.ms // 1000 - q.ms // 1000 > 18)
"""

USER_SESSIONS = f"""
WITH {_LATEST},
made AS (SELECT *, coalesce(ms - lag(ms) OVER w >= 1800000, true) AS opens FROM latest
         WHERE owneruserid IS NOT NULL AND ms IS NOT NULL WINDOW w AS (PARTITION BY owneruserid ORDER BY ms)),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY owneruserid ORDER BY ms) AS session FROM made)
SELECT owneruserid, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end, count(*) AS posts,
       count(*) FILTER (posttypeid = 1) AS questions, count(*) FILTER (posttypeid = 2) AS answers
FROM numbered GROUP BY owneruserid, session
"""

OPEN_QUESTIONS_PEAK = f"""
WITH {_LATEST},
q AS (SELECT unnest(list_distinct(regexp_extract_all(q.tags, '<([^<>]*)>', 1))) AS tag, q.ms AS opened, a.ms AS closed
      FROM latest q LEFT JOIN latest a ON a.id = q.acceptedanswerid AND a.posttypeid = 2
      WHERE q.posttypeid = 1 AND q.ms IS NOT NULL AND (q.acceptedanswerid IS NULL OR a.ms > q.ms)),
moments AS (SELECT tag, ms, sum(change) AS change FROM (
    SELECT tag, opened AS ms, 1 AS change FROM q UNION ALL SELECT tag, closed, -1 FROM q WHERE closed IS NOT NULL) GROUP BY tag, ms),
counted AS (SELECT tag, ms, sum(change) OVER (PARTITION BY tag ORDER BY ms) AS open FROM moments)
SELECT tag, open::bigint AS peak, epoch_ms(ms) AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY open DESC, ms) = 1
"""

ACCEPT_RINGS = f"""
WITH {_LATEST},
links AS (SELECT q.owneruserid AS a, w.owneruserid AS b, count(*) AS n FROM latest q JOIN latest w ON w.id = q.acceptedanswerid
          WHERE q.posttypeid = 1 AND w.posttypeid = 2 AND q.owneruserid != w.owneruserid GROUP BY ALL)
SELECT x.a AS user_a, y.a AS user_b, z.a AS user_c, x.n + y.n + z.n AS questions
FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b AND z.b = x.a WHERE x.a < y.a AND x.a < z.a
"""

UNANSWERED_ALERTS = """
WITH created AS (SELECT DISTINCT * FROM post_feed WHERE version = 1)
SELECT q.post_id AS question_id, q.title, q.tags, q.arrived_at + INTERVAL 24 HOUR AS alert_at FROM created q
WHERE q.posttypeid = 1 AND q.arrived_at + INTERVAL 24 HOUR <= (SELECT max(arrived_at) FROM post_feed) AND NOT EXISTS (
  SELECT * FROM created a WHERE a.posttypeid = 2 AND a.parentid = q.post_id AND a.arrived_at <= q.arrived_at + INTERVAL 24 HOUR)
"""

QUESTION_AT_ANSWER = f"""
WITH feed AS (SELECT DISTINCT * FROM post_feed),
answers AS (SELECT post_id AS answer_id, parentid AS question_id, epoch_ms({_ms('creationdate')}) AS answered_at,
                   posttypeid FROM feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY version DESC) = 1)
SELECT a.answer_id, a.question_id, a.answered_at, q.version, q.score, q.title, q.tags, q.acceptedanswerid
FROM answers a LEFT JOIN feed q ON q.post_id = a.question_id AND q.arrived_at <= a.answered_at
WHERE a.posttypeid = 2 AND a.question_id IS NOT NULL AND a.answered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.answer_id ORDER BY q.version DESC NULLS LAST) = 1
"""

TAG_PAIRS = f"""
WITH {_LATEST},
carried AS (SELECT id, unnest(list_distinct(regexp_extract_all(tags, '<([^<>]*)>', 1))) AS tag FROM latest WHERE posttypeid = 1),
total AS (SELECT count(DISTINCT id) AS n FROM carried), single AS (SELECT tag, count(*) AS c FROM carried GROUP BY tag)
SELECT '<' || a.tag || '><' || b.tag || '>' AS tags, 2 AS size, count(*) AS questions, count(*) / any_value(n) AS support,
       count(*) / any_value(n) / (any_value(x.c) / any_value(n) * (any_value(y.c) / any_value(n))) AS lift
FROM carried a JOIN carried b ON a.id = b.id AND a.tag < b.tag JOIN single x ON x.tag = a.tag JOIN single y ON y.tag = b.tag, total
GROUP BY a.tag, b.tag HAVING 100 * count(*) >= any_value(n)
"""

ANSWERERS_ANY_PERIOD = f"""
WITH {_LATEST},
monthly AS (SELECT DISTINCT strftime(epoch_ms(a_ms), '%Y-%m') AS month, owneruserid FROM kept_once),
months AS (SELECT DISTINCT month FROM monthly)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT owneruserid) AS answerers
FROM months a JOIN months b ON a.month <= b.month JOIN monthly m ON m.month BETWEEN a.month AND b.month GROUP BY ALL
"""

# The series that the stretches of delay_shifts are cut from: one row per tag and day.
DAILY_TAG_DELAYS = f"""
WITH {_LATEST},
tagged AS (SELECT unnest(list_distinct(regexp_extract_all(tags, '<([^<>]*)>', 1))) AS tag, a_ms, ln(delay) AS x FROM kept_once)
SELECT tag, epoch_ms(a_ms)::date AS day, list(x) AS delays FROM tagged GROUP BY ALL ORDER BY tag, day
"""

SUGGESTED_ANSWERERS = f"""
WITH {_LATEST},
tagged AS (SELECT question_id, owneruserid, delay, regexp_extract_all(tags, '<([^<>]*)>', 1) AS tags FROM kept_once
           WHERE owneruserid IN (SELECT id FROM users)),
waiting AS (SELECT id, owneruserid, regexp_extract_all(tags, '<([^<>]*)>', 1) AS tags FROM latest
            WHERE posttypeid = 1 AND acceptedanswerid IS NULL),
speed AS (SELECT w.id AS question_id, t.owneruserid AS userid, count(*) AS answers_count,
                 sum(delay)::double / (60 * count(*)) AS mean_time_delta
          FROM waiting w JOIN tagged t ON list_has_any(w.tags, t.tags) AND w.owneruserid IS DISTINCT FROM t.owneruserid
          GROUP BY ALL HAVING count(*) >= 2)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY mean_time_delta, userid) AS rank,
       userid, answers_count, mean_time_delta FROM speed QUALIFY rank <= 5
"""

RELATED_QUESTIONS = f"""
WITH {_LATEST},
titles AS (SELECT id, ms, regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS words FROM latest
           WHERE posttypeid = 1 AND len(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) > 0),
total AS (SELECT count(*) AS n, avg(len(words)) AS a FROM titles),
uses AS (SELECT id, ms, l, lower(w) AS w, count(*) AS f FROM (SELECT id, ms, len(words) AS l, unnest(words) AS w FROM titles) GROUP BY ALL),
rarity AS (SELECT w, ln(1 + (any_value(n) - count(*) + 0.5) / (count(*) + 0.5)) AS r FROM uses, total GROUP BY w),
pairs AS (SELECT q.id AS question_id, e.id AS related_id, round(sum(r * 2.2 * e.f / (e.f + 0.3 + 0.9 * e.l / a)), 6) AS score
          FROM uses q JOIN uses e ON q.w = e.w AND e.ms < q.ms JOIN rarity ON rarity.w = q.w, total GROUP BY ALL)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, related_id) AS rank, related_id, score
FROM pairs QUALIFY rank <= 10
"""
