"""Reference SQL for the table jobs, in DuckDB's dialect.

Each constant states, in plain SQL over the input tables (registered as
views under their table names), what one job returns.  The tests run both
the Spark job and its constant on the same folder and compare the rows, so
the constants are a second, independent reading of each rule; they are not
used by the jobs.  Constants are composed from the shared fragments below.

Times in the Parquet tables are UTC instants; ``AT TIME ZONE 'UTC'`` turns
them into wall-clock UTC timestamps whatever the session zone is.
"""

from __future__ import annotations


def _ticket_time(x: str) -> str:
    """`Mon Jan 01 09:05:00 2024` (weekday ignored, day zero- or space-padded)."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[A-Za-z]{{3}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
        f"( [1-9]|[0-9]{{2}}) [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [0-9]{{4}}') "
        f"THEN try_strptime(replace(substr({x}, 5), '  ', ' 0'), '%b %d %H:%M:%S %Y') END")


def _ticket_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, 'ticket/[0-9]+') THEN try_cast(substr({x}, 8) AS BIGINT) END"


def _title(x: str) -> str:
    return f"regexp_replace({x}, '^(re|fwd?): ?', '', 'i')"


def _terms(x: str) -> str:
    spaced = f"regexp_replace({x}, '[^0-9A-Za-z. -]', ' ', 'g')"
    kept = f"array_to_string(list_filter(string_split({spaced}, ' '), lambda w: length(w) > 3), ' ')"
    return f"replace(replace({kept}, '--', ''), ' -', ' ')"


def _tokens(x: str) -> str:
    """Sorted distinct lower-cased a-z0-9 runs."""
    return f"list_sort(list_distinct(regexp_extract_all(lower({x}), '[a-z0-9]+')))"


def _term_key(subject: str) -> str:
    return f"array_to_string({_tokens(_terms(_title(subject)))}, ' ')"


def _line_value(x: str, label: str) -> str:
    """Value after the first `label` followed by a non-empty rest of line and a
    newline, one trailing carriage return removed."""
    raw = f"nullif(regexp_extract({x}, '{label}([^\\n]+)\\n', 1), '')"
    return f"regexp_replace({raw}, '\\r$', '')"


def _marker(x: str) -> str:
    v = _line_value(x, "Ticket ID: ")
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN try_cast({v} AS BIGINT) END"


def _from_address(x: str) -> str:
    return f"nullif(regexp_extract({x}, 'From: ([^\\n]*?@example\\.com)\\r?\\n', 1), '')"


def _notified(x: str) -> str:
    return f"regexp_extract_all({x}, 'KB Notified: ([^\\n]*?@example\\.com)', 1)"


def _first_login(x: str) -> str:
    return f"split_part(trim(split_part({x}, ',', 1)), '@', 1)"


def _short_match(name: str, user: str) -> str:
    """Short-name rule: user starts with the name's first character and ends
    with `.` plus the rest, ignoring case."""
    return (f"(starts_with(lower({user}), lower(left({name}, 1))) AND "
            f"ends_with(lower({user}), '.' || lower(substr({name}, 2))))")


# --- shared CTEs --------------------------------------------------------------

TYPED_TICKETS = f"""typed AS (
  SELECT {_ticket_number('id')} AS ticket_id, queue, subject, requestors,
         {_ticket_time('created')} AS created, {_ticket_time('last_updated')} AS last_updated
  FROM raw_tickets WHERE regexp_full_match(id, 'ticket/[0-9]+'))"""

CURRENT_TICKETS = TYPED_TICKETS + """,
tickets AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, queue, subject, requestors, created, last_updated
  FROM typed WHERE ticket_id IS NOT NULL AND created IS NOT NULL AND last_updated IS NOT NULL
  ORDER BY ticket_id, last_updated DESC, subject DESC NULLS LAST, queue DESC NULLS LAST,
           requestors DESC NULLS LAST, created DESC)"""

HISTORY = """hist AS (
  SELECT txn_id, ticket_id, created AT TIME ZONE 'UTC' AS created, creator, description, content
  FROM ticket_history),
hd AS (
  SELECT DISTINCT ON (txn_id) * FROM hist
  ORDER BY txn_id, created DESC, description DESC NULLS LAST, creator DESC NULLS LAST,
           content DESC NULLS LAST, ticket_id DESC)"""

MARK = """mark AS (
  SELECT coalesce(max(mark AT TIME ZONE 'UTC'), TIMESTAMP '1970-01-01 00:00:00') AS m
  FROM feed_marks WHERE feed = 'support')"""

NEW_ENTRIES = HISTORY + ",\n" + MARK + """,
new_entries AS (
  SELECT hd.* FROM hd, mark
  WHERE hd.creator IS DISTINCT FROM 'RT_System' AND hd.created > mark.m)"""

USERS = """users AS (
  SELECT user_id, name FROM directory_users
  WHERE name IS NOT NULL AND list_contains(projects, 'ENG'))"""

ISSUE_LINKS = f"""links AS (
  SELECT issue_key, {_marker('description')} AS ticket_id FROM issues
  UNION
  SELECT c.issue_key, {_marker('c.body')} FROM issue_comments c
  WHERE c.issue_key IN (SELECT issue_key FROM issues))"""

SCOPE = "project = 'ENG' AND component = 'Other'"
FLAGGED = f"""flagged AS (
  SELECT * FROM issues
  WHERE {SCOPE} AND (list_contains(labels, 'new-issue') OR list_contains(labels, 'new-comment')))"""

FLAGGED_WITH_ORIGIN = FLAGGED + """,
targets AS (
  SELECT *, try_cast(map_extract(custom_fields, 'origin_ticket')[1] AS BIGINT) AS origin_ticket_id
  FROM flagged WHERE regexp_full_match(map_extract(custom_fields, 'origin_ticket')[1], '[0-9]+'))"""

PENDING = FLAGGED_WITH_ORIGIN + f""",
asked AS (
  SELECT DISTINCT c.issue_key, {_from_address('c.body')} AS address
  FROM issue_comments c WHERE c.issue_key IN (SELECT issue_key FROM targets)),
told AS (
  SELECT DISTINCT issue_key, unnest({_notified('body')}) AS address FROM issue_comments),
pending AS (
  SELECT issue_key, address FROM asked WHERE address IS NOT NULL
  EXCEPT SELECT issue_key, address FROM told)"""

PUBLIC = f"""public AS (
  SELECT * FROM issues WHERE {SCOPE} AND security_level IS NULL)"""

STALE = f"""stale AS (
  SELECT * FROM issues
  WHERE {SCOPE} AND status = 'Open' AND (created AT TIME ZONE 'UTC') <= TIMESTAMP '2024-02-10 00:00:00')"""

ACTED = STALE + f""",
human AS (
  SELECT c.issue_key, bool_or(
    NOT contains(c.body, 'From: syncbot' || chr(10)) AND coalesce(
      contains({_line_value('c.body', 'Action: ')}, 'Correspondence added')
      OR contains({_line_value('c.body', 'Action: ')}, 'Status changed')
      OR contains({_line_value('c.body', 'Action: ')}, 'Taken by')
      OR (contains({_line_value('c.body', 'Action: ')}, 'Ticket created by')
          AND nullif(regexp_extract(c.body, 'Ticket ID: ([^\\n]*?)\\r?\\n', 1), '')
              IS DISTINCT FROM map_extract(s.custom_fields, 'origin_ticket')[1]), false)) AS h
  FROM issue_comments c JOIN stale s USING (issue_key) GROUP BY c.issue_key),
acted AS (
  SELECT s.issue_key, s.status, coalesce(h.h IS NOT NULL AND (s.assignee IS NOT NULL OR h.h), false) AS acted
  FROM stale s LEFT JOIN human h USING (issue_key))"""

TRIAGE = ACTED + """,
way AS (
  SELECT from_status, arg_min(id, position) AS transition_id, arg_min(to_status, position) AS to_status
  FROM workflow_transitions WHERE contains(name, 'Resolve') GROUP BY from_status),
fixed AS (SELECT arg_min(name, position) AS resolution FROM resolutions WHERE contains(name, 'Fixed')),
dropped AS (SELECT arg_min(name, position) AS resolution FROM resolutions WHERE contains(name, 'Task Dropped')),
triage AS (
  SELECT a.issue_key, a.acted, w.transition_id, w.to_status,
         CASE WHEN a.acted THEN f.resolution ELSE d.resolution END AS resolution,
         CASE WHEN a.acted
              THEN 'Auto resolving ticket after 5 days, as it appears to be acted upon.  Please reopen if this ticket is still active.'
              ELSE 'Task dropped due to inactivity after 5 days.  Please reopen if further action is still required.' END AS comment
  FROM acted a JOIN way w ON a.status = w.from_status, fixed f, dropped d
  WHERE (CASE WHEN a.acted THEN f.resolution ELSE d.resolution END) IS NOT NULL)"""

SUBJECT_TOKENS = f"""subjects AS (
  SELECT DISTINCT {_ticket_number('id')} AS ticket_id, subject FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+') AND queue = 'support'),
qtok AS (
  SELECT ticket_id, subject, {_tokens(_terms(_title('subject')))} AS q FROM subjects),
scope AS (
  SELECT issue_key, created AT TIME ZONE 'UTC' AS created, description,
         {_tokens('summary')} AS stok FROM issues WHERE {SCOPE}),
title_hits AS (
  SELECT DISTINCT q.ticket_id, s.issue_key FROM qtok q JOIN scope s ON len(q.q) > 0 AND list_has_all(s.stok, q.q))"""

RANGES = f"""range_marks AS (
  SELECT issue_key, {_marker('description')} AS d FROM issues),
ranges AS (
  SELECT r.issue_key,
         least(r.d, coalesce(min({_marker('c.body')}), r.d)) AS min_id,
         greatest(r.d, coalesce(max({_marker('c.body')}), r.d)) AS max_id
  FROM range_marks r LEFT JOIN issue_comments c USING (issue_key)
  WHERE r.d IS NOT NULL GROUP BY r.issue_key, r.d)"""

REFERENCE_LINES = """ref_lines AS (
  SELECT issue_key, substr(regexp_replace(line, '\\r$', ''), 12) AS ref FROM (
    SELECT issue_key, unnest(string_split(description, chr(10))) AS line FROM issues WHERE {where})
  WHERE regexp_full_match(line, 'Ticket ID: [0-9]+\\r?'))"""


# --- feed ----------------------------------------------------------------------

INGEST_TICKET_FEED = f"WITH {CURRENT_TICKETS}\nSELECT * FROM tickets"

PARSE_TICKET_RECORDS = """WITH v AS (
  SELECT record_id,
    list_filter(pairs, lambda p: p.key = 'id')[-1].value AS id,
    list_filter(pairs, lambda p: p.key = 'Queue')[-1].value AS queue,
    list_filter(pairs, lambda p: p.key = 'Subject')[-1].value AS subject,
    list_filter(pairs, lambda p: p.key = 'Requestors')[-1].value AS requestors,
    list_filter(pairs, lambda p: p.key = 'Owner')[-1].value AS owner,
    list_filter(pairs, lambda p: p.key = 'CF.{Origin}')[-1].value AS origin,
    list_filter(pairs, lambda p: p.key = 'Created')[-1].value AS created,
    list_filter(pairs, lambda p: p.key = 'LastUpdated')[-1].value AS last_updated
  FROM ticket_records)
SELECT record_id, """ + _ticket_number("id") + """ AS ticket_id, queue, subject, requestors, owner, origin,
  """ + _ticket_time("created") + " AS created, " + _ticket_time("last_updated") + " AS last_updated FROM v"

SCAN_TICKET_FEED = f"""WITH {CURRENT_TICKETS}
SELECT * FROM tickets WHERE queue = 'support' AND last_updated > TIMESTAMP '2024-03-27 00:00:00'"""

FILTER_CHANGED_TICKETS = f"""WITH {CURRENT_TICKETS}, {MARK}
SELECT ticket_id, subject, last_updated FROM tickets, mark WHERE queue = 'support' AND last_updated > mark.m"""

NORMALIZE_TIMES = f"""WITH t AS (SELECT DISTINCT id, created, last_updated FROM raw_tickets),
p AS (SELECT *, {_ticket_time('created')} AS created_ts, {_ticket_time('last_updated')} AS last_updated_ts FROM t)
SELECT id, created, last_updated, created_ts, last_updated_ts,
       strftime(created_ts, '%a %b %d %H:%M:%S %Y') AS created_display,
       strftime(created_ts, '%Y-%m-%d %H:%M:%S') || ' UTC' AS history_layout
FROM p"""

NORMALIZE_IDENTITIES = f"""WITH r AS (
  SELECT DISTINCT {_ticket_number('id')} AS ticket_id, requestors FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+')),
l AS (SELECT *, CASE WHEN requestors <> '' THEN {_first_login('requestors')} END AS requester FROM r)
SELECT ticket_id, requestors, requester,
  array_to_string(list_transform(
    string_split(regexp_replace(replace(requester, '.', ' '), '[0-9]', '', 'g'), ' '),
    lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS requester_name
FROM l"""

CLEAN_SUBJECTS = f"""WITH r AS (
  SELECT DISTINCT {_ticket_number('id')} AS ticket_id, subject FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+'))
SELECT ticket_id, subject, {_title('subject')} AS title,
  CASE WHEN {_title('subject')} = '' THEN 'Ticket ID: ' || ticket_id ELSE {_title('subject')} END AS summary
FROM r"""

SEARCH_TERMS = f"""WITH r AS (
  SELECT DISTINCT {_ticket_number('id')} AS ticket_id, subject FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+'))
SELECT ticket_id, subject, {_terms(_title('subject'))} AS terms, {_term_key('subject')} AS term_key FROM r"""

THREAD_TICKETS = f"""WITH rows AS (
  SELECT {_ticket_number('id')} AS ticket_id, subject, {_ticket_time('last_updated')} AS lu
  FROM raw_tickets WHERE regexp_full_match(id, 'ticket/[0-9]+') AND queue = 'support'),
latest AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, subject FROM rows
  WHERE ticket_id IS NOT NULL AND lu IS NOT NULL ORDER BY ticket_id, lu DESC, subject DESC),
keyed AS (SELECT ticket_id, {_term_key('subject')} AS term_key FROM latest),
flag AS (
  SELECT *, CASE WHEN lag(ticket_id) OVER w IS NULL OR ticket_id - lag(ticket_id) OVER w > 10 THEN 1 ELSE 0 END AS s
  FROM keyed WHERE term_key <> '' WINDOW w AS (PARTITION BY term_key ORDER BY ticket_id)),
grp AS (SELECT *, sum(s) OVER (PARTITION BY term_key ORDER BY ticket_id ROWS UNBOUNDED PRECEDING) AS g FROM flag)
SELECT term_key, min(ticket_id) AS first_id, max(ticket_id) AS last_id, count(*) AS size FROM grp GROUP BY term_key, g
UNION ALL
SELECT term_key, ticket_id, ticket_id, 1 FROM keyed WHERE term_key = ''"""

ORDER_WORK_QUEUE = f"""WITH {CURRENT_TICKETS}
SELECT ticket_id, last_updated, row_number() OVER (ORDER BY last_updated, ticket_id) AS position
FROM tickets WHERE queue = 'support'"""

# --- history -------------------------------------------------------------------

DEDUP_HISTORY_ROWS = f"WITH {HISTORY}\nSELECT txn_id, ticket_id, created, creator, description, content FROM hd"

NEW_HISTORY_ENTRIES = f"WITH {NEW_ENTRIES}\nSELECT txn_id, ticket_id, created, creator, description, content FROM new_entries"

HIGH_WATER_MARK = f"""WITH feeds AS (
  SELECT feed, coalesce(mark AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01 00:00:00') AS old_mark FROM feed_marks),
owners AS (
  SELECT DISTINCT {_ticket_number('id')} AS ticket_id, queue FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+')),
latest AS (
  SELECT f.feed, max(h.created AT TIME ZONE 'UTC') AS m
  FROM feeds f JOIN owners o ON o.queue = f.feed JOIN ticket_history h ON h.ticket_id = o.ticket_id
  WHERE h.creator IS DISTINCT FROM 'RT_System' AND (h.created AT TIME ZONE 'UTC') > f.old_mark
  GROUP BY f.feed)
SELECT f.feed, f.old_mark, coalesce(l.m, f.old_mark) AS new_mark FROM feeds f LEFT JOIN latest l USING (feed)"""

SUPPRESS_ECHO = f"""WITH {HISTORY}
SELECT txn_id, ticket_id, coalesce(contains(description, 'Comments added by syncbot'), false) AS is_echo FROM hd"""

_OWNER = ("CASE WHEN regexp_matches(description, 'Given to [^ ]+ by') "
          "THEN regexp_extract(description, 'Given to ([^ ]+) by', 1) "
          "WHEN contains(description, 'Taken by ') THEN replace(description, 'Taken by ', '') END")

CLASSIFY_ACTIONS = f"""WITH {HISTORY}
SELECT txn_id, ticket_id, contains(description, 'Taken by') AS taken, contains(description, 'Given to') AS given,
  contains(description, 'resolved') AS resolves, contains(description, 'Correspondence') AS correspondence,
  contains(description, 'Ticket created') AS ticket_created, {_OWNER} AS owner
FROM hd"""


def _body(created: str, ticket: str, title: str) -> str:
    raw = (f"'Date: ' || strftime({created}, '%Y-%m-%d %H:%M:%S') || ' UTC' || chr(10) || 'From: ' || "
           f"coalesce(creator, '') || chr(10) || 'Ticket ID: ' || {ticket} || chr(10) || 'Subject: ' || "
           f"coalesce({title}, '') || chr(10) || 'Action: ' || coalesce(description, '') || chr(10) || chr(10) || "
           f"coalesce(content, '')")
    return f"CASE WHEN length({raw}) > 32000 THEN substr({raw}, 1, 31997) || '...' ELSE {raw} END"


RENDER_COMMENTS = f"""WITH {CURRENT_TICKETS}, {HISTORY}
SELECT hd.txn_id, hd.ticket_id, {_body('hd.created', 'hd.ticket_id', _title('t.subject'))} AS body
FROM hd JOIN tickets t USING (ticket_id)"""

RENDER_DESCRIPTIONS = f"""WITH {CURRENT_TICKETS},
named AS (
  SELECT *, CASE WHEN requestors <> '' THEN array_to_string(list_transform(
    string_split(regexp_replace(replace({_first_login('requestors')}, '.', ' '), '[0-9]', '', 'g'), ' '),
    lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') ELSE '' END AS name FROM tickets)
SELECT ticket_id, 'Ticket ID: ' || ticket_id || chr(10) || 'https://desk.example.com/Ticket/Display.html?id=' ||
  ticket_id || chr(10) || 'Subject: ' || {_title('subject')} || chr(10) || 'Requester: ' || name || chr(10) ||
  'Created Date: ' || strftime(created, '%a %b %d %H:%M:%S %Y') AS description
FROM named"""

EXTRACT_COMMENT_HEADERS = f"""SELECT comment_id, issue_key,
  try_strptime({_line_value('body', 'Date: ')}, '%Y-%m-%d %H:%M:%S UTC') AS entry_time,
  {_line_value('body', 'From: ')} AS author,
  split_part({_line_value('body', 'From: ')}, '@', 1) AS author_local,
  CASE WHEN regexp_full_match({_line_value('body', 'Ticket ID: ')}, '[0-9]+')
       THEN try_cast({_line_value('body', 'Ticket ID: ')} AS BIGINT) END AS ticket_id,
  {_line_value('body', 'Action: ')} AS action
FROM issue_comments"""

JOIN_TICKET_HISTORY = f"""WITH {CURRENT_TICKETS}, {HISTORY}, {MARK},
changed AS (SELECT t.* FROM tickets t, mark WHERE t.queue = 'support' AND t.last_updated > mark.m)
SELECT hd.ticket_id, hd.txn_id, hd.created, hd.creator, hd.description, hd.content, c.subject, c.last_updated
FROM hd JOIN changed c USING (ticket_id)"""

_STORED_KEYS = f"""stored AS (
  SELECT DISTINCT issue_key, try_strptime({_line_value('body', 'Date: ')}, '%Y-%m-%d %H:%M:%S UTC') AS created,
         split_part({_line_value('body', 'From: ')}, '@', 1) AS who
  FROM issue_comments)"""

DEDUP_COMMENTS = f"""WITH {NEW_ENTRIES}, {_STORED_KEYS},
targets AS (
  SELECT e.txn_id, i.issue_key, e.created, split_part(e.creator, '@', 1) AS who
  FROM new_entries e JOIN issues i ON {_marker('i.description')} = e.ticket_id)
SELECT txn_id, issue_key FROM targets t
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.issue_key = t.issue_key AND s.created = t.created AND s.who = t.who)"""

# --- linkage -------------------------------------------------------------------

RECOVER_TICKET_LINKS = f"""WITH m AS (
  SELECT {_marker('description')} AS ticket_id, issue_key, true AS d FROM issues
  UNION ALL
  SELECT {_marker('body')}, issue_key, false FROM issue_comments)
SELECT ticket_id, issue_key, bool_or(d) AS from_description FROM m WHERE ticket_id IS NOT NULL
GROUP BY ticket_id, issue_key"""

ISSUE_ID_RANGE = f"WITH {RANGES}\nSELECT issue_key, min_id, max_id FROM ranges"

MATCH_SUMMARY_TEXT = f"WITH {SUBJECT_TOKENS}\nSELECT ticket_id, issue_key FROM title_hits"

MATCH_TICKET_REFERENCE = f"""WITH {SUBJECT_TOKENS}, {REFERENCE_LINES.format(where=SCOPE)}
SELECT DISTINCT s.ticket_id, r.issue_key FROM (SELECT DISTINCT ticket_id FROM subjects) s
JOIN ref_lines r ON r.ref = CAST(s.ticket_id AS VARCHAR)
WHERE s.ticket_id NOT IN (SELECT ticket_id FROM title_hits)"""

BAND_CANDIDATES = f"""WITH {SUBJECT_TOKENS}, {RANGES}
SELECT h.ticket_id, h.issue_key, r.min_id, r.max_id FROM title_hits h JOIN ranges r USING (issue_key)
WHERE h.ticket_id BETWEEN r.min_id - 10 AND r.max_id + 10"""

FIRST_MATCHING_ISSUE = f"""WITH {SUBJECT_TOKENS}, {RANGES}
SELECT h.ticket_id, arg_min(h.issue_key, (s.created, h.issue_key)) AS issue_key
FROM title_hits h JOIN ranges r USING (issue_key) JOIN scope s USING (issue_key)
WHERE h.ticket_id BETWEEN r.min_id - 10 AND r.max_id + 10
GROUP BY h.ticket_id"""

UNMATCHED_TICKETS = f"""WITH rows AS (
  SELECT {_ticket_number('id')} AS ticket_id, subject, {_ticket_time('last_updated')} AS lu
  FROM raw_tickets WHERE regexp_full_match(id, 'ticket/[0-9]+') AND queue = 'support'),
latest AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, subject FROM rows
  WHERE ticket_id IS NOT NULL AND lu IS NOT NULL ORDER BY ticket_id, lu DESC, subject DESC),
qtok AS (SELECT ticket_id, {_tokens(_terms(_title('subject')))} AS q FROM latest),
scope AS (SELECT issue_key, {_tokens('summary')} AS stok FROM issues WHERE {SCOPE}),
title_hits AS (
  SELECT DISTINCT q.ticket_id, s.issue_key FROM qtok q JOIN scope s ON len(q.q) > 0 AND list_has_all(s.stok, q.q)),
{REFERENCE_LINES.format(where=SCOPE)},
ref_hits AS (
  SELECT DISTINCT l.ticket_id, r.issue_key FROM latest l JOIN ref_lines r ON r.ref = CAST(l.ticket_id AS VARCHAR)
  WHERE l.ticket_id NOT IN (SELECT ticket_id FROM title_hits)),
{RANGES},
placed AS (
  SELECT h.ticket_id FROM (SELECT * FROM title_hits UNION ALL SELECT * FROM ref_hits) h
  JOIN ranges r USING (issue_key) WHERE h.ticket_id BETWEEN r.min_id - 10 AND r.max_id + 10)
SELECT ticket_id, subject FROM latest WHERE ticket_id NOT IN (SELECT ticket_id FROM placed)"""

# --- identity ------------------------------------------------------------------

MATCH_USER_EXACT = f"""WITH {USERS},
names AS (
  SELECT DISTINCT {_first_login('requestors')} AS requester FROM raw_tickets
  WHERE regexp_full_match(id, 'ticket/[0-9]+') AND requestors IS NOT NULL),
hits AS (
  SELECT n.requester, min(u.user_id) AS user_id, arg_min(u.name, u.user_id) AS user_name
  FROM names n JOIN users u ON lower(u.name) = lower(n.requester) GROUP BY n.requester)
SELECT n.requester, h.user_id, h.user_name FROM names n LEFT JOIN hits h USING (requester)
WHERE n.requester <> ''"""


def _short_users(names: str, key: str, min_length: int) -> str:
    """CTE body: per distinct ``key`` of ``names``, the lowest matching user
    by alias or by the short-name rule."""
    return f"""SELECT n.{key}, min(u.user_id) AS user_id, arg_min(u.name, u.user_id) AS user_name
  FROM {names} n
  LEFT JOIN user_aliases a ON lower(a.source_name) = lower(n.{key})
  JOIN users u ON (a.source_name IS NOT NULL AND lower(u.name) = lower(a.target_name))
               OR (a.source_name IS NULL AND length(n.{key}) >= {min_length} AND {_short_match('n.' + key, 'u.name')})
  GROUP BY n.{key}"""


MATCH_USER_INITIAL = f"""WITH {USERS},
names AS (
  SELECT DISTINCT creator AS name FROM ticket_history
  WHERE creator IS NOT NULL AND NOT contains(creator, '@') AND length(creator) >= 2),
hits AS ({_short_users('names', 'name', 2)})
SELECT n.name, h.user_id, h.user_name FROM names n LEFT JOIN hits h USING (name)"""

ASSIGN_REPORTER = f"""WITH {CURRENT_TICKETS}, {USERS},
asked AS (SELECT ticket_id, {_first_login('requestors')} AS requester FROM tickets WHERE queue = 'support')
SELECT a.ticket_id, arg_min(u.name, u.user_id) AS reporter
FROM asked a JOIN users u ON lower(u.name) = lower(a.requester) WHERE a.requester <> ''
GROUP BY a.ticket_id"""

ASSIGNMENT_EVENTS = f"""WITH {HISTORY}, {USERS},
owned AS (SELECT txn_id, ticket_id, created, {_OWNER} AS owner FROM hd),
owners AS (SELECT DISTINCT owner FROM owned WHERE owner IS NOT NULL),
hits AS ({_short_users('owners', 'owner', 2)})
SELECT o.txn_id, o.ticket_id, o.created, h.user_name AS assignee FROM owned o JOIN hits h USING (owner)"""

INFER_ASSIGNEE = f"""WITH {HISTORY}, {USERS},
open AS (
  SELECT issue_key, description, map_extract(custom_fields, 'origin_ticket')[1] AS origin FROM issues
  WHERE assignee IS NULL AND map_contains(custom_fields, 'origin_ticket')),
links AS (
  SELECT issue_key, {_marker('description')} AS ticket_id FROM open
  UNION SELECT c.issue_key, {_marker('c.body')} FROM issue_comments c JOIN open o USING (issue_key)),
qual AS (
  SELECT l.issue_key, h.txn_id, h.created, h.creator FROM links l JOIN open o USING (issue_key)
  JOIN hd h ON h.ticket_id = l.ticket_id
  WHERE contains(h.description, 'Ticket created by') AND h.creator IS NOT NULL AND NOT contains(h.creator, '@')
    AND CAST(h.ticket_id AS VARCHAR) IS DISTINCT FROM o.origin),
firsts AS (SELECT issue_key, arg_min(txn_id, (created, txn_id)) AS txn_id, arg_min(creator, (created, txn_id)) AS creator
           FROM qual GROUP BY issue_key),
names AS (SELECT DISTINCT creator FROM firsts),
hits AS ({_short_users('names', 'creator', 1)})
SELECT f.issue_key, f.txn_id, coalesce(h.user_name, f.creator) AS assignee FROM firsts f LEFT JOIN hits h USING (creator)"""

ISSUE_WATCHERS = f"""WITH {USERS},
synced AS (
  SELECT issue_key, description, try_cast(map_extract(custom_fields, 'origin_ticket')[1] AS BIGINT) AS origin
  FROM issues WHERE regexp_full_match(map_extract(custom_fields, 'origin_ticket')[1], '[0-9]+')),
links AS (
  SELECT issue_key, origin AS ticket_id FROM synced
  UNION SELECT issue_key, {_marker('description')} FROM synced
  UNION SELECT c.issue_key, {_marker('c.body')} FROM issue_comments c JOIN synced s USING (issue_key)),
asked AS (
  SELECT DISTINCT s.issue_key, {_first_login('r.requestors')} AS requester FROM synced s
  JOIN raw_tickets r ON regexp_full_match(r.id, 'ticket/[0-9]+') AND try_cast(substr(r.id, 8) AS BIGINT) = s.origin
  WHERE r.requestors IS NOT NULL),
req AS (
  SELECT a.issue_key, arg_min(u.name, u.user_id) AS name FROM asked a JOIN users u ON lower(u.name) = lower(a.requester)
  WHERE a.requester <> '' GROUP BY a.issue_key, a.requester),
authors AS (
  SELECT DISTINCT l.issue_key, h.creator FROM links l JOIN ticket_history h ON h.ticket_id = l.ticket_id
  WHERE h.creator IS NOT NULL AND h.creator <> 'RT_System'),
names AS (SELECT DISTINCT creator FROM authors),
hits AS ({_short_users('names', 'creator', 1)})
SELECT issue_key, 'helpdesk.lead' AS name FROM synced
UNION SELECT issue_key, name FROM req
UNION SELECT a.issue_key, h.user_name FROM authors a JOIN hits h USING (creator)"""

# --- lifecycle -----------------------------------------------------------------

DERIVE_CUSTOM_FIELDS = f"""WITH {CURRENT_TICKETS}
SELECT ticket_id, MAP {{'origin_ticket': CAST(ticket_id AS VARCHAR), 'source_queue': queue}} AS custom_fields
FROM tickets"""

INITIAL_SECURITY_LEVEL = f"""WITH rows AS (
  SELECT {_ticket_number('id')} AS ticket_id, queue, subject FROM raw_tickets WHERE regexp_full_match(id, 'ticket/[0-9]+')),
ids AS (SELECT DISTINCT ticket_id FROM rows WHERE queue = 'support'),
named AS (
  SELECT ticket_id FROM rows WHERE contains(subject, 'CONFIDENTIAL')
  UNION SELECT ticket_id FROM ticket_history
  WHERE contains(description, 'CONFIDENTIAL') OR contains(creator, 'CONFIDENTIAL') OR contains(content, 'CONFIDENTIAL'))
SELECT ticket_id, CASE WHEN ticket_id IN (SELECT ticket_id FROM named) THEN 'CONFIDENTIAL' END AS security_level FROM ids"""

RESTORE_SECURITY_LEVEL = """SELECT issue_key, 'CONFIDENTIAL' AS security_level FROM issues i
WHERE security_level IS NULL AND EXISTS (
  SELECT 1 FROM issue_comments c WHERE c.issue_key = i.issue_key AND contains(substr(c.body, 1, 32000), 'CONFIDENTIAL'))"""

ADD_LABELS = f"""WITH {NEW_ENTRIES}, {ISSUE_LINKS},
talk AS (SELECT DISTINCT ticket_id FROM new_entries
         WHERE contains(description, 'Correspondence') OR contains(description, 'Ticket created')),
touched AS (SELECT DISTINCT issue_key FROM links WHERE ticket_id IN (SELECT ticket_id FROM talk))
SELECT issue_key, list_sort(list_distinct(list_concat(coalesce(labels, []), ['new-comment']))) AS labels
FROM issues WHERE issue_key IN (SELECT issue_key FROM touched)"""

RESOLVE_REQUESTS = f"""WITH {NEW_ENTRIES}, {ISSUE_LINKS},
asked AS (SELECT DISTINCT l.issue_key FROM links l JOIN new_entries e USING (ticket_id) WHERE contains(e.description, 'resolved')),
way AS (
  SELECT from_status, arg_min(id, position) AS transition_id, arg_min(to_status, position) AS to_status
  FROM workflow_transitions WHERE contains(name, 'Resolve') GROUP BY from_status),
res AS (SELECT arg_min(id, position) AS resolution_id, arg_min(name, position) AS resolution
        FROM resolutions WHERE contains(name, 'Fixed'))
SELECT i.issue_key, w.transition_id, w.to_status, r.resolution_id, r.resolution
FROM issues i JOIN asked a USING (issue_key) JOIN way w ON w.from_status = i.status, res r
WHERE r.resolution_id IS NOT NULL"""

REOPEN_REQUESTS = f"""WITH {NEW_ENTRIES}, {ISSUE_LINKS},
asked AS (SELECT DISTINCT l.issue_key FROM links l JOIN new_entries e USING (ticket_id)
          WHERE contains(e.description, 'Status changed from ''resolved''')),
way AS (
  SELECT from_status, arg_min(id, position) AS transition_id, arg_min(to_status, position) AS to_status
  FROM workflow_transitions WHERE contains(name, 'Reopen Issue') GROUP BY from_status)
SELECT i.issue_key, w.transition_id, w.to_status
FROM issues i JOIN asked a USING (issue_key) JOIN way w ON w.from_status = i.status"""

FILTER_STALE_ISSUES = f"WITH {STALE}\nSELECT issue_key, created, assignee FROM stale"

ISSUE_ACTED_UPON = f"WITH {ACTED}\nSELECT issue_key, acted FROM acted"

TRIAGE_STALE_ISSUES = f"WITH {TRIAGE}\nSELECT * FROM triage"

APPLY_TRIAGE_TO_SNAPSHOT = f"""WITH {TRIAGE}
SELECT i.issue_key, coalesce(t.to_status, i.status) AS status,
  CASE WHEN t.issue_key IS NULL THEN i.resolution ELSE t.resolution END AS resolution,
  CASE WHEN t.issue_key IS NULL THEN i.updated AT TIME ZONE 'UTC' ELSE TIMESTAMP '2024-02-15 12:00:00' END AS updated
FROM issues i LEFT JOIN triage t USING (issue_key)"""

CREATE_MISSING_ISSUES = f"""WITH {CURRENT_TICKETS},
named AS (
  SELECT substr(regexp_replace(line, '\\r$', ''), 12) AS ref FROM (
    SELECT unnest(string_split(description, chr(10))) AS line FROM issues
    UNION ALL SELECT unnest(string_split(body, chr(10))) FROM issue_comments)
  WHERE regexp_full_match(line, 'Ticket ID: [0-9]+\\r?'))
SELECT 'ENG-' || ticket_id AS issue_key, 'ENG' AS project, 'Other' AS component, 'Bug' AS issue_type,
  'Open' AS status,
  CASE WHEN {_title('subject')} = '' THEN 'Ticket ID: ' || ticket_id ELSE {_title('subject')} END AS summary,
  CAST(ticket_id AS VARCHAR) AS origin_ticket, last_updated AS created, ['new-issue'] AS labels
FROM tickets WHERE queue = 'support' AND CAST(ticket_id AS VARCHAR) NOT IN (SELECT ref FROM named)"""

SINK_COMMENTS = f"""WITH {NEW_ENTRIES}, {_STORED_KEYS},
titles AS (
  SELECT DISTINCT ON (ticket_id) ticket_id, subject FROM (
    SELECT {_ticket_number('id')} AS ticket_id, subject, {_ticket_time('last_updated')} AS lu FROM raw_tickets)
  WHERE ticket_id IS NOT NULL AND lu IS NOT NULL ORDER BY ticket_id, lu DESC, subject DESC),
targets AS (
  SELECT e.*, i.issue_key, split_part(e.creator, '@', 1) AS who
  FROM new_entries e JOIN issues i ON {_marker('i.description')} = e.ticket_id
  WHERE NOT contains(e.description, 'Comments added by syncbot'))
SELECT t.txn_id, t.issue_key, {_body('t.created', 't.ticket_id', _title('ti.subject'))} AS body
FROM targets t LEFT JOIN titles ti USING (ticket_id)
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.issue_key = t.issue_key AND s.created = t.created AND s.who = t.who)"""

# --- replies -------------------------------------------------------------------

SCAN_ISSUE_SCOPE = f"""SELECT i.issue_key, i.status, i.summary, c.comment_id, c.created AT TIME ZONE 'UTC' AS comment_created, c.body
FROM issues i LEFT JOIN issue_comments c USING (issue_key) WHERE i.{SCOPE.replace(' AND ', ' AND i.')}"""

FLAGGED_ISSUES = f"""WITH {FLAGGED_WITH_ORIGIN}
SELECT issue_key, origin_ticket_id, summary, created AT TIME ZONE 'UTC' AS created,
  row_number() OVER (ORDER BY created, issue_key) AS position FROM targets"""

FILTER_PUBLIC_ISSUES = f"WITH {PUBLIC}\nSELECT issue_key, summary, status, created, updated FROM public"

ISSUE_REQUESTORS = f"""SELECT DISTINCT issue_key, {_from_address('body')} AS address FROM issue_comments
WHERE {_from_address('body')} IS NOT NULL"""

ISSUE_NOTIFIED = f"SELECT DISTINCT issue_key, unnest({_notified('body')}) AS address FROM issue_comments"

PENDING_RECIPIENTS = f"WITH {PENDING}\nSELECT issue_key, address FROM pending"

RELATED = FLAGGED + ", " + PUBLIC + f""",
doc AS (
  SELECT p.issue_key, list_distinct(flatten(list_concat(
    [regexp_extract_all(lower(p.summary), '[a-z0-9]+'), regexp_extract_all(lower(coalesce(p.description, '')), '[a-z0-9]+')],
    coalesce(list(regexp_extract_all(lower(c.body), '[a-z0-9]+')) FILTER (WHERE c.body IS NOT NULL), [])))) AS tok
  FROM public p LEFT JOIN issue_comments c USING (issue_key) GROUP BY p.issue_key, p.summary, p.description),
q AS (SELECT issue_key, {_tokens(_terms('summary'))} AS q FROM flagged),
related AS (
  SELECT q.issue_key, d.issue_key AS related_key FROM q JOIN doc d
  ON len(q.q) > 0 AND d.issue_key <> q.issue_key AND list_has_all(d.tok, q.q))"""

MATCH_RELATED_ISSUES = f"""WITH {RELATED}
SELECT r.issue_key, r.related_key, p.updated AS related_updated FROM related r JOIN public p ON p.issue_key = r.related_key"""

TOP_RELATED_ISSUES = f"""WITH {RELATED},
ranked AS (
  SELECT r.issue_key, CAST(row_number() OVER (PARTITION BY r.issue_key ORDER BY p.updated DESC, p.issue_key) AS INTEGER) AS rank,
         r.related_key, p.summary, p.status
  FROM related r JOIN public p ON p.issue_key = r.related_key)
SELECT * FROM ranked WHERE rank <= 5"""

RECENT = FLAGGED + ", " + PUBLIC + """,
recent AS (
  SELECT * FROM (
    SELECT f.issue_key, CAST(row_number() OVER (PARTITION BY f.issue_key ORDER BY p.created DESC, p.issue_key) AS INTEGER) AS rank,
           p.issue_key AS recent_key, p.summary, p.status
    FROM flagged f JOIN public p ON p.issue_key <> f.issue_key) WHERE rank <= 5)"""

TOP_RECENT_ISSUES = f"WITH {RECENT}\nSELECT * FROM recent"

RESULT_DIGEST = f"""WITH {RECENT},
d AS (
  SELECT issue_key, string_agg(chr(10) || '[' || recent_key || '] - ' || summary || ' - [' || status || ']' || chr(10) ||
         'https://issues.example.com/browse/' || recent_key || chr(10), '' ORDER BY rank) AS digest
  FROM recent GROUP BY issue_key)
SELECT f.issue_key, coalesce(d.digest, '') AS digest FROM flagged f LEFT JOIN d USING (issue_key)"""


def _form(x: str) -> str:
    return f"replace(replace(url_encode({x}), '%20', '+'), '~', '%7E')"


RENDER_SEARCH_LINKS = f"""WITH {FLAGGED},
q AS (
  SELECT issue_key, {_terms('summary')} AS terms,
         'key != ' || issue_key || ' AND project = ENG AND component = \"Other\"' AS scope FROM flagged),
t AS (
  SELECT issue_key,
    CASE WHEN terms <> '' THEN scope || ' AND text ~ \"' || terms || '\" ORDER BY updated DESC' ELSE '' END AS related_query,
    scope || ' ORDER BY created DESC' AS recent_query FROM q)
SELECT issue_key, related_query, recent_query, {_form('related_query')} AS related_encoded,
  {_form('recent_query')} AS recent_encoded FROM t"""

RENDER_NOTIFIED_MARKERS = f"""WITH {PENDING}
SELECT issue_key, string_agg('KB Notified: ' || address, chr(10) ORDER BY address) AS body FROM pending GROUP BY issue_key"""

CLEAR_LABELS = """WITH done AS (
  SELECT issue_key, labels FROM issues
  WHERE (list_contains(labels, 'new-issue') OR list_contains(labels, 'new-comment'))
    AND map_extract(custom_fields, 'origin_ticket')[1] <> ''),
items AS (
  SELECT issue_key, label, min(pos) AS pos FROM (
    SELECT issue_key, unnest(labels) AS label, unnest(generate_series(1, len(labels))) AS pos FROM done)
  WHERE label NOT IN ('new-issue', 'new-comment') GROUP BY issue_key, label)
SELECT d.issue_key, coalesce(list(i.label ORDER BY i.pos) FILTER (WHERE i.label IS NOT NULL), []) AS labels
FROM done d LEFT JOIN items i USING (issue_key) GROUP BY d.issue_key"""

REPLY_TO_REQUESTORS = f"""WITH {PENDING},
items AS (
  SELECT issue_key, label, min(pos) AS pos FROM (
    SELECT issue_key, unnest(labels) AS label, unnest(generate_series(1, len(labels))) AS pos FROM targets)
  WHERE label NOT IN ('new-issue', 'new-comment') GROUP BY issue_key, label),
cc AS (SELECT issue_key, string_agg(address, ', ' ORDER BY address) AS cc FROM pending GROUP BY issue_key),
kept AS (
  SELECT t.issue_key, coalesce(list(i.label ORDER BY i.pos) FILTER (WHERE i.label IS NOT NULL), []) AS labels
  FROM targets t LEFT JOIN items i USING (issue_key) GROUP BY t.issue_key)
SELECT t.issue_key, t.origin_ticket_id AS ticket_id, coalesce(c.cc, '') AS cc, c.cc IS NOT NULL AS sent, k.labels
FROM targets t LEFT JOIN cc c USING (issue_key) JOIN kept k USING (issue_key)"""

NOTIFY_ONCE_STREAM = f"""WITH {PENDING}
SELECT p.issue_key, p.address, t.origin_ticket_id AS ticket_id FROM pending p JOIN targets t USING (issue_key)"""


# Query name to its reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "ingest_ticket_feed": INGEST_TICKET_FEED,
    "stream_ticket_feed": INGEST_TICKET_FEED,
    "parse_ticket_records": PARSE_TICKET_RECORDS,
    "scan_ticket_feed": SCAN_TICKET_FEED,
    "filter_changed_tickets": FILTER_CHANGED_TICKETS,
    "normalize_times": NORMALIZE_TIMES,
    "normalize_identities": NORMALIZE_IDENTITIES,
    "clean_subjects": CLEAN_SUBJECTS,
    "search_terms": SEARCH_TERMS,
    "thread_tickets": THREAD_TICKETS,
    "order_work_queue": ORDER_WORK_QUEUE,
    "dedup_history_rows": DEDUP_HISTORY_ROWS,
    "new_history_entries": NEW_HISTORY_ENTRIES,
    "stream_new_history": NEW_HISTORY_ENTRIES,
    "high_water_mark": HIGH_WATER_MARK,
    "suppress_echo": SUPPRESS_ECHO,
    "classify_actions": CLASSIFY_ACTIONS,
    "render_comments": RENDER_COMMENTS,
    "render_descriptions": RENDER_DESCRIPTIONS,
    "extract_comment_headers": EXTRACT_COMMENT_HEADERS,
    "join_ticket_history": JOIN_TICKET_HISTORY,
    "dedup_comments": DEDUP_COMMENTS,
    "recover_ticket_links": RECOVER_TICKET_LINKS,
    "issue_id_range": ISSUE_ID_RANGE,
    "match_summary_text": MATCH_SUMMARY_TEXT,
    "match_ticket_reference": MATCH_TICKET_REFERENCE,
    "band_candidates": BAND_CANDIDATES,
    "first_matching_issue": FIRST_MATCHING_ISSUE,
    "unmatched_tickets": UNMATCHED_TICKETS,
    "match_user_exact": MATCH_USER_EXACT,
    "match_user_initial": MATCH_USER_INITIAL,
    "assign_reporter": ASSIGN_REPORTER,
    "assignment_events": ASSIGNMENT_EVENTS,
    "infer_assignee": INFER_ASSIGNEE,
    "issue_watchers": ISSUE_WATCHERS,
    "derive_custom_fields": DERIVE_CUSTOM_FIELDS,
    "initial_security_level": INITIAL_SECURITY_LEVEL,
    "restore_security_level": RESTORE_SECURITY_LEVEL,
    "add_labels": ADD_LABELS,
    "resolve_requests": RESOLVE_REQUESTS,
    "reopen_requests": REOPEN_REQUESTS,
    "filter_stale_issues": FILTER_STALE_ISSUES,
    "issue_acted_upon": ISSUE_ACTED_UPON,
    "triage_stale_issues": TRIAGE_STALE_ISSUES,
    "apply_triage_to_snapshot": APPLY_TRIAGE_TO_SNAPSHOT,
    "create_missing_issues": CREATE_MISSING_ISSUES,
    "sink_comments": SINK_COMMENTS,
    "scan_issue_scope": SCAN_ISSUE_SCOPE,
    "flagged_issues": FLAGGED_ISSUES,
    "filter_public_issues": FILTER_PUBLIC_ISSUES,
    "issue_requestors": ISSUE_REQUESTORS,
    "issue_notified": ISSUE_NOTIFIED,
    "pending_recipients": PENDING_RECIPIENTS,
    "match_related_issues": MATCH_RELATED_ISSUES,
    "top_related_issues": TOP_RELATED_ISSUES,
    "top_recent_issues": TOP_RECENT_ISSUES,
    "result_digest": RESULT_DIGEST,
    "render_search_links": RENDER_SEARCH_LINKS,
    "render_notified_markers": RENDER_NOTIFIED_MARKERS,
    "clear_labels": CLEAR_LABELS,
    "reply_to_requestors": REPLY_TO_REQUESTORS,
    "notify_once_stream": NOTIFY_ONCE_STREAM,
}
