"""Reference SQL (DuckDB dialect) for the reports, as an independent statement of their results.

Each constant is a complete query over views named after the archive tables
(``posts``, ``lexicon``, ``search_requests``, ``documents``, ``conversations``)
for the report's default parameters. Tests run them in DuckDB and compare the
rows with the Spark result as multisets. DuckDB lists are 1-based, and a
negative index counts from the end, so every neighbour lookup is guarded.
"""

from __future__ import annotations

from contextlens.functions.tokens import TOKEN_PATTERN, WHITESPACE_CLASS
from contextlens.plans.reports import DEFAULT_TARGET, DEFAULT_TOP, PUNCTUATION_SYMBOLS

_PAT = TOKEN_PATTERN.replace("'", "''")
_T = DEFAULT_TARGET
_K = DEFAULT_TOP

# live posts with their tokens
_TOKENS = f"""
live as (select * from posts where delete is null),
tok as (select id, lang, text, "user".id as user_id, regexp_extract_all(text, '{_PAT}', 0) as toks from live)
"""

# one row per hit of the default target: id, lang, pos (0-based), m1, p1, m2, p2
_HITS = (
    _TOKENS
    + f""",
ix as (select id, lang, user_id, toks, unnest(generate_series(1, len(toks))) as i from tok where contains(text, '{_T}')),
hits as (
  select id, lang, user_id, i - 1 as pos,
         case when i > 1 then toks[i - 1] else '' end as m1,
         coalesce(toks[i + 1], '') as p1,
         case when i > 2 then toks[i - 2] else '' end as m2,
         coalesce(toks[i + 2], '') as p2
  from ix where toks[i] = '{_T}'
),
sym as (select distinct symbol from lexicon where symbol is not null)
"""
)

_CODE_POINTS = """
live as (select * from posts where delete is null),
cp as (select id, lang, unnest(regexp_extract_all(text, '(?s).', 0)) as symbol from live),
sym as (select distinct symbol from lexicon where symbol is not null),
occ as (select cp.* from cp where symbol in (select symbol from sym))
"""

LIVE_POSTS_SQL = """
select id, text, lang, retweet_count, favorite_count, created_at, "user".id as user_id, timestamp_ms
from posts where delete is null
"""

TOTAL_AND_TWEET_COUNTS_SQL = f"""
select count(*) as total_count, count(*) filter (where contains(text, '{_T}')) as tweet_count
from posts where delete is null
"""

POSTS_CONTAINING_PERCENT_SQL = """
select id, text, lang, "user".id as user_id from posts where delete is null and contains(text, '%')
"""

TOKENS_FLAT_SQL = (
    "with "
    + _TOKENS
    + """
select id, (i - 1)::int as pos, toks[i] as token
from (select id, toks, unnest(generate_series(1, len(toks))) as i from tok)
"""
)

CONTEXT_WINDOWS_W1_SQL = "with " + _HITS + f"select id, pos::int as pos, m1 as tok_m1, '{_T}' as tok_0, p1 as tok_p1 from hits"

CONTEXT_WINDOWS_W2_SQL = (
    "with " + _HITS + f"select id, pos::int as pos, m2 as tok_m2, m1 as tok_m1, '{_T}' as tok_0, p1 as tok_p1, p2 as tok_p2 from hits"
)

MATCH_COUNT_SQL = "with " + _HITS + "select count(*) as match_count from hits"

NEIGHBOURS_BEFORE_SQL = "with " + _HITS + "select m1 as symbol, count(*) as count from hits where m1 in (select symbol from sym) group by 1"

NEIGHBOURS_AFTER_SQL = "with " + _HITS + "select p1 as symbol, count(*) as count from hits where p1 in (select symbol from sym) group by 1"

NEIGHBOURS_AT_P2_SQL = "with " + _HITS + "select p2 as symbol, count(*) as count from hits where p2 in (select symbol from sym) group by 1"

BEFORE_AFTER_COUNTS_SQL = (
    "with "
    + _HITS
    + """
select count(*) as match_count,
       count(*) filter (where m1 in (select symbol from sym)) as before_count,
       count(*) filter (where p1 in (select symbol from sym)) as after_count
from hits
"""
)

_BEFORE = "select m1 as symbol, count(*) as count from hits where m1 in (select symbol from sym) group by 1"
_AFTER = "select p1 as symbol, count(*) as count from hits where p1 in (select symbol from sym) group by 1"


def _ranked(inner: str, value: str = "count", k: int = _K) -> str:
    return f"""
select (row_number() over (order by {value} desc, symbol))::int as rank, symbol, {value}
from ({inner}) order by {value} desc, symbol limit {k}
"""


BEFORE_TOP_SQL = "with " + _HITS + _ranked(_BEFORE)

AFTER_TOP_SQL = "with " + _HITS + _ranked(_AFTER)

NEIGHBOUR_TABLE_SQL = (
    "with "
    + _HITS
    + f""",
b as ({_ranked(_BEFORE)}), a as ({_ranked(_AFTER)})
select coalesce(b.symbol, a.symbol) as symbol, b.count as count_before, a.count as count_after
from b full outer join a on a.symbol = b.symbol
"""
)

SYMBOL_COUNTS_SQL = "with " + _CODE_POINTS + "select symbol, count(*) as count from occ group by 1"

ALL_SYMBOL_TOP_SQL = "with " + _CODE_POINTS + _ranked("select symbol, count(*) as count from occ group by 1")

SYMBOL_PRESENCE_COUNTS_SQL = (
    "with " + _CODE_POINTS + """
select symbol, count(*) as posts from (
  select list_distinct(regexp_extract_all(text, '(?s).', 0)) as cps from live
), unnest(cps) as u(symbol)
where symbol in (select symbol from sym) group by 1
"""
)

LANGUAGE_COUNTS_SQL = f"""
select lang, count(*) as count from posts where delete is null and contains(text, '{_T}') group by 1
"""

LOCATION_COUNTS_SQL = f"""
select geo.type as geo_type, "user".location as location, count(*) as count
from posts where delete is null and contains(text, '{_T}') group by 1, 2
"""

_NAMES = """
names as (
  select en, arg_max(symbol, ord) as symbol
  from (select *, row_number() over () as ord from lexicon) group by en
)
"""

RESOLVE_SYMBOL_SQL = (
    "with "
    + _NAMES
    + """
select r.request_id, r.emoji_match, n.symbol, n.symbol is not null as found
from search_requests r left join names n on n.en = ':' || r.emoji_match || ':'
"""
)

SYMBOL_NAMES_SQL = (
    "with "
    + _CODE_POINTS
    + """
select o.symbol, l.en as name, count(*) as count
from occ o join (select distinct on (symbol) symbol, en from lexicon) l using (symbol) group by 1, 2
"""
)

SEARCH_SUMMARY_SQL = (
    "with "
    + _HITS
    + f"""
select (select count(*) from live) as total_count,
       (select count(*) from live where contains(text, '{_T}')) as tweet_count,
       count(*) as match_count,
       count(*) filter (where m1 in (select symbol from sym)) as before_count,
       count(*) filter (where p1 in (select symbol from sym)) as after_count
from hits
"""
)

CONTEXT_SEARCH_SQL = (
    "with "
    + _HITS
    + f""",
cp as (select unnest(regexp_extract_all(text, '(?s).', 0)) as symbol from live),
allc as (select symbol, count(*) as count from cp where symbol in (select symbol from sym) group by 1),
summary as ({SEARCH_SUMMARY_SQL.replace("with " + _HITS, "")})
select 'summary' as section, 'total_count' as item, null::int as rank, total_count as value from summary
union all select 'summary', 'tweet_count', null, tweet_count from summary
union all select 'summary', 'match_count', null, match_count from summary
union all select 'summary', 'before_count', null, before_count from summary
union all select 'summary', 'after_count', null, after_count from summary
union all select 'before', symbol, rank, count from ({_ranked(_BEFORE)})
union all select 'after', symbol, rank, count from ({_ranked(_AFTER)})
union all select 'all', symbol, rank, count from ({_ranked("select * from allc")})
union all select 'lang', lang, null, count(*) from live where contains(text, '{_T}') group by lang
"""
)

PRESENCE_SEARCH_SQL = (
    "with "
    + _CODE_POINTS
    + f""",
pres as (
  select symbol, count(*) as posts from (
    select list_distinct(regexp_extract_all(text, '(?s).', 0)) as cps from live where contains(text, '{_T}')
  ), unnest(cps) as u(symbol)
  where symbol in (select symbol from sym) group by 1
)
"""
    + _ranked("select * from pres", value="posts")
)

_PUNCT = ", ".join("'" + s + "'" for s in PUNCTUATION_SYMBOLS)


def _adapted_neighbours(table: str, id_col: str, group: str | None) -> str:
    g = f"{group} as grp," if group else ""
    gsel = "grp," if group else ""
    return f"""
with tok as (select {g} regexp_extract_all(text, '{_PAT}', 0) as toks from {table} where contains(text, 'the')),
ix as (select {gsel} toks, unnest(generate_series(1, len(toks))) as i from tok),
hits as (select {gsel} case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1
         from ix where toks[i] = 'the'),
sides as (select {gsel} m1 as symbol, 1 as b, 0 as a from hits union all select {gsel} p1, 0, 1 from hits)
select {gsel.replace("grp", "grp as " + (group or ""))} symbol, sum(b)::bigint as count_before, sum(a)::bigint as count_after
from sides where symbol in ({_PUNCT}) group by all
"""


DOCUMENT_CONTEXT_SEARCH_SQL = _adapted_neighbours("documents", "doc_id", None)

CONVERSATION_CONTEXT_SEARCH_SQL = _adapted_neighbours("conversations", "conv_id", "role")

_REQUESTS = (
    _NAMES
    + """,
req as (
  select r.*, n.symbol,
         case when n.symbol is null then 'unknown_name' when r."window" < 1 then 'bad_window' else 'ok' end as status
  from search_requests r left join names n on n.en = ':' || r.emoji_match || ':'
)
"""
)

MULTI_TARGET_SEARCH_SQL = (
    "with "
    + _TOKENS
    + ", "
    + _REQUESTS
    + """,
targets as (select distinct symbol as target from req where status = 'ok'),
sym as (select distinct symbol from lexicon where symbol is not null),
pairs as (select t.target, tok.toks from tok join targets t on contains(tok.text, t.target)),
ix as (select target, toks, unnest(generate_series(1, len(toks))) as i from pairs),
hits as (select target, case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1
         from ix where toks[i] = target),
per as (
  select t.target,
         (select count(*) from pairs p where p.target = t.target) as tweet_count,
         (select count(*) from hits h where h.target = t.target) as match_count,
         (select count(*) from hits h where h.target = t.target and m1 in (select symbol from sym)) as before_count,
         (select count(*) from hits h where h.target = t.target and p1 in (select symbol from sym)) as after_count
  from targets t
)
select r.request_id, r.symbol, r.status,
       case when r.status = 'ok' then (select count(*) from live) end as total_count,
       case when r.status = 'ok' then p.tweet_count end as tweet_count,
       case when r.status = 'ok' then p.match_count end as match_count,
       case when r.status = 'ok' then p.before_count end as before_count,
       case when r.status = 'ok' then p.after_count end as after_count
from req r left join per p on p.target = r.symbol
"""
)

MULTI_TARGET_NEIGHBOURS_SQL = (
    "with "
    + _TOKENS
    + ", "
    + _REQUESTS
    + f""",
ok as (select request_id, symbol as target, coalesce(top, {_K}) as k from req where status = 'ok'),
targets as (select distinct target from ok),
sym as (select distinct symbol from lexicon where symbol is not null),
pairs as (select t.target, tok.toks from tok join targets t on contains(tok.text, t.target)),
ix as (select target, toks, unnest(generate_series(1, len(toks))) as i from pairs),
hits as (select target, case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1
         from ix where toks[i] = target),
sides as (select target, 'before' as side, m1 as symbol from hits union all select target, 'after', p1 from hits),
counts as (select target, side, symbol, count(*) as count from sides where symbol in (select symbol from sym) group by all),
ranked as (select *, row_number() over (partition by target, side order by count desc, symbol) as rk from counts)
select o.request_id, r.symbol,
       max(case when side = 'before' then count end) as count_before,
       max(case when side = 'after' then count end) as count_after
from ok o join ranked r on r.target = o.target and r.rk <= o.k
group by all
"""
)

_WS = WHITESPACE_CLASS


def _json_int(path: str) -> str:
    return f"case when json_type(j, '{path}') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(j, '{path}') as bigint) end"


def _json_str(path: str) -> str:
    return (
        f"case when json_type(j, '{path}') = 'VARCHAR' then json_extract_string(j, '{path}') "
        f"when json_type(j, '{path}') = 'NULL' then null else json_extract(j, '{path}')::varchar end"
    )


def _json_num(path: str) -> str:
    return (
        f"case when json_type(j, '{path}') in ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"then try_cast(json_extract(j, '{path}') as double) end"
    )


ARCHIVE_SCAN_SQL = f"""
with l as (
  select file_name, line_no, line,
         coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) as ok,
         case when coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) then line else '{{}}' end as j
  from archive_lines where not regexp_matches(line, '^[{_WS}]*$')
),
l2 as (select *, coalesce(json_type(j, '$.delete') = 'OBJECT', false) as notice from l)
select file_name, line_no,
  case when ok and not notice then {_json_int('$.id')} end as id,
  case when ok and not notice then {_json_str('$.text')} end as text,
  case when ok and not notice then {_json_str('$.lang')} end as lang,
  case when ok and not notice then {_json_int('$.retweet_count')} end as retweet_count,
  case when ok and not notice then {_json_int('$.favorite_count')} end as favorite_count,
  case when ok and not notice then {_json_str('$.created_at')} end as created_at,
  case when ok and not notice and json_type(j, '$.geo') = 'OBJECT' then {_json_str('$.geo.type')} end as geo_type,
  case when ok and not notice and json_type(j, '$.geo') = 'OBJECT' and json_type(j, '$.geo.coordinates') = 'ARRAY'
       then {_json_num('$.geo.coordinates[0]')} end as latitude,
  case when ok and not notice and json_type(j, '$.geo') = 'OBJECT' and json_type(j, '$.geo.coordinates') = 'ARRAY'
       then {_json_num('$.geo.coordinates[1]')} end as longitude,
  case when ok and notice then {_json_int('$.delete.status.id')} end as delete_id,
  case when ok and notice then {_json_int('$.delete.status.user_id')} end as delete_user_id
from l2
"""

ARCHIVE_VALIDATION_SQL = f"""
with l as (
  select file_name, line_no, line,
         regexp_matches(line, '^[{_WS}]*$') as blank,
         coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) as ok,
         case when coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) then line else '{{}}' end as j
  from archive_lines
),
t as (
  select *,
    case when not ok then null else (
      (json_type(j, '$.id') not in ('BIGINT', 'UBIGINT', 'NULL'))
      or (json_type(j, '$.retweet_count') not in ('BIGINT', 'UBIGINT', 'NULL'))
      or (json_type(j, '$.favorite_count') not in ('BIGINT', 'UBIGINT', 'NULL'))
      or (json_type(j, '$.id_str') not in ('VARCHAR', 'NULL'))
      or (json_type(j, '$.text') not in ('VARCHAR', 'NULL'))
      or (json_type(j, '$.lang') not in ('VARCHAR', 'NULL'))
      or (json_type(j, '$.created_at') not in ('VARCHAR', 'NULL'))
      or (json_type(j, '$.timestamp_ms') not in ('VARCHAR', 'NULL'))
      or (json_type(j, '$.geo') not in ('OBJECT', 'NULL'))
      or (json_type(j, '$.user') not in ('OBJECT', 'NULL'))
      or (json_type(j, '$.geo.coordinates') not in ('ARRAY', 'NULL'))
      or (json_type(j, '$.geo.coordinates') = 'ARRAY' and exists (
            select 1 from unnest(range(json_array_length(j, '$.geo.coordinates')::bigint)) as r(i)
            where json_type(j, '$.geo.coordinates[' || i || ']') not in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
    ) end as bad
  from l
)
select file_name, line_no,
  case when blank then 'blank' when not ok then 'malformed'
       when coalesce(json_type(j, '$.delete') = 'OBJECT', false) then 'deletion'
       when coalesce(bad, false) then 'bad_type' else 'post' end as status,
  case when blank or not ok then null
       when coalesce(json_type(j, '$.delete') = 'OBJECT', false) then {_json_int('$.delete.status.id')}
       when coalesce(bad, false) then null
       else {_json_int('$.id')} end as post_id
from t
"""

RESULT_CSV_EXPORT_SQL = f"select symbol as emoji, count_before, count_after from ({NEIGHBOUR_TABLE_SQL})"

_ARCHIVE_RECORDS = f"rec as ({ARCHIVE_SCAN_SQL})"

# The symbol named tatryfleack, or the one that has the first name of a lexicon without it.
ARCHIVE_CONTEXT_SEARCH_SQL = f"""
with {_ARCHIVE_RECORDS},
live as (select * from rec where delete_id is null),
lx as (select symbol, en, row_number() over () as ord from lexicon),
named as (select en from lx where en like ':_%:' order by en <> ':tatryfleack:', ord limit 1),
tg as (select max_by(symbol, ord) as t from lx where en = (select en from named)),
tok as (select t, regexp_extract_all(text, '{_PAT}', 0) as toks from live, tg where contains(text, t)),
ix as (select t, toks, unnest(generate_series(1, len(toks))) as i from tok),
hits as (select case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1 from ix where toks[i] = t),
sym as (select distinct symbol from lexicon where symbol is not null)
select (select count(*) from live) as total_count,
       (select count(*) from live, tg where contains(text, t)) as tweet_count,
       count(*) as match_count,
       count(*) filter (where m1 in (select symbol from sym)) as before_count,
       count(*) filter (where p1 in (select symbol from sym)) as after_count
from hits
"""

SEARCH_RESTART_SQL = f"""
with {_ARCHIVE_RECORDS},
live as (select * from rec where delete_id is null),
tok as (select regexp_extract_all(text, '{_PAT}', 0) as toks from live where contains(text, '{_T}')),
ix as (select toks, unnest(generate_series(1, len(toks))) as i from tok),
hits as (select case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1 from ix where toks[i] = '{_T}'),
sym as (select distinct symbol from lexicon where symbol is not null),
s as (select m1 as symbol, 1 as b, 0 as a from hits union all select p1, 0, 1 from hits)
select symbol, sum(b)::bigint as count_before, sum(a)::bigint as count_after
from s where symbol in (select symbol from sym) group by 1
"""

INCREMENTAL_SEARCH_SQL = f"""
with {_ARCHIVE_RECORDS},
texts as (select text from posts where delete is null union all select text from rec where delete_id is null),
sym as (select distinct symbol from lexicon where symbol is not null),
cp as (select unnest(regexp_extract_all(text, '(?s).', 0)) as symbol from texts)
select symbol, count(*) as count from cp where symbol in (select symbol from sym) group by 1
"""
