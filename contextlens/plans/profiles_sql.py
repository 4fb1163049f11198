"""Reference SQL (DuckDB dialect) for the profile, symbol-relation, deletion and estimate reports.

Written independently of the Spark plans, for the reports' default
parameters, over views named after the archive tables.
"""

from __future__ import annotations

from contextlens.functions.tokens import TOKEN_PATTERN, WHITESPACE_CLASS
from contextlens.plans.reports import DEFAULT_TARGET, DEFAULT_TOP
from contextlens.plans.reports_sql import _WS, _json_int, _json_str

_PAT = TOKEN_PATTERN.replace("'", "''")
_T = DEFAULT_TARGET
_K = DEFAULT_TOP

_LIVE = "live as (select * from posts where delete is null)"
_TOK = f"tok as (select *, \"user\".id as user_id, regexp_extract_all(text, '{_PAT}', 0) as toks from live)"
_SYM = "sym as (select distinct symbol from lexicon where symbol is not null)"
_ALL_TOKENS = "flat as (select user_id, lang, unnest(toks) as token from tok)"
_CP = "cp as (select *, regexp_extract_all(text, '(?s).', 0) as cps from live)"
_CREATED = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')"
_HITS = f"""
ix as (select lang, toks, unnest(generate_series(1, len(toks))) as i from tok where contains(text, '{_T}')),
hits as (select lang, case when i > 1 then toks[i - 1] else '' end as m1, coalesce(toks[i + 1], '') as p1
         from ix where toks[i] = '{_T}')
"""

TOKEN_COUNTS_SQL = f"""
with {_LIVE}, {_TOK},
occ as (select unnest(toks) as token from tok),
pres as (select unnest(list_distinct(toks)) as token from tok)
select o.token, o.count, p.posts from
  (select token, count(*) as count from occ group by 1) o
  join (select token, count(*) as posts from pres group by 1) p using (token)
"""

HASHTAG_COUNTS_SQL = f"""
with {_LIVE}, {_TOK},
occ as (select unnest(toks) as token from tok),
pres as (select unnest(list_distinct(toks)) as token from tok)
select o.token as hashtag, o.count, p.posts from
  (select token, count(*) as count from occ where regexp_matches(token, '^#[\\p{{L}}\\p{{N}}_]') group by 1) o
  join (select token, count(*) as posts from pres group by 1) p using (token)
"""

MENTION_COUNTS_SQL = f"""
with {_LIVE}, {_TOK}, {_ALL_TOKENS}
select token as mention, count(*) as count, count(distinct user_id) as authors
from flat where regexp_matches(token, '^@[\\p{{L}}\\p{{N}}_]') group by 1
"""

NON_LEXICON_SYMBOL_COUNTS_SQL = f"""
with {_LIVE}, {_TOK}, {_ALL_TOKENS}, {_SYM}
select token, count(*) as count from flat
where not regexp_matches(token, '^[''#@]?[\\p{{L}}\\p{{N}}_]') and token not in (select symbol from sym)
group by 1
"""

TOKENS_PER_POST_STATS_SQL = f"""
with {_LIVE}, {_TOK}, n as (select lang, coalesce(len(toks), 0) as n from tok)
select lang, count(*) as posts, sum(n)::bigint as tokens, min(n)::bigint as min_tokens, max(n)::bigint as max_tokens,
       sum(n) / count(*) as avg_tokens
from n group by 1
"""

TARGET_LANG_SHARE_SQL = f"""
with {_LIVE}
select lang, count(*) as posts, count(*) filter (where contains(text, '{_T}')) as matching,
       (count(*) filter (where contains(text, '{_T}')))::double / count(*) as share
from live group by 1
"""

USER_TARGET_USAGE_SQL = f"""
with {_LIVE}, {_TOK}
select user_id, count(*) as posts, sum(len(list_filter(toks, lambda t: t = '{_T}')))::bigint as hits
from tok where contains(text, '{_T}') group by 1
"""

TOP_AUTHORS_SQL = f"""
with {_LIVE},
a as (select "user".id as user_id, count(*) as posts,
             arg_max("user".screen_name, timestamp_ms::bigint) as screen_name
      from live where "user".id is not null group by 1)
select (row_number() over (order by posts desc, user_id))::int as rank, user_id, screen_name, posts,
       posts / (select count(*) from live) as share
from a order by posts desc, user_id limit 20
"""

CAPTURE_DELAY_STATS_SQL = f"""
with {_LIVE},
d as (select (to_timestamp(timestamp_ms::bigint / 1000))::date as day,
             floor((timestamp_ms::bigint - epoch_ms({_CREATED})) / 1000)::bigint as delay from live)
select day, count(*) as posts, count(*) filter (where delay > 600) as late,
       count(*) filter (where delay is null) as unknown, max(delay) as max_delay
from d group by 1
"""

HOURLY_TARGET_POSTS_SQL = f"""
with {_LIVE}
select date_trunc('hour', {_CREATED})::timestamp as hour, count(*) as posts
from live where contains(text, '{_T}') group by 1
"""

DAILY_SYMBOL_COUNTS_SQL = f"""
with {_LIVE}, {_CP}, {_SYM},
o as (select ({_CREATED})::date as day, unnest(cps) as symbol from cp)
select day, symbol, count(*) as count from o where symbol in (select symbol from sym) group by 1, 2
"""

SYMBOL_COUNTS_BY_LANGUAGE_SQL = f"""
with {_LIVE}, {_CP}, {_SYM},
o as (select lang, unnest(cps) as symbol from cp)
select lang, symbol, count(*) as count from o where symbol in (select symbol from sym) group by 1, 2
"""

TOP_SYMBOLS_PER_LANGUAGE_SQL = f"""
with c as ({SYMBOL_COUNTS_BY_LANGUAGE_SQL}),
r as (select lang, (row_number() over (partition by lang order by count desc, symbol))::int as rank, symbol, count from c)
select * from r where rank <= 5
"""

NEIGHBOURS_BY_LANGUAGE_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM}, {_HITS},
s as (select lang, m1 as symbol, 1 as b, 0 as a from hits union all select lang, p1, 0, 1 from hits)
select lang, symbol, sum(b)::bigint as count_before, sum(a)::bigint as count_after
from s where symbol in (select symbol from sym) group by 1, 2
"""

NEIGHBOUR_WORD_TOP_SQL = f"""
with {_LIVE}, {_TOK}, {_HITS},
s as (select 'before' as side, m1 as token from hits union all select 'after', p1 from hits),
c as (select side, token, count(*) as count from s where token <> '' group by 1, 2),
r as (select side, (row_number() over (partition by side order by count desc, token))::int as rank, token, count from c)
select * from r where rank <= {_K}
"""

WINDOW_SEQUENCE_TOP_SQL = f"""
with {_LIVE}, {_TOK}, {_HITS},
c as (select m1 as tok_m1, p1 as tok_p1, count(*) as count from hits group by 1, 2)
select (row_number() over (order by count desc, tok_m1, tok_p1))::int as rank, tok_m1, tok_p1, count
from c order by count desc, tok_m1, tok_p1 limit {_K}
"""

GEO_CELL_COUNTS_SQL = f"""
with {_LIVE}
select floor(geo.coordinates[1])::int as lat_cell, floor(geo.coordinates[2])::int as lon_cell, count(*) as posts
from live where geo.coordinates[1] is not null and geo.coordinates[2] is not null and len(geo.coordinates) >= 2
group by 1, 2
"""

_WS = WHITESPACE_CLASS

REPEATED_TEXT_GROUPS_SQL = f"""
with {_LIVE},
n as (select id, "user".id as user_id,
             trim(regexp_replace(lower(regexp_replace(text, 'https?://[^{_WS}]*', '', 'g')), '[{_WS}]+', ' ', 'g'), ' ') as norm_text
      from live where text is not null)
select norm_text, count(*) as posts, count(distinct id) as ids, count(distinct user_id) as users
from n group by 1 having count(*) >= 2
"""

_CURRENT = f"""
{_LIVE},
cur as (
  select * from (
    select *, row_number() over (partition by id order by timestamp_ms::bigint desc nulls last,
                                 retweet_count desc nulls last, favorite_count desc nulls last,
                                 text desc nulls last, lang desc nulls last, created_at desc nulls last,
                                 "user".id desc nulls last) as rn
    from live where id is not null) where rn = 1
)
"""

POST_DEDUP_KEYS_SQL = f"""
with {_CURRENT}
select id, timestamp_ms, retweet_count, favorite_count from cur
"""

APPLY_DELETIONS_KEYS_SQL = f"""
with {_CURRENT}
select id, timestamp_ms, retweet_count, favorite_count from cur
where id not in (select delete.status.id from posts where delete is not null and delete.status.id is not null)
"""

DELETED_POST_COUNTS_SQL = """
select delete.status.user_id as user_id, count(*) as notices,
       count(*) filter (where delete.status.id in (select id from posts where delete is null and id is not null)) as matched
from posts where delete is not null group by 1
"""

ENGAGEMENT_BY_SYMBOL_SQL = f"""
with {_CURRENT}, {_SYM},
p as (select retweet_count, favorite_count, unnest(list_distinct(regexp_extract_all(text, '(?s).', 0))) as symbol from cur)
select symbol, count(*) as posts, coalesce(sum(retweet_count), 0)::bigint as retweets,
       coalesce(sum(favorite_count), 0)::bigint as favorites
from p where symbol in (select symbol from sym) group by 1
"""

NEIGHBOUR_LIFT_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM}, {_HITS}, {_CP},
nb as (select symbol, count(*) as neighbours from (select m1 as symbol from hits union all select p1 from hits)
       where symbol in (select symbol from sym) group by 1),
c as (select symbol, count(*) as count from (select unnest(cps) as symbol from cp)
      where symbol in (select symbol from sym) group by 1)
select nb.symbol, nb.neighbours,
       case when c.count > 0 then (nb.neighbours / (select sum(neighbours) from nb)) / (c.count / (select sum(count) from c)) end as lift
from nb left join c using (symbol)
"""

SYMBOL_ADJACENCY_PAIRS_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM},
ix as (select toks, unnest(generate_series(1, len(toks) - 1)) as i from tok where len(toks) >= 2)
select toks[i] as first, toks[i + 1] as second, count(*) as count from ix
where toks[i] in (select symbol from sym) and toks[i + 1] in (select symbol from sym) group by 1, 2
"""

SYMBOL_POST_COOCCURRENCE_SQL = f"""
with {_LIVE}, {_SYM},
r as (select row_number() over () as rid, text from live),
p as (select distinct rid, symbol from (select rid, unnest(regexp_extract_all(text, '(?s).', 0)) as symbol from r)
      where symbol in (select symbol from sym))
select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as posts
from p a join p b on a.rid = b.rid and a.symbol < b.symbol group by 1, 2
"""

SYMBOL_SEQUENCES_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM},
r as (select row_number() over () as rid, toks from tok),
ix as (select rid, toks, unnest(generate_series(1, len(toks))) as i from r),
s as (select rid, i, toks[i] as token from ix where toks[i] in (select symbol from sym)),
g as (select rid, i - row_number() over (partition by rid order by i) as grp, i, token from s),
runs as (select string_agg(token, '' order by i) as sequence, count(*)::int as length from g group by rid, grp)
select sequence, length, count(*) as count from runs where length >= 2 group by 1, 2
"""

APPROX_SYMBOL_HEAVY_HITTERS_SQL = f"""
with {_LIVE}, {_CP}, {_SYM},
c as (select symbol, count(*) as count from (select unnest(cps) as symbol from cp)
      where symbol in (select symbol from sym) group by 1)
select symbol, count as est_count from c where count >= 0.001 * (select sum(count) from c)
"""

_POST_FIELDS = 'id, text, lang, retweet_count, favorite_count, created_at, "user".id as user_id, timestamp_ms'

POST_DEDUP_SQL = f"with {_CURRENT} select {_POST_FIELDS} from cur"

APPLY_DELETIONS_SQL = f"""
with {_CURRENT}
select {_POST_FIELDS} from cur
where id not in (select delete.status.id from posts where delete is not null and delete.status.id is not null)
"""

STREAM_APPLY_DELETIONS_SQL = f"""
with {_CURRENT}
select id, text, lang, retweet_count, favorite_count, "user".id as user_id, timestamp_ms from cur
where id not in (select delete.status.id from posts where delete is not null and delete.status.id is not null)
"""

NEIGHBOUR_COUNTS_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM}, {_HITS},
s as (select m1 as symbol, 1 as b, 0 as a from hits union all select p1, 0, 1 from hits)
select symbol, sum(b)::bigint as count_before, sum(a)::bigint as count_after
from s where symbol in (select symbol from sym) group by 1
"""

LEXICON_LOAD_SQL = "select (row_number() over () - 1)::int as ord, symbol, en as name from lexicon"

_ON_TIME = f"""
ev as (
  select *, {_CREATED} as created,
         {_CREATED} is null or (timestamp_ms::bigint - epoch_ms({_CREATED})) > 600000 as late
  from live
)
"""

STREAM_WINDOWED_TARGET_COUNTS_SQL = f"""
with {_LIVE}, {_ON_TIME}
select date_trunc('hour', created)::timestamp as window_start,
       (date_trunc('hour', created) + interval 1 hour)::timestamp as window_end, count(*) as posts
from ev where not late and contains(text, '{_T}') group by 1, 2
"""

STREAM_USER_SESSIONS_SQL = f"""
with {_LIVE}, {_ON_TIME},
o as (select "user".id as user_id, created::timestamp as created from ev where not late and "user".id is not null),
g as (select *, case when lag(created) over (partition by user_id order by created) is null
                       or created - lag(created) over (partition by user_id order by created) > interval 30 minute
                     then 1 else 0 end as brk from o),
s as (select *, sum(brk) over (partition by user_id order by created rows unbounded preceding) as sid from g)
select user_id, min(created) as session_start, max(created) + interval 30 minute as session_end, count(*) as posts
from s group by user_id, sid
"""

# Stored posts after merging the archive files: the deletions-applied start table and the
# parsed archive posts compete per id; every id named by a notice in either table is removed.
ARCHIVE_UPSERT_SQL = f"""
with {_CURRENT},
start as (
  select id, text, lang, retweet_count, favorite_count, created_at, "user".id as user_id, timestamp_ms from cur
  where id not in (select delete.status.id from posts where delete is not null and delete.status.id is not null)
),
l as (
  select line,
         coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) as ok,
         case when coalesce(case when json_valid(line) then json_type(line) = 'OBJECT' else false end, false) then line else '{{}}' end as j
  from archive_lines where not regexp_matches(line, '^[{_WS}]*$')
),
l2 as (select *, coalesce(json_type(j, '$.delete') = 'OBJECT', false) as notice from l where ok),
arrived as (
  select {_json_int('$.id')} as id, {_json_str('$.text')} as text, {_json_str('$.lang')} as lang,
         {_json_int('$.retweet_count')} as retweet_count, {_json_int('$.favorite_count')} as favorite_count,
         {_json_str('$.created_at')} as created_at,
         case when json_type(j, '$.user') = 'OBJECT' then {_json_int('$.user.id')} end as user_id,
         {_json_str('$.timestamp_ms')} as timestamp_ms
  from l2 where not notice
),
gone as (
  select {_json_int('$.delete.status.id')} as id from l2 where notice
  union all
  select delete.status.id from posts where delete is not null
),
both_rows as (select * from start union all select * from arrived where id is not null),
ranked as (
  select *, row_number() over (partition by id order by timestamp_ms::bigint desc nulls last,
                               retweet_count desc nulls last, favorite_count desc nulls last,
                               text desc nulls last, lang desc nulls last, created_at desc nulls last,
                               user_id desc nulls last) as rn
  from both_rows
)
select id, text, lang, retweet_count, favorite_count, created_at, user_id, timestamp_ms from ranked
where rn = 1 and id not in (select id from gone where id is not null)
"""

PAIR_COUNTS_REFRESH_SQL = f"""
with {_SYM}, upserted as ({ARCHIVE_UPSERT_SQL}),
tok as (select regexp_extract_all(text, '{_PAT}', 0) as toks from upserted),
ix as (select toks, unnest(generate_series(1, len(toks) - 1)) as i from tok where len(toks) >= 2)
select toks[i] as first, toks[i + 1] as second, count(*) as count from ix
where toks[i] in (select symbol from sym) and toks[i + 1] in (select symbol from sym) group by 1, 2
"""
