"""Reference SQL (DuckDB dialect) for collocates, trends, indexed searches and account reports, with their default parameters."""

from __future__ import annotations

from contextlens.plans.profiles_sql import _CREATED, _CURRENT, _K, _LIVE, _PAT, _SYM, _TOK, _WS, ARCHIVE_UPSERT_SQL
from contextlens.plans.reports_sql import _REQUESTS

SYMBOL_COLLOCATES_SQL = f"""
with {_LIVE}, {_SYM},
tok as (select regexp_extract_all(regexp_replace(text, 'https?://[^{_WS}]*', '', 'g'), '{_PAT}', 0) as toks from live),
ix as (select toks, unnest(generate_series(1, len(toks))) as i from tok),
hit as (select toks, i, toks[i] as symbol from ix where toks[i] in (select symbol from sym)),
near as (select symbol, toks, i, unnest(generate_series(greatest(1, i - 5), least(len(toks), i + 5))) as j from hit),
n as (select symbol, lower(toks[j]) as word, count(*) as count from near
      where i <> j and regexp_matches(toks[j], '^\\p{{L}}') group by 1, 2),
t as (select *, sum(count) over (partition by symbol) as r, sum(count) over (partition by word) as c, sum(count) over () as total from n),
s as (select symbol, word, count, count * ln(count::double * total / (r::double * c)) as score from t where count * total > r * c),
ranked as (select *, row_number() over (partition by symbol order by score desc, word)::int as rank from s)
select symbol, rank, word, count, score from ranked where rank <= 15
"""

TRENDING_ITEMS_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM},
d as (select (epoch_ms(timestamp_ms::bigint))::date as day, list_distinct(toks) as items from tok),
f as (select day, unnest(items) as item from d),
n as (select day, item, count(*) as posts from f
      where item in (select symbol from sym) or regexp_matches(item, '^#[\\p{{L}}\\p{{N}}_]') group by 1, 2),
w as (select a.day, a.item, a.posts, coalesce((select sum(b.posts) from n b where b.item = a.item and b.day between a.day - 7 and a.day - 1), 0)::bigint as before from n a),
g as (select *, 7 * (posts + 1) / (before + 7)::double as growth from w where day >= (select min(day) from d) + 7),
ranked as (select *, row_number() over (partition by day order by growth desc, posts desc, item)::int as rank from g)
select day, rank, item, posts, before, growth from ranked where rank <= 15
"""

CONTEXT_SHIFT_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM},
dated as (select toks, ({_CREATED}) >= '2021-03-08 00:00:00+00'::timestamptz as later from tok),
ix as (select toks, later, unnest(generate_series(1, len(toks) - 1)) as i from dated where len(toks) >= 2 and later is not null),
pair as (select toks[i] as a, toks[i + 1] as b, later from ix where toks[i] in (select symbol from sym) and toks[i + 1] in (select symbol from sym)),
beside as (select a as symbol, b as other, later from pair union all select b, a, later from pair),
n as (select symbol, other, count(*) filter (where not later) as n1, count(*) filter (where later) as n2 from beside group by 1, 2),
u as (select *, sum(n1) over (partition by symbol)::bigint as u1, sum(n2) over (partition by symbol)::bigint as u2 from n),
r as (select *, n2 * u1 - n1 * u2 as rise from u where u1 > 0 and u2 > 0),
best as (select *, row_number() over (partition by symbol order by rise desc, other) as k from r)
select symbol, u1 as uses_1, u2 as uses_2, sum(abs(rise)) / (2.0 * u1 * u2)::double as change,
       case when sum(abs(rise)) > 0 then max(other) filter (where k = 1) end as gained
from best group by symbol, u1, u2
"""

INDEXED_SEARCH_SQL = f"""
with {_SYM}, {_REQUESTS}, upserted as ({ARCHIVE_UPSERT_SQL}),
ok as (select request_id, symbol as target, "window" as w, coalesce(top, {_K}) as k from req where status = 'ok'),
tok as (select regexp_extract_all(text, '{_PAT}', 0) as toks from upserted),
ix as (select toks, unnest(generate_series(1, len(toks))) as i from tok),
reach as (select target, max(w) as w from ok group by 1),
hit as (select toks, i, target, w from ix join reach on toks[i] = target),
near as (select target, toks, i, unnest(generate_series(greatest(1, i - w), least(len(toks), i + w))) as j from hit),
n as (select target, (j - i)::int as position, toks[j] as symbol, count(*) as count from near
      where i <> j and toks[j] in (select symbol from sym) group by 1, 2, 3),
ranked as (select *, row_number() over (partition by target, position order by count desc, symbol)::int as rank from n)
select request_id, position, rank, symbol, count from ok join ranked using (target) where abs(position) <= w and rank <= k
"""


def _cells(level: int, rows: str) -> str:
    kept = ", ".join(["symbol", "lang", "day"][:level])
    return f"select {kept}{',' * bool(level)} count(*) as uses, count(distinct user_id) as authors from {rows} {'group by ' * bool(level)}{kept}"


USAGE_RELEASE_SQL = f"""
with {_CURRENT}, {_SYM},
p as (select "user".id as user_id, lang, epoch_ms(timestamp_ms::bigint)::date as day, regexp_extract_all(text, '(?s).', 0) as points from cur
      where id not in (select delete.status.id from posts where delete is not null and delete.status.id is not null)),
u as (select user_id, lang, day, unnest(points) as symbol from p),
r3 as (select * from u where symbol in (select symbol from sym)),
c3 as ({_cells(3, "r3")}),
r2 as (select r3.* from r3 join c3 on r3.symbol = c3.symbol and r3.lang is not distinct from c3.lang and r3.day = c3.day where authors < 10),
c2 as ({_cells(2, "r2")}),
r1 as (select r2.* from r2 join c2 on r2.symbol = c2.symbol and r2.lang is not distinct from c2.lang where authors < 10),
c1 as ({_cells(1, "r1")}),
r0 as (select r1.* from r1 join c1 using (symbol) where authors < 10),
c0 as ({_cells(0, "r0")})
select 3 as level, symbol, lang, day, uses, authors from c3 where authors >= 10
union all select 2, symbol, lang, null, uses, authors from c2 where authors >= 10
union all select 1, symbol, null, null, uses, authors from c1 where authors >= 10
union all select 0, null, null, null, uses, authors from c0 where authors >= 10
"""

SYMBOL_SPREAD_SQL = f"""
with {_LIVE}, {_TOK}, {_SYM},
r as (select lower("user".screen_name) as account, timestamp_ms::bigint as t, toks, regexp_extract_all(text, '(?s).', 0) as points
      from tok where "user".screen_name <> ''),
u as (select account, t, unnest(points) as symbol from r),
f as (select account, symbol, min(t) as t from u where symbol in (select symbol from sym) group by 1, 2),
w as (select account, t, lower(unnest(toks)) as token from r),
m as (select distinct account, t, substr(token, 2) as source from w where token like '@_%'),
e as (select distinct f.symbol, m.source, m.account, own.t is not null as adopts
      from m join f on f.account = m.source and m.t > f.t left join f own on own.account = m.account and own.symbol = f.symbol
      where own.t is null or m.t < own.t),
s as (select symbol, source, count(*) as n from e where adopts group by 1, 2),
best as (select symbol, source, row_number() over (partition by symbol order by n desc, source) as k from s)
select e.symbol, count(distinct account) as exposed, count(distinct account) filter (where adopts) as adopted,
       (select source from best where best.symbol = e.symbol and k = 1) as top_source
from e group by e.symbol
"""
