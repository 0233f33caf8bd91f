"""DuckDB SQL that states what the crawl jobs of :mod:`tessera.plans.crawls` return.

Each constant is one query over the tables registered as views under their
names (``responses``, ``crawls``). The tests run them next to the Spark jobs
and compare the rows. The SQL is written differently on purpose: the pager
is a recursive walk that visits one page after the other, as a crawler does,
while the Spark job decides every page at once with window functions.
"""

from __future__ import annotations

# Responses with their body parsed once; ``j`` is null when the body is not JSON.
_PARSED = """
parsed as (
  select *, case when json_valid(body) then body::JSON end as j
  from responses
)"""

# One successful detail per (crawl_id, url): the latest capture, ties by the smaller body.
_DETAILS = """
details as (
  select crawl_id, url, body, fetched_at, j from (
    select crawl_id, url, body, fetched_at, j,
      row_number() over (partition by crawl_id, url order by fetched_at desc, body) as rn
    from parsed
    where page_offset is null and status < 400 and json_type(j) = 'OBJECT'
  ) where rn = 1
)"""

# The sequential pager: one walk row per visited page, from offset 0 on.
_WALK = """
chosen as (
  select crawl_id, page_offset, fetched_at,
    case when status < 400 and json_type(j) = 'OBJECT' and json_type(j, '$.items') = 'ARRAY' then j end as j
  from (
    select *, row_number() over (
      partition by crawl_id, page_offset order by fetched_at desc, status, body) as rn
    from parsed where page_offset is not null
  ) where rn = 1
),
page_items as (
  select c.crawl_id, c.page_offset, t.i as pos, json_extract(c.j, '$.items[' || t.i || ']') as e
  from chosen c, range(coalesce(json_array_length(c.j, '$.items'), 0)::BIGINT) t(i)
  where c.j is not null
),
first_bad as (
  select crawl_id, page_offset, min(pos) as pos
  from page_items
  where not (
    coalesce(json_type(e) = 'OBJECT', false)
    and json_type(e, '$.id') is not null
    and json_type(e, '$.title') is not null
    and json_type(e, '$.meta') = 'OBJECT'
    and json_type(e, '$.meta.detailUrl') is not null)
  group by all
),
summary as (
  select c.crawl_id, c.page_offset, c.fetched_at,
    c.j is null as failed,
    coalesce(json_array_length(c.j, '$.items'), 0) as n_items,
    coalesce(b.pos, json_array_length(c.j, '$.items'), 0) as n_good,
    case when json_type(c.j, '$.meta.totalCount') in ('BIGINT', 'UBIGINT', 'DOUBLE')
      then (c.j ->> '$.meta.totalCount')::DOUBLE else 0 end as total
  from chosen c left join first_bad b using (crawl_id, page_offset)
),
walk as (
  select crawl_id, page_size::BIGINT as page_size, null::BIGINT as visited,
    null::TIMESTAMP as fetched_at, 0::BIGINT as page_kept, 0::BIGINT as kept,
    null::VARCHAR as reason, 0::BIGINT as next_offset
  from crawls
  union all
  select w.crawl_id, w.page_size, w.next_offset, s.fetched_at,
    case when s.crawl_id is null or s.failed or s.n_items = 0 then 0 else s.n_good end,
    w.kept + case when s.crawl_id is null or s.failed or s.n_items = 0 then 0 else s.n_good end,
    case
      when s.crawl_id is null then 'missing_page'
      when s.failed then 'failed_page'
      when s.n_items = 0 then 'empty_page'
      when s.n_good < s.n_items then 'malformed_item'
      when w.kept + s.n_good >= s.total then 'total_reached'
    end,
    w.next_offset + w.page_size
  from walk w left join summary s on s.crawl_id = w.crawl_id and s.page_offset = w.next_offset
  where w.reason is null and w.page_size > 0
),
kept as (
  select w.crawl_id, w.visited + i.pos as seq, w.fetched_at,
    case when json_type(i.e, '$.id') in ('BIGINT', 'UBIGINT') then try_cast(i.e ->> '$.id' as BIGINT) end as id,
    i.e ->> '$.title' as title,
    i.e ->> '$.meta.detailUrl' as detail_url
  from walk w join page_items i on i.crawl_id = w.crawl_id and i.page_offset = w.visited
  where w.visited is not null and i.pos < w.page_kept
)"""


def _with(*ctes: str) -> str:
    return "with recursive " + ",".join(ctes)


# Successful responses with a JSON body, re-serialised.
PARSE_RESPONSES_SQL = (
    _with(_PARSED)
    + """
select crawl_id, url, page_offset, fetched_at,
  case when page_offset is not null then 'listing' else 'detail' end as kind,
  json(j)::VARCHAR as doc
from parsed
where status < 400 and j is not null
"""
)

# Every item of every successful listing page, nothing merged.
LISTING_ITEMS_SQL = (
    _with(_PARSED)
    + """,
pages as (
  select crawl_id, page_offset, j from parsed
  where page_offset is not null and status < 400
    and json_type(j) = 'OBJECT' and json_type(j, '$.items') = 'ARRAY'
)
select p.crawl_id, p.page_offset, t.i::INT as pos, p.page_offset + t.i as seq,
  case when json_type(e, '$.id') in ('BIGINT', 'UBIGINT') then try_cast(e ->> '$.id' as BIGINT) end as id,
  e ->> '$.title' as title,
  e ->> '$.meta.detailUrl' as detail_url
from pages p, range(json_array_length(p.j, '$.items')::BIGINT) t(i),
  lateral (select json_extract(p.j, '$.items[' || t.i || ']') as e) x
"""
)

# Items kept by the sequential pager.
LISTING_CUTOFF_SQL = (
    _with(_PARSED, _WALK)
    + """
select crawl_id, seq, id, title, detail_url from kept
"""
)

# Where each crawl's pager stopped and where a restart continues.
CRAWL_RESTART_POINTS_SQL = (
    _with(_PARSED, _WALK)
    + """
select crawl_id, reason as stop_reason,
  case when reason = 'total_reached' then null else visited end as next_offset,
  kept
from walk where reason is not null
"""
)

# Kept items replaced by their detail body.
ATTACH_DETAILS_SQL = (
    _with(_PARSED, _WALK, _DETAILS)
    + """
select k.crawl_id, k.seq, k.id, d.body
from kept k join details d on d.crawl_id = k.crawl_id and d.url = k.detail_url
"""
)

# Kept items without a detail, with the status of the latest response for their URL.
MISSING_DETAILS_SQL = (
    _with(_PARSED, _WALK, _DETAILS)
    + """,
last_status as (
  select crawl_id, url, status from (
    select crawl_id, url, status,
      row_number() over (partition by crawl_id, url order by fetched_at desc, status desc) as rn
    from responses
  ) where rn = 1
)
select k.crawl_id, k.seq, k.id, k.detail_url, l.status as last_status
from kept k
left join last_status l on l.crawl_id = k.crawl_id and l.url = k.detail_url
where not exists (select 1 from details d where d.crawl_id = k.crawl_id and d.url = k.detail_url)
"""
)

# Detail outcomes per batch of 50 kept items, with a running total per crawl.
FETCH_COUNTS_SQL = (
    _with(_PARSED, _WALK, _DETAILS)
    + """,
numbered as (
  select k.crawl_id,
    (row_number() over (partition by k.crawl_id order by k.seq) - 1) // 50 as batch,
    exists (select 1 from details d where d.crawl_id = k.crawl_id and d.url = k.detail_url) as ok
  from kept k
),
batches as (
  select crawl_id, batch::BIGINT as batch, count(*) filter (where ok)::BIGINT as ok,
    count(*) filter (where not ok)::BIGINT as failed
  from numbered group by all
)
select crawl_id, batch, ok, failed,
  sum(ok) over (partition by crawl_id order by batch rows between unbounded preceding and current row)::BIGINT
    as running_ok
from batches
"""
)

# One line of completeness counts per crawl.
CRAWL_HEALTH_SQL = (
    _with(_PARSED, _WALK, _DETAILS)
    + """,
pages as (
  select crawl_id, count(distinct page_offset) as n from responses
  where page_offset is not null group by all
),
failed as (
  select crawl_id, count(*) as n from (select distinct * from responses where status >= 400)
  group by all
),
items as (
  select k.crawl_id, k.id, d.url is not null as ok
  from kept k left join details d on d.crawl_id = k.crawl_id and d.url = k.detail_url
),
item_counts as (
  select crawl_id, count(*) as kept_items, count(*) filter (where ok) as details_ok,
    count(*) filter (where not ok) as details_missing, count(distinct id) as distinct_ids
  from items group by all
)
select c.crawl_id, c.outcome,
  coalesce(p.n, 0)::BIGINT as listing_pages,
  coalesce(f.n, 0)::BIGINT as failed_responses,
  coalesce(i.kept_items, 0)::BIGINT as kept_items,
  coalesce(i.details_ok, 0)::BIGINT as details_ok,
  coalesce(i.details_missing, 0)::BIGINT as details_missing,
  coalesce(i.distinct_ids, 0)::BIGINT as distinct_ids
from crawls c
left join pages p using (crawl_id)
left join failed f using (crawl_id)
left join item_counts i using (crawl_id)
"""
)

# Per listed startup: crawls listing it, listings, first and last seen.
STARTUP_PRESENCE_SQL = (
    _with(_PARSED, _WALK)
    + """
select id, count(distinct crawl_id)::BIGINT as crawls, count(*)::BIGINT as listings,
  min(fetched_at) as first_seen, max(fetched_at) as last_seen
from kept where id is not null group by id
"""
)

# The first page (offset 0, limit 20) of the listing, newest first.
LISTING_PAGE_SQL = (
    _with(_PARSED)
    + """,
pages as (
  select crawl_id, page_offset, fetched_at, j from parsed
  where page_offset is not null and status < 400
    and json_type(j) = 'OBJECT' and json_type(j, '$.items') = 'ARRAY'
),
items as (
  select p.crawl_id, p.page_offset, p.fetched_at, t.i as pos,
    json_extract(p.j, '$.items[' || t.i || ']') as e
  from pages p, range(json_array_length(p.j, '$.items')::BIGINT) t(i)
),
candidates as (
  select crawl_id, page_offset, fetched_at, pos,
    case when json_type(e, '$.id') in ('BIGINT', 'UBIGINT') then try_cast(e ->> '$.id' as BIGINT) end as id,
    e ->> '$.title' as title,
    case when json_type(e, '$.meta.firstPublishedAt') = 'VARCHAR'
      and regexp_matches(e ->> '$.meta.firstPublishedAt', '(Z|[+-]00:?00)$')
      then timezone('UTC', try_cast(e ->> '$.meta.firstPublishedAt' as TIMESTAMPTZ)) end as first_published_at
  from items
),
per_id as (
  select id, title, first_published_at from (
    select *, row_number() over (
      partition by id order by fetched_at desc, crawl_id, page_offset, pos) as rn
    from candidates where id is not null and first_published_at is not null
  ) where rn = 1
),
ordered as (
  select (row_number() over (order by first_published_at desc, id) - 1)::BIGINT as position,
    id, title, first_published_at
  from per_id
)
select * from ordered where position >= 0 and position < 20
"""
)

# Details of the default site, locale and page type with the nine listing fields.
LISTING_SELECT_SQL = (
    _with(_PARSED, _DETAILS)
    + """
select crawl_id, url,
  case when json_type(j, '$.id') in ('BIGINT', 'UBIGINT') then try_cast(j ->> '$.id' as BIGINT) end as id,
  case when json_type(j, '$.title') = 'VARCHAR' then j ->> '$.title' end as title,
  case when json_type(j, '$.abstract') = 'VARCHAR' then j ->> '$.abstract' end as abstract,
  case when json_type(j, '$.fundingStage.name') = 'VARCHAR' then j ->> '$.fundingStage.name' end
    as funding_stage,
  case when json_type(j, '$.trl.level') in ('BIGINT', 'UBIGINT') then try_cast(j ->> '$.trl.level' as INT) end
    as trl_level,
  case when json_type(j, '$.categories') = 'ARRAY' then
    [x ->> '$.name' for x in json_extract(j, '$.categories[*]') if json_type(x, '$.name') = 'VARCHAR']
  end as categories,
  case when json_type(j, '$.lookingFor') = 'ARRAY' then
    [x ->> '$.name' for x in json_extract(j, '$.lookingFor[*]') if json_type(x, '$.name') = 'VARCHAR']
  end as looking_for
from details
where j ->> '$.meta.type' = 'startups.StartUpPage'
  and json_type(j, '$.meta.type') = 'VARCHAR'
  and j ->> '$.meta.locale' = 'en'
  and json_type(j, '$.meta.locale') = 'VARCHAR'
  and lower(regexp_extract(j ->> '$.meta.htmlUrl',
    '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) = 'www.innoshare.test'
"""
)

# Per crawl counts of detail requests by outcome, over every row.
STREAM_FETCH_COUNTS_SQL = (
    _with(_PARSED)
    + """
select crawl_id, count(*)::BIGINT as requests,
  count(*) filter (where status < 400 and json_type(j) = 'OBJECT')::BIGINT as ok,
  count(*) filter (where status = 429)::BIGINT as throttled,
  (count(*) - count(*) filter (where status < 400 and json_type(j) = 'OBJECT'))::BIGINT as failed,
  max(fetched_at) as last_fetched_at
from parsed
where page_offset is null
group by crawl_id
"""
)
