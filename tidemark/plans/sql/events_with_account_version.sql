-- Each event with the account version in force at its time.
with e as (
  select row_number() over () as n, event_id, ts, value, 100000000 + user_id as account_id from events
), ranked as (
  select n, h.*, row_number() over (partition by n order by effective_from desc, effective_to desc,
           (deleted_flg = 'N') desc, branch_code desc nulls last, status desc nulls last, tier desc nulls last,
           credit_limit desc nulls last) as place
  from e join acct_history h on h.account_id = e.account_id
    and h.effective_from <= e.ts and e.ts < h.effective_to + interval 1 second
)
select event_id, ts, value, e.account_id,
       case when r.n is null then 'unknown' when deleted_flg = 'N' then 'live' else 'deleted' end as state,
       effective_from as version_from, branch_code, status, tier, credit_limit
from e left join (select * from ranked where place = 1) r on r.n = e.n
