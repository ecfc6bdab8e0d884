-- Staged account rows: captured after the watermark, complete key, latest per key
-- (ties by greatest mapped values in position order, nulls lowest), renamed.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select a.*, coalesce(a.update_dt, a.create_dt) as c from acct_source a, w
  where a.acct_id is not null and coalesce(a.update_dt, a.create_dt) > w.w
),
ranked as (
  select *, row_number() over (partition by acct_id order by c desc, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last, update_dt desc nulls last) as rn
  from cap
)
select acct_id as account_id, br_code as branch_code, holder_nm as holder_name, email_addr as email,
       acct_status as status, tier_cd as tier, credit_lim as credit_limit, remarks as notes, create_dt, update_dt
from ranked where rn = 1
