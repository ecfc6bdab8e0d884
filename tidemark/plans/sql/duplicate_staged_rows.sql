-- Captured account rows dropped by staging, with the reason.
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
    credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last, update_dt desc nulls last,
    src_system desc nulls last) as rn
  from cap
),
k as (select * from ranked where rn = 1)
select r.acct_id, r.c as change_ts,
       case when r.br_code is not distinct from k.br_code and r.holder_nm is not distinct from k.holder_nm
             and r.email_addr is not distinct from k.email_addr and r.acct_status is not distinct from k.acct_status
             and r.tier_cd is not distinct from k.tier_cd and r.credit_lim is not distinct from k.credit_lim
             and r.remarks is not distinct from k.remarks and r.src_system is not distinct from k.src_system
             and r.create_dt is not distinct from k.create_dt and r.update_dt is not distinct from k.update_dt
            then 'exact_repeat'
            when r.c < k.c then 'older' else 'tie_lost' end as reason
from ranked r join k on k.acct_id = r.acct_id
where r.rn > 1
