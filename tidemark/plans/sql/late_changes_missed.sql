-- Latest source row per account, not newer than the watermark, differing from history.
with w as (
  select coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
ranked as (
  select *, coalesce(update_dt, create_dt) as c,
    row_number() over (partition by acct_id order by coalesce(update_dt, create_dt) desc nulls last,
    br_code desc nulls last, holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last,
    tier_cd desc nulls last, credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last,
    update_dt desc nulls last) as rn
  from acct_source where acct_id is not null
),
s as (select * from ranked where rn = 1),
o as (select distinct * from acct_history where effective_to = timestamp '9999-12-31 00:00:00'),
oc as (select account_id, count(*) as n from o group by account_id)
select s.acct_id as account_id, s.c as change_ts,
       case when oc.account_id is null then 'absent' else 'differs' end as reason
from s, w left join oc on oc.account_id = s.acct_id left join o on o.account_id = s.acct_id and oc.n = 1
where s.c is not null and s.c <= w.w
  and (oc.account_id is null
       or (oc.n = 1 and o.deleted_flg = 'N'
           and (s.br_code is distinct from o.branch_code or s.holder_nm is distinct from o.holder_name
                or s.email_addr is distinct from o.email or s.acct_status is distinct from o.status
                or s.tier_cd is distinct from o.tier or s.credit_lim is distinct from o.credit_limit
                or s.remarks is distinct from o.notes)))
