-- Account history after a batch that maps src_system to source_system as well.  The stored history first
-- gains the column: live open versions take the value of their key's latest source row.  The batch is written as the three sequential phases
-- (inserts, then updates, then deletes), each phase reading the previous result.
with params as (
  select timestamp '2026-07-02 00:00:00' as b, timestamp '9999-12-31 00:00:00' as sentinel,
         coalesce((select max(max_update_dt) from load_control where table_name = 'acct_history'),
                  timestamp '1900-01-01 00:00:00') as w
),
cap as (
  select a.*, coalesce(a.update_dt, a.create_dt) as c
  from acct_source a, params p
  where a.acct_id is not null and coalesce(a.update_dt, a.create_dt) > p.w
),
ranked as (
  select *, row_number() over (partition by acct_id order by c desc, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, src_system desc nulls last, create_dt desc nulls last, update_dt desc nulls last) as rn
  from cap
),
s as (
  select acct_id as account_id, br_code as branch_code, holder_nm as holder_name, email_addr as email,
         acct_status as status, tier_cd as tier, credit_lim as credit_limit, remarks as notes, src_system as source_system, create_dt, update_dt, c
  from ranked where rn = 1
),
latest as (
  select acct_id, src_system from acct_source where acct_id is not null
  qualify row_number() over (partition by acct_id order by coalesce(update_dt, create_dt) desc nulls last, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, src_system desc nulls last) = 1
),
h as (
  select v.*, case when v.effective_to = p.sentinel and v.deleted_flg = 'N' then l.src_system end as source_system
  from (select distinct * from acct_history) v cross join params p left join latest l on l.acct_id = v.account_id
),
openh as (select h.* from h, params p where h.effective_to = p.sentinel),
held as (select account_id from openh group by account_id having count(*) > 1),
d as (select distinct acct_id from acct_keys where acct_id is not null),
ins as (select s.* from s where not exists (select 1 from h where h.account_id = s.account_id)),
chg as (
  select s.* from s join openh o on o.account_id = s.account_id
  where s.account_id not in (select account_id from held)
    and (o.deleted_flg = 'Y' or s.branch_code is distinct from o.branch_code
      or s.holder_name is distinct from o.holder_name or s.email is distinct from o.email
      or s.status is distinct from o.status or s.tier is distinct from o.tier
      or s.credit_limit is distinct from o.credit_limit or s.notes is distinct from o.notes
      or s.source_system is distinct from o.source_system)
),
t1 as (
  select h.account_id, h.branch_code, h.holder_name, h.email, h.status, h.tier, h.credit_limit, h.notes, h.source_system,
         h.effective_from,
         case when h.effective_to = p.sentinel and chg.account_id is not null
              then chg.c - interval 1 second else h.effective_to end as effective_to,
         h.deleted_flg
  from h cross join params p left join chg on chg.account_id = h.account_id
  union all
  select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, source_system,
         coalesce(create_dt, update_dt), p.sentinel, 'N' from ins, params p
  union all
  select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, source_system,
         c, p.sentinel, 'N' from chg, params p
),
gone as (
  select t1.* from t1, params p
  where t1.effective_to = p.sentinel and t1.deleted_flg = 'N'
    and t1.account_id not in (select acct_id from d)
    and t1.account_id not in (select account_id from held)
),
final as (
  select t1.account_id, t1.branch_code, t1.holder_name, t1.email, t1.status, t1.tier, t1.credit_limit,
         t1.notes, t1.source_system, t1.effective_from,
         case when t1.effective_to = p.sentinel and t1.deleted_flg = 'N'
                   and t1.account_id in (select account_id from gone)
              then p.b - interval 1 second else t1.effective_to end as effective_to,
         t1.deleted_flg
  from t1, params p
  union all
  select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, source_system,
         p.b, p.sentinel, 'Y' from gone, params p
)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, source_system, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from final
