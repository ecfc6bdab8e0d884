-- Account history repaired against every source row that the key slice confirms: additions and
-- changes first, then deletions, each key in turn.
with params as (select timestamp '2026-07-02 00:00:00' as b, timestamp '9999-12-31 00:00:00' as sentinel),
d as (select distinct acct_id from acct_keys where acct_id is not null),
s as (
  select acct_id as account_id, br_code as branch_code, holder_nm as holder_name, email_addr as email,
         acct_status as status, tier_cd as tier, credit_lim as credit_limit, remarks as notes, create_dt, update_dt,
         coalesce(update_dt, create_dt) as c
  from acct_source where acct_id in (select acct_id from d)
  qualify row_number() over (partition by acct_id order by coalesce(update_dt, create_dt) desc nulls last, br_code desc nulls last,
    holder_nm desc nulls last, email_addr desc nulls last, acct_status desc nulls last, tier_cd desc nulls last,
    credit_lim desc nulls last, remarks desc nulls last, create_dt desc nulls last, update_dt desc nulls last) = 1
),
h as (select distinct * from acct_history),
per_key as (
  select account_id, count(*) filter (where effective_to = sentinel) as n_open,
         greatest(max(effective_from), max(effective_to) filter (where effective_to <> sentinel)) as latest
  from h, params group by account_id
),
due as (  -- staged rows that make a version, and from when
  select s.*, k.n_open,
         case when k.account_id is null then coalesce(s.create_dt, s.update_dt, p.b)
              when s.c is not null and (k.latest is null or s.c > k.latest) then s.c else p.b end as start
  from s cross join params p left join per_key k on k.account_id = s.account_id
  left join h o on o.account_id = s.account_id and o.effective_to = p.sentinel and k.n_open = 1
  where coalesce(k.n_open, 0) = 0
     or k.n_open = 1 and (o.deleted_flg = 'Y' or s.branch_code is distinct from o.branch_code
      or s.holder_name is distinct from o.holder_name or s.email is distinct from o.email
      or s.status is distinct from o.status or s.tier is distinct from o.tier
      or s.credit_limit is distinct from o.credit_limit or s.notes is distinct from o.notes)
),
gone as (
  select h.* from h join per_key k using (account_id), params p
  where k.n_open = 1 and h.effective_to = p.sentinel and h.deleted_flg = 'N' and h.account_id not in (select acct_id from d)
),
final as (
  select h.account_id, h.branch_code, h.holder_name, h.email, h.status, h.tier, h.credit_limit, h.notes, h.effective_from,
         case when h.effective_to = p.sentinel and due.start is not null then due.start - interval 1 second
              when h.effective_to = p.sentinel and gone.account_id is not null then p.b - interval 1 second
              else h.effective_to end as effective_to, h.deleted_flg
  from h cross join params p left join due on due.account_id = h.account_id left join gone on gone.account_id = h.account_id
  union all
  select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, start, sentinel, 'N' from due, params
  union all
  select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, b, sentinel, 'Y' from gone, params
)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from final
