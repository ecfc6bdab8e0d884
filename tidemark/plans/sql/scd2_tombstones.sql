-- Tombstones for live accounts missing from the key slice, on the untouched history.
with h as (select distinct * from acct_history),
o as (select * from h where effective_to = timestamp '9999-12-31 00:00:00'),
oc as (select account_id from o group by account_id having count(*) = 1)
select account_id, branch_code, holder_name, email, status, tier, credit_limit, notes,
       timestamp '2026-07-02 00:00:00' as effective_from, '9999-12-31 00:00:00.000000' as effective_to,
       'Y' as deleted_flg
from o where deleted_flg = 'N' and account_id in (select account_id from oc)
  and not exists (select 1 from acct_keys k where k.acct_id = o.account_id)
