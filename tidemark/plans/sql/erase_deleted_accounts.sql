-- Account history without the personal data of accounts deleted more than five years before the batch time.
with due as (
  select account_id from acct_history where effective_to = timestamp '9999-12-31 00:00:00'
  group by account_id
  having bool_and(deleted_flg = 'Y' and coalesce(effective_from < timestamp '2021-07-02 00:00:00', false))
)
select h.account_id, branch_code, case when d.account_id is null then holder_name end as holder_name,
       case when d.account_id is null then email end as email, status, tier, credit_limit,
       case when d.account_id is null then notes end as notes, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') as effective_to, deleted_flg
from acct_history h left join due d on d.account_id = h.account_id
