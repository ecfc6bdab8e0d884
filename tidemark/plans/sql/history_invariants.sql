-- Invariant violations of the account history, one row per kind.
with h as (select distinct * from acct_history),
per_key as (select account_id, count(*) filter (where effective_to = timestamp '9999-12-31 00:00:00') as n_open
            from h group by account_id),
e as (
  select *, lag(effective_to) over (partition by account_id order by effective_from nulls first,
         effective_to nulls first, branch_code nulls first, holder_name nulls first, email nulls first, status nulls first, tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg) as prev_to,
         row_number() over (partition by account_id order by effective_from nulls first,
         effective_to nulls first, branch_code nulls first, holder_name nulls first, email nulls first, status nulls first, tier nulls first, credit_limit nulls first, notes nulls first, deleted_flg) as rn
  from h
),
counts as (
  select
    (select count(*) from acct_history) - (select count(*) from h) as exact_repeats,
    (select count(*) from per_key where n_open > 1) as multiple_open,
    (select count(*) from per_key where n_open = 0) as no_open,
    (select count(*) from h where effective_from is null) as null_start,
    (select count(*) from h where effective_to < effective_from) as negative_interval,
    (select count(*) from e where rn > 1 and effective_from <= prev_to) as overlap,
    (select count(*) from e where rn > 1 and effective_from > prev_to + interval 1 second) as gap,
    (select count(*) from e where rn > 1 and prev_to = timestamp '9999-12-31 00:00:00') as open_not_last
)
select kind, n from (
  select 'exact_repeats' as kind, exact_repeats as n, 1 as o from counts
  union all select 'multiple_open', multiple_open, 2 from counts
  union all select 'no_open', no_open, 3 from counts
  union all select 'null_start', null_start, 4 from counts
  union all select 'negative_interval', negative_interval, 5 from counts
  union all select 'overlap', overlap, 6 from counts
  union all select 'gap', gap, 7 from counts
  union all select 'open_not_last', open_not_last, 8 from counts
)
